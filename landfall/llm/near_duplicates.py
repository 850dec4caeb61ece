"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a bottom-k sketch per document with one hash function. Identical sets become one *node*.
2. Build an inverted index on each node's rarest sketch values, so similar nodes share a posting list.
3. Filter candidate pairs by the similarity estimated from the sketch of their union, then add an
   edge if the Jaccard similarity of their full sets meets the threshold.

A posting list may hold a third of the corpus, so all-pairs comparison is avoided. Each member is
compared with the list's hub node, which connects most of a duplicate cluster. If a list still spans
several components, an exact filter on the full sets selects the few pairs that could merge them.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.corpus import KEY, to_keyed_rows, from_keyed_rows
from landfall.llm.scratch import Store, scratch_tables
from landfall.llm.shingles import (
    estimate_jaccard,
    similarity_lower_bound,
    compute_shingle_sets,
)
from landfall.operators.lookup import Lookup
from landfall.workspace import materialize

_PAIRS_PER_ENTRY_THRESHOLD = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Matches are verified exactly. The sketches miss a pair at the threshold with probability at
    most ``miss_rate``, and miss more similar pairs far less often.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    sketch_size: int = 64
    miss_rate: float = 1e-9

    @property
    def ratio(self) -> tuple[int, int]:
        """The similarity threshold as an integer ratio, so pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator().as_integer_ratio()

    @property
    def estimate_needed(self) -> float:
        """The minimum estimated similarity for a pair to be verified on its full sets."""
        return similarity_lower_bound(self.similarity, self.sketch_size, self.miss_rate)


def near_duplicate_groups(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    flagged as ``kept``. Null and empty texts have no shingles and match nothing; long texts are not
    truncated. A null ``doc_id`` sorts last. Different texts with the same id are separate
    documents, with ties broken by text hash, while duplicate rows get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    groups = _assign_groups(to_keyed_rows(documents), likeness)
    return groups.selectExpr("doc_id", "size AS n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each cluster's canonical document with all columns, deduplicating repeated rows."""
    rows = to_keyed_rows(documents)
    duplicates = Lookup.of(_assign_groups(rows, likeness).where("NOT kept").select(KEY))
    canonical_df = duplicates.attach_to(rows, KEY, "anti")
    min_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    deduped_df = canonical_df.where("variant != 0").groupBy(*KEY).agg(min_row)
    return from_keyed_rows(
        canonical_df.where("variant = 0").select("row").union(deduped_df.select("row"))
    )


def _assign_groups(rows: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = rows.selectExpr(*KEY, "cast(row.doc_id AS long) AS doc_id", "text")
    node = F.col("id").bitwiseXOR(F.col("variant")).alias("node")
    with scratch_tables(rows.sparkSession) as store:
        sketches = store(
            compute_shingle_sets(texts, likeness.shingle_words, likeness.sketch_size)
        )
        nodes = store(
            sketches.where("size > 0")
            .groupBy("digest", "hashes")
            .agg(
                F.min(node).alias("node"),
                F.min(F.struct(*KEY, "doc_id")).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        candidates = store(_find_candidates(nodes, likeness, store))
        candidate_ids = Lookup.of(candidates.select("node"), store)
        candidate_texts = candidate_ids.attach_to(
            texts.select(node, "text"), ["node"], "semi"
        )
        sets = store(
            compute_shingle_sets(
                candidate_texts, likeness.shingle_words
            ).dropDuplicates(["node"])
        )
        components = _cluster_candidates(candidates, sets, likeness, store)

        clustered_df = _with_component(nodes.drop("hashes"), components).where(
            "linked OR copies > 1"
        )
        canonical_keys = Lookup.of(
            clustered_df.groupBy("component").agg(F.min("first").alias("keeper")), store
        )
        canonical_by_digest = Lookup.of(
            canonical_keys.attach_to(clustered_df, ["component"])["digest", "keeper"],
            store,
        )
        doc_key = F.struct(*KEY, "doc_id")
        canonical_key = F.coalesce("keeper", doc_key)
        assignments = canonical_by_digest.attach_to(sketches, ["digest"]).select(
            *KEY,
            "doc_id",
            "size",
            canonical_key["doc_id"].alias("component_id"),
            canonical_key.eqNullSafe(doc_key).alias("kept"),
        )
        return materialize(assignments)


def _find_candidates(
    nodes: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the nodes with enough shared sketch values, along with their posting ``lists``.

    Two sketches with n values in common still share a list if each skips its n - 1 most frequent
    values. This stops boilerplate from putting unrelated documents in the same list. A widely
    copied original has the most frequent values, and therefore the lowest ``rarity``.
    """
    values = nodes.selectExpr("node", "size(hashes) AS k", "explode(hashes) AS value")
    min_overlap = F.greatest(F.floor(F.col("k") * likeness.estimate_needed), F.lit(1))
    excess_overlap = F.size("shared") - min_overlap
    return (
        _shared_values(values, store)
        .where(excess_overlap >= 0)
        .select(
            "node",
            F.expr("-uses / k AS rarity"),
            F.slice("shared", 1, (excess_overlap + 1).cast("int")).alias("lists"),
        )
    )


def _shared_values(values: DataFrame, store: Store) -> DataFrame:
    """Return each node's ``shared`` values, rarest first, and their total frequency (``uses``)."""
    frequencies = store(values.groupBy("value").count().where("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    by_node = values.join(frequencies, "value").groupBy(values.drop("value").columns)
    return by_node.agg(rarest_first.alias("shared"), F.sum("count").alias("uses"))


def _cluster_candidates(
    candidates: DataFrame, sets: DataFrame, likeness: SimilarityConfig, store: Store
) -> Lookup:
    """Compute connected components over all similar pairs that share a posting list."""
    postings = candidates.select("node", "rarity", F.explode("lists").alias("value"))
    pairs = _hub_pairs(
        postings.withColumn("component", F.col("node")), F.col("rarity"), store
    )
    edges = store(_similar(pairs, sets, likeness))
    components = connected_components(edges, store)

    members = _with_component(postings, components)
    split_flags = members.groupBy("value").agg(
        F.expr("min(component) < max(component) AS split")
    )
    split_list_members = members.join(
        store(split_flags.where("split")), "value", "semi"
    )
    unresolved_nodes = Lookup.of(split_list_members.select("node").distinct(), store)
    if not unresolved_nodes.row_count:
        return components

    prefix_index = store(
        _build_prefix_index(
            unresolved_nodes.attach_to(sets, ["node"], "semi"), likeness, store
        )
    )
    prev_pair_count = float("inf")
    # A dense cluster may have no original. Retry with random hubs while the candidate pairs halve.
    for attempt in count():
        members = _with_component(prefix_index, components)
        component_stats = store(_summarize_components(members))
        pair_count, entry_count = _estimate_candidate_pairs(component_stats)
        if (
            pair_count <= _PAIRS_PER_ENTRY_THRESHOLD * entry_count
            or pair_count > prev_pair_count / 2
        ):
            break
        pairs = _hub_pairs(members, F.xxhash64("value", "node", F.lit(attempt)), store)
        edges = edges.union(store(_similar(pairs, sets, likeness)))
        prev_pair_count = pair_count
        components = connected_components(edges, store)

    new_edges = store(
        _similar(_generate_candidate_pairs(members, component_stats), sets, likeness)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(edges.union(new_edges), store)
    )


def _build_prefix_index(
    sets: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Return (value, node, size, reach) for shingles that could be a pair's rarest common shingle.

    The intersection can then contain only that shingle and more frequent ones, which gives an upper
    bound, ``reach``, on the other set's size (the positional filter of Xiao et al., WWW 2008). A
    copy that differs too much from its original is thus paired only with copies that share an edit.
    """
    numerator, denominator = likeness.ratio
    max_match_size = F.expr(
        f"bigint(size(shared) - place) * {numerator + denominator} DIV {numerator} - size"
    )
    return (
        _shared_values(
            sets.select("node", "size", F.explode("hashes").alias("value")), store
        )
        .select("*", F.posexplode("shared").alias("place", "value"))
        .select("value", "node", "size", max_match_size.alias("reach"))
        .where(F.col("reach") * denominator >= F.col("size") * numerator)
    )


def _with_component(nodes: DataFrame, components: Lookup) -> DataFrame:
    return components.attach_to(nodes, ["node"]).withColumns(
        {
            "linked": F.col("component").isNotNull(),
            "component": F.coalesce("component", "node"),
        }
    )


def _hub_pairs(members: DataFrame, sort_key: Column, store: Store) -> DataFrame:
    """Pair each posting list's hub (lowest ``sort_key``) with its members in other components."""
    hub = F.min(F.struct(sort_key, "node", "component")).alias("hub")
    hubs = store(members.groupBy("value").agg(hub))
    unconnected_df = members.join(hubs, "value").where("component != hub.component")
    return unconnected_df.selectExpr("hub.node AS a", "node AS b").distinct()


def _summarize_components(members: DataFrame) -> DataFrame:
    """Aggregate member statistics by posting list and component.

    The smaller set of a similar pair must have ``reach >= size``. Such members are called *cores*.
    """
    is_core = F.col("reach") >= F.col("size")
    return members.groupBy("value", F.col("component").alias("camp")).agg(
        F.count("*").cast("double").alias("members"),
        F.count_if(is_core).alias("cores"),
        F.min(F.when(is_core, F.col("size"))).alias("core_size"),
        F.max(F.when(is_core, F.col("reach"))).alias("core_reach"),
    )


def _estimate_candidate_pairs(component_stats: DataFrame) -> tuple[float, float]:
    """Return the estimated cost of ``_generate_candidate_pairs`` and the number of postings."""
    probes_expr = "count_if(cores > 0) * sum(members)"
    core_pairs_expr = "pow(sum(cores), 2) - sum(pow(cores, 2))"
    list_stats = component_stats.groupBy("value").agg(
        F.expr(f"{probes_expr} + {core_pairs_expr} AS pairs"),
        F.sum("members").alias("members"),
    )
    pair_count, entry_count = list_stats.agg(F.sum("pairs"), F.sum("members")).first()
    return pair_count or 0, entry_count or 0


def _generate_candidate_pairs(
    members: DataFrame, component_stats: DataFrame
) -> DataFrame:
    """Return the pairs in each posting list that could still merge two components.

    Whole components are pruned before individual members are paired.
    """
    size_filter = "core_size <= least(size, reach) AND size <= core_reach"
    cores = members.where("reach >= size").selectExpr(
        "value",
        "component AS camp",
        "node AS a",
        "size AS core_size",
        "reach AS core_reach",
    )
    probes = members.join(component_stats.where("cores > 0"), "value").where(
        "component != camp"
    )
    probes = probes.where(size_filter).select("value", "camp", "node", "size", "reach")
    pairs = probes.join(cores, ["value", "camp"]).where(size_filter)
    return (
        pairs.where("core_size < size OR a < node")
        .selectExpr("a", "node AS b")
        .distinct()
    )


def _similar(
    pairs: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Filter ``pairs`` by their sketch estimate, then by exact Jaccard similarity on full sets."""

    def with_hashes(df: DataFrame, hashes: Column) -> DataFrame:
        for side in "ba":
            df = df.join(
                sets.select(F.col("node").alias(side), hashes.alias(f"of_{side}")), side
            )
        return df

    hashes_a, hashes_b = F.col("of_a"), F.col("of_b")
    candidates = with_hashes(pairs, F.slice("hashes", 1, likeness.sketch_size)).where(
        estimate_jaccard(hashes_a, hashes_b, likeness.sketch_size)
        >= likeness.estimate_needed
    )
    numerator, denominator = likeness.ratio
    overlap = F.size(F.array_intersect(hashes_a, hashes_b)).cast("long")
    is_similar = (
        overlap * (numerator + denominator)
        >= (F.size(hashes_a).cast("long") + F.size(hashes_b)) * numerator
    )
    return (
        with_hashes(candidates.select("a", "b"), F.col("hashes"))
        .where(is_similar)
        .select("a", "b")
    )
