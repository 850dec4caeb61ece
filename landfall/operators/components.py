"""Connected components of items linked directly or transitively by shared tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.lookup import Lookup
from landfall.workspace import materialize_as_table


def find_connected_components(item_tags: DataFrame) -> DataFrame:
    """Given (item, tag) rows, map each ``item`` to the ``root`` item of its connected component.

    Items that share no tag with another item are excluded. Items with the same tag are linked to
    one hub rather than pairwise, so the number of edges per tag is linear in its number of items.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): in each iteration, every
    node merges into its minimum neighbour under a new pseudo-random ordering. The graph shrinks by
    a constant factor each time, so a chain of n items takes about log n iterations. Each iteration
    is materialized to shared storage, and its joins salt hot keys.
    """
    hubs = (
        item_tags.groupBy("tag")
        .agg(
            _min_node_by_hash("item", 0).alias("hub"),
            (F.min("item") < F.max("item")).alias("shared"),
        )
        .where("shared")
    )
    edges = (
        Lookup.of(hubs)
        .attach_to(item_tags, ["tag"], "inner")
        .selectExpr("item AS a", "hub AS b")
    )

    mappings: list[Lookup] = []
    while (graph := Lookup.of(_distinct_edges(edges), materialize_as_table)).row_count:
        adjacency = graph.table.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (item, neighbour)"
        )
        targets = adjacency.groupBy("item").agg(
            _min_node_by_hash("neighbour", len(mappings)).alias("root")
        )
        mappings.append(Lookup.of(targets))
        edges = _remap_merged_nodes(
            _remap_merged_nodes(graph.table, "a", mappings[-1]), "b", mappings[-1]
        )

    if not mappings:
        return graph.table.selectExpr("a AS item", "b AS root")
    roots = mappings.pop()
    while mappings:
        roots = Lookup.of(_remap_merged_nodes(mappings.pop().table, "root", roots))
    return roots.table


def _min_node_by_hash(node_col: str, seed: int) -> Column:
    return F.min_by(node_col, F.struct(F.xxhash64(F.lit(seed), node_col), node_col))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _remap_merged_nodes(df: DataFrame, node_col: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into, if any."""
    lookup = mapping.select(f"item AS {node_col}", "root AS _target")
    remapped_df = lookup.attach_to(df, [node_col]).withColumn(
        node_col, F.coalesce("_target", node_col)
    )
    return remapped_df.select(df.columns)
