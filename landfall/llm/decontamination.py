"""Detect benchmark contamination in training documents by winnowing, using only SQL functions.

Winnowing keeps the minimum of every w consecutive k-gram hashes as a fingerprint (Schleimer,
Wilkerson and Aiken, SIGMOD 2003). The selection depends only on those w + k - 1 words, so two texts
that share a passage of that length share a fingerprint at the same position within it. Document
fingerprints are joined to benchmark fingerprints, and each match is extended in both directions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import KEY, to_keyed_rows, from_keyed_rows, whole_text
from landfall.llm.expressions import ascii_lower, let
from landfall.llm.scratch import scratch_tables
from landfall.operators.frames import union_all
from landfall.operators.lookup import Lookup

# A word is a run of ASCII alphanumeric or non-ASCII characters. Java matches these two named
# character classes several times faster than the equivalent ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# A mark is a k-gram hash with its position packed into the low bits, so min() retains the position.
_POSITION_MASK = 2**30 - 1

# Windows winnowed per row. A much larger value makes the generated code too long to compile.
_WINDOWS_PER_ROW = 8


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Add n_words, n_hit and ``items`` (sorted string ids of matched items) to ``documents``.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (item_id, text), or the
    whole item if it is shorter. n_hit counts the words covered by any occurrence of a window.
    Matching ignores ASCII case, splits on ASCII punctuation, and has no false positives or negatives.

    Null and empty texts have no words, and long texts are not truncated. Items with a null id count
    toward n_hit but aren't listed, and duplicate items count once. Each row is evaluated on its own
    text, regardless of ``doc_id``. All rows and columns are preserved, except that the three output
    columns overwrite existing columns of the same name.
    """
    keyed_df = to_keyed_rows(documents)
    return from_keyed_rows(
        _find_overlaps(keyed_df, benchmark, window_words).attach_to(keyed_df, KEY),
        n_words=F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long"),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        items=F.coalesce("items", F.array()),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``documents`` with no ``find_contamination`` matches, unchanged."""
    keyed_df = to_keyed_rows(documents)
    return from_keyed_rows(
        _find_overlaps(keyed_df, benchmark, window_words).attach_to(
            keyed_df, KEY, "anti"
        )
    )


def _find_overlaps(
    keyed_df: DataFrame, benchmark: DataFrame, window_words: int
) -> Lookup:
    """Return ``KEY``, n_hit and items for the documents that contain a benchmark window.

    A passage quoted by much of the corpus skews the join. If the benchmark is too large to
    broadcast, matches on such a hot fingerprint are distributed across several tasks.
    """
    with scratch_tables(keyed_df.sparkSession) as store:
        items = store(_prepare_benchmark_items(benchmark, window_words))
        thresholds = items.agg(F.collect_set("guarantee")).first()[0] or [window_words]
        benchmark_index = Lookup.of(
            _benchmark_fingerprints(items, thresholds, window_words), store
        )

        doc_fingerprints = _winnow(keyed_df, KEY, _extract_words(), thresholds).select(
            "*", _fingerprint()
        )
        item_fingerprints = Lookup.of(
            benchmark_index.table.select("fingerprint").distinct(), store
        )
        matches = item_fingerprints.attach_to(
            doc_fingerprints, ["fingerprint"], "semi"
        ).groupBy(*KEY)
        candidates = Lookup.of(matches.agg(F.collect_set("mark").alias("marks")), store)

        contexts = let(
            _extract_words(), _context_extractor(F.col("marks"), window_words)
        )
        contexts_df = candidates.attach_to(keyed_df, KEY, "inner").select(
            *KEY, F.inline(contexts)
        )
        contexts_df = contexts_df.select("*", _fingerprint())
        overlaps = _extend_matches(
            benchmark_index.attach_to(contexts_df, ["fingerprint"], "inner")
        )
        hit_positions = F.transform(
            F.collect_set("span"), lambda s: F.sequence(s["first"], s["last"])
        )
        return Lookup.of(
            overlaps.groupBy(*KEY).agg(
                F.size(F.array_distinct(F.flatten(hit_positions))).alias("n_hit"),
                F.sort_array(F.collect_set("item_id")).alias("items"),
            )
        )


def _extract_words() -> Column:
    return F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)


def _prepare_benchmark_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's words, match length (``needed``) and winnowing threshold (``guarantee``).

    Documents are winnowed once per distinct threshold, so short items round down to a power of two.
    """
    items = benchmark.select(F.col("item_id").cast("string"), whole_text())
    items = items.select("item_id", _extract_words().alias("words")).where(
        "size(words) > 0"
    )
    min_match_words = F.least(F.size("words"), F.lit(window_words))
    thresholds = [
        *(2**power for power in range(window_words.bit_length())),
        window_words,
    ]
    threshold = F.array_max(F.filter(F.lit(thresholds), lambda x: x <= min_match_words))
    return items.withColumns({"needed": min_match_words, "guarantee": threshold})


def _benchmark_fingerprints(
    items: DataFrame, thresholds: list[int], window_words: int
) -> DataFrame:
    items = items.withColumn("wording", F.sha2(F.concat_ws(" ", "words"), 256))
    marks = union_all(
        _winnow(
            items.where(F.col("guarantee") == threshold),
            ["wording"],
            F.col("words"),
            [threshold],
        )
        for threshold in thresholds
    )
    marks = marks.groupBy("wording").agg(F.collect_set("mark").alias("marks"))
    contexts = _context_extractor(F.col("marks"), window_words)(F.col("words"))
    contexts_df = items.join(marks, "wording").select(
        "item_id", "needed", F.inline(contexts)
    )
    return contexts_df.select(
        _fingerprint(),
        "item_id",
        "needed",
        F.col("before").alias("item_before"),
        F.col("onward").alias("item_onward"),
    )


def _winnow(
    texts: DataFrame, key: list[str], words: Column, thresholds: list[int]
) -> DataFrame:
    """Return ``key`` and ``mark`` rows. For each threshold t, every run of t words contains a mark.

    Spark interprets higher-order functions but generates code for plain column expressions. The
    word hashes are therefore split into short overlapping chunks, with one column per k-gram.
    """
    chunk_size = _WINDOWS_PER_ROW + max(thresholds) - 1

    def split_into_chunks(hashes: Column) -> Column:
        last_start = F.greatest(F.size(hashes) - min(thresholds) + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(_WINDOWS_PER_ROW))
        return F.transform(starts, lambda start: F.slice(hashes, start, chunk_size))

    kgram_cols, minima = {}, []
    for threshold in thresholds:
        k = threshold // 2 + 1
        width = threshold - k + 1
        names = [f"gram_{k}_{i}" for i in range(_WINDOWS_PER_ROW + width - 1)]
        for i, name in enumerate(names):
            kgram_hash = F.xxhash64(*(f"word_{j}" for j in range(i, i + k)))
            kgram_cols[name] = kgram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
        for i in range(_WINDOWS_PER_ROW):
            window_min = (
                F.least(*names[i : i + width]) if width > 1 else F.col(names[i])
            )
            minima.append(F.when(F.col("length") >= i + threshold, window_min))

    chunks = let(F.transform(words, lambda word: F.xxhash64(word)), split_into_chunks)
    hash_cols = (
        F.coalesce(F.get("stretch", i), F.lit(0)).alias(f"word_{i}")
        for i in range(chunk_size)
    )
    return (
        texts.select(*key, F.posexplode(chunks).alias("number", "stretch"))
        .select(*key, "number", F.size("stretch").alias("length"), *hash_cols)
        .withColumns(kgram_cols)
        .select(
            *key, "number", F.explode(F.array_distinct(F.array(*minima))).alias("least")
        )
        .where("least IS NOT NULL")
        .select(
            *key,
            (F.col("least") + F.col("number") * _WINDOWS_PER_ROW + 1).alias("mark"),
        )
    )


def _fingerprint() -> Column:
    return F.col("mark").bitwiseAND(~_POSITION_MASK).alias("fingerprint")


def _context_extractor(marks: Column, window_words: int) -> Callable[[Column], Column]:
    """Return a function that extracts the words surrounding each mark.

    ``before`` holds the preceding words in reverse order, and ``onward`` starts at the mark.
    """

    def extract_context(words: Column, mark: Column) -> Column:
        position = mark.bitwiseAND(_POSITION_MASK).cast("int")
        start = F.greatest(position - window_words + 1, F.lit(1))
        return F.struct(
            mark.alias("mark"),
            position.alias("position"),
            F.reverse(F.slice(words, start, position - start)).alias("before"),
            F.slice(words, position, window_words).alias("onward"),
        )

    return lambda words: F.transform(marks, lambda mark: extract_context(words, mark))


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match to a ``span`` of equal words, and keep spans at least one window long."""

    def count_matching_words(side: str) -> Column:
        is_equal = F.zip_with(
            side, f"item_{side}", lambda left, right: left.eqNullSafe(right)
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    first = (F.col("position") - count_matching_words("before")).alias("first")
    last = (F.col("position") + count_matching_words("onward") - 1).alias("last")
    spans = matches.withColumn("span", F.struct(first, last))
    return spans.where("span.last - span.first + 1 >= needed")
