"""Synthetic test documents, including many deliberate edge cases."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import frame

Document = tuple[int | None, str | None]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "id",
    "variant",
    "row",
    "count",
    "size",
    "node",
    "ranges",
    "marks",
    "length",
    "kept",
]

_SYLLABLES = [
    "an",
    "ber",
    "cho",
    "dé",
    "el",
    "fin",
    "gor",
    "hu",
    "ist",
    "jo",
    "ka",
    "lum",
    "mo",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate text of random words with one to three syllables each."""
    rng = random.Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def unique_words_text(prefix: str, stop: int, start: int = 0) -> str:
    """Generate text of distinct, sequentially numbered words."""
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_near_duplicates(
    text: str, doc_ids: Iterable[int], num_replacements: int
) -> list[Document]:
    """Return a copy of ``text`` for each ID, with ``num_replacements`` words replaced at random."""

    def perturb_text(seed: int) -> str:
        rng, words = random.Random(seed), text.split()
        for index in rng.sample(range(len(words)), num_replacements):
            words[index] = random_text(rng.getrandbits(32), 1)
        return " ".join(words)

    return [(doc_id, perturb_text(doc_id)) for doc_id in doc_ids]


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "\0 a\u00a0b \u2003 😀 É\u0085 x" + "y" * 70_000),
        (905, random_text(905, 30_000)),
        (906, random_text(906, 60)),
        (906, random_text(906, 60)),
        (907, random_text(907, 60)),
        (907, random_text(908, 60)),
        (None, random_text(906, 60)),
        (None, None),
        (-5, random_text(909, 60)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a three-partition DataFrame of ``rows`` with language, notes and conflicting columns."""
    extra_cols = {name: F.lit(f"their {name}") for name in CONFLICTING_COLUMNS}
    extra_cols |= {
        "lang": F.lit("en"),
        "notes": F.create_map(F.lit("a"), F.lit(None).cast("int")),
    }
    return (
        frame(spark, "doc_id long, text string", rows)
        .withColumns(extra_cols)
        .repartition(3)
    )


def assert_extra_columns_unchanged(result_df: DataFrame) -> None:
    """Assert that the conflicting columns added by ``make_documents_df`` are unchanged."""
    actual = result_df.select(CONFLICTING_COLUMNS).distinct().collect()
    assert actual == [tuple(f"their {name}" for name in CONFLICTING_COLUMNS)]
