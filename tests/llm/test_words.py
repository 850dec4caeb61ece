"""Test word splitting and text statistics on synthetic text against a pure Python reference."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import arrays
from landfall.llm.text_stats import STATISTICS, text_statistics
from landfall.llm.words import Words
from tests.llm.made_up import split_words

TEXT_FRAGMENTS = [
    "a",
    "b",
    "\0",
    "é",
    "😀",
    "#",
    "|",
    "x" * 8,
    "x" * 31,
    " ",
    " ",
    "\n",
    "\t\r",
    "\u00a0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(["cut off", *texts]).slice(1))
    expected_words = [word for text in texts for word in split_words(text)]
    assert list(words.counts) == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


def plain_statistics(text: str) -> tuple[int, ...]:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_statistics_are_computed_independently_per_text(texts):
    texts = [*texts, texts[0], f"{texts[0]}\n{texts[0]}", "a a a a b"]
    actual = text_statistics(pa.array(texts), Words(pa.array(texts)))
    assert list(zip(*(actual[name] for name in STATISTICS))) == list(
        map(plain_statistics, texts)
    )


def test_blocks_preserve_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(arrays, "BLOCK_BYTES", 10)
    texts = ["", "abcdef", "ghijkl", "m" * 50, "", "n"]
    blocks = arrays.iter_text_blocks([pa.record_batch({"text": texts})])
    assert [block["text"].to_pylist() for block in blocks] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]
