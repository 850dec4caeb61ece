"""Compute word, character and repetition statistics for each text in a block."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.arrays import splitmix64, is_duplicated, segment_sums
from landfall.llm.words import Words

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3


def text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for ``texts``, which have already been split into ``words``.

    - n_words: number of words
    - word_chars: number of code points in those words
    - n_symbols: number of characters from ``#*$%&|<>``
    - n_dup_lines: number of non-blank lines that duplicate an earlier line
    - n_repeat_words: number of words covered by a trigram that occurs more than once in the text
    """
    word_bytes = segment_sums(words.stops - words.starts, words.offsets)
    whitespace_bytes = np.diff(words.byte_offsets) - word_bytes
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_bytes,
        "n_symbols": np.int64(
            [len(raw) - len(raw.translate(None, _SYMBOLS)) for raw in encoded]
        ),
        "n_dup_lines": np.int64(list(map(_count_duplicate_lines, encoded))),
        "n_repeat_words": count_repeated_words(words, _REPEAT_NGRAM_SIZE),
    }


def count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    windows = words.windows(ngram_size)
    is_repeated = is_duplicated(
        windows.hashes + splitmix64(windows.texts.view(np.uint64))
    )
    starts = words.offsets[windows.texts[is_repeated]] + windows.positions[is_repeated]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(ngram_size):
        is_covered[starts + offset] = True
    return segment_sums(is_covered, words.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
