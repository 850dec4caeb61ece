"""Encode text as token IDs using the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable
from functools import cached_property
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from landfall.llm.arrays import sizes_to_offsets, pack_binary, unpack_binary
from landfall.llm.words import hash_ranges

# Token IDs are packed into binary columns using this dtype.
ID_DTYPE = "<u4"

_MAX_CACHE_BYTES = 12 << 20
_CACHE_SLOTS = 1 << 22

# Latin or Cyrillic letters with an optional leading space: never split by a byte-level pre-tokenizer.
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"

# With any of these settings, tokenization depends on more than merging adjacent pairs.
_MODEL_VARIANTS = (
    "dropout",
    "ignore_merges",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


def load_tokenizer(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Tokenizer:
    """Load ``name`` from ``folder`` or ``$TOKENIZER_DIR``, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE whose tokens never cross a word boundary."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_supported = all(
        token["content"].startswith("<")
        and all("/" < char < "\x7f" for char in token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        added_tokens_supported
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, _MODEL_VARIANTS))
        and all(chr(code_point) in model["vocab"] for code_point in _byte_alphabet())
    )


class Encoder:
    """Caching encoder that exactly matches the tokenizer's output without special tokens.

    Most words in a corpus repeat. With ``by_word``, each distinct word in a block is tokenized
    once, and words are cached for later blocks until the cache is full.
    """

    def __init__(self, tokenizer: Tokenizer, by_word: bool, end_id: int):
        self._tokenizer = tokenizer
        self._by_word = by_word
        self._end_id = end_id
        self._known = pa.array([""])
        self._known_ids = pa.array([b""])
        self._entry_in_slot = np.zeros(_CACHE_SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text counts, including an end ID after each text."""
        if self._by_word:
            data, text_offsets = unpack_binary(texts)
            is_boundary = _find_word_boundaries(data)
            is_boundary[text_offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            ids, offsets = unpack_binary(
                self._recall(pack_binary(data, boundaries).view(pa.string())), ID_DTYPE
            )
            offsets = offsets[np.searchsorted(boundaries, text_offsets)]
        else:
            ids, offsets = unpack_binary(self._by_tokenizer(texts), ID_DTYPE)
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the token IDs of each segment, encoding only the distinct cache misses."""
        segments = segments.dictionary_encode()
        data, offsets = unpack_binary(segments.dictionary)
        slots = hash_ranges(data, offsets[:-1], offsets[1:]).view(np.int64) & (
            _CACHE_SLOTS - 1
        )
        entries = self._entry_in_slot[slots]
        is_cached = np.array(pc.equal(self._known.take(entries), segments.dictionary))
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        is_word = np.array(
            pc.match_substring_regex(
                segments.dictionary.take(misses), _LATIN_WORD_PATTERN
            )
        )
        word_misses = misses[is_word]
        other_misses = misses[~is_word]
        new_segments = [
            segments.dictionary.take(word_misses),
            segments.dictionary.take(other_misses),
        ]
        new_ids = [self._by_model(new_segments[0]), self._by_tokenizer(new_segments[1])]

        ids = pa.concat_arrays([self._known_ids.take(entries[hits]), *new_ids])
        if self._known.nbytes < _MAX_CACHE_BYTES:
            new_indices = np.append(word_misses, other_misses)
            self._entry_in_slot[slots[new_indices]] = len(self._known) + np.arange(
                len(new_indices)
            )
            self._known = pa.concat_arrays([self._known, *new_segments])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(
            np.concatenate([hits, word_misses, other_misses]).argsort()
        ).take(segments.indices)

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the BPE model, since they need no pre-tokenization.

        BPE cannot merge across a byte pair that appears in no token. Words are split at those
        pairs, and each distinct subword is tokenized once.
        """
        (data, word_offsets), (token_lengths, is_unmergeable) = (
            unpack_binary(words),
            self._vocabulary,
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_unmergeable.take(
            data[:-1].astype(np.intp) << 8 | data[1:]
        )
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        subwords = pack_binary(data, boundaries).dictionary_encode()

        data, offsets = unpack_binary(subwords.dictionary)
        code_points = np.insert(_byte_alphabet()[data], offsets[1:], ord("\n"))
        tokens = map(
            self._tokenizer.model.tokenize,
            code_points.tobytes().decode("utf-16-le").split(),
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), ID_DTYPE)
        subword_ids = pack_binary(
            ids, np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)
        )
        ids, offsets = unpack_binary(subword_ids.take(subwords.indices), ID_DTYPE)
        return pack_binary(ids, offsets[np.searchsorted(boundaries, word_offsets)])

    @cached_property
    def _vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte lengths indexed by token ID, and a mask of byte pairs that appear in no token."""
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        code_units = np.frombuffer(
            "\n".join(vocabulary).encode("utf-16-le"), "<u2"
        ).astype(np.int64)
        alphabet = _byte_alphabet().astype(np.int64)
        pairs = (alphabet[:, None] << 16 | alphabet).ravel()
        return token_lengths, ~np.isin(pairs, code_units[:-1] << 16 | code_units[1:])

    def _by_tokenizer(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return _pack_token_ids(
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        )


def broadcast_tokenizer(
    spark: SparkSession, tokenizer: Tokenizer, end_id: int
) -> Broadcast:
    """Broadcast a tokenizer for ``get_worker_encoder``. Its size is bounded by its vocabulary."""
    encoder_args = tokenizer, supports_per_word_encoding(tokenizer), end_id
    return spark.sparkContext.broadcast({"parts": encoder_args})


def get_worker_encoder(shared: Broadcast) -> Encoder:
    """Return this worker process's encoder, whose cache is reused across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(*shared.value["parts"])
    return shared.value["encoder"]


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return pack_binary(np.array(ids, ID_DTYPE), offsets)


def _byte_alphabet() -> np.ndarray:
    """Map bytes to BPE code points: visible Latin-1 is unchanged, the rest count up from 256."""
    is_remapped = np.array(
        [char == " " or not char.isprintable() for char in map(chr, range(256))]
    )
    return np.where(is_remapped, 255 + is_remapped.cumsum(), np.arange(256)).astype(
        "<u2"
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets that are guaranteed token boundaries.

    These fall before whitespace that follows non-whitespace, after a single line feed, and between
    a Latin letter and a punctuation character from ``!`` to ``/``.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercase, next_bytes = data | 0x20, data[1:]
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    is_letter[1:] |= (data[:-1] == 0xC3) & (lowercase[1:] != "÷".encode()[1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[2:-1] |= (
        is_visible[:-2] & (next_bytes[:-1] == ord("\n")) & is_visible[2:]
    )
    is_boundary[1:-1] |= (
        is_letter[:-1] & (next_bytes >= ord("!")) & (next_bytes <= ord("/"))
    )
    return is_boundary
