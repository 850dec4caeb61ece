"""Test tokenization, range coding and token files with lossless round trips of synthetic data."""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from landfall.llm import range_coder
from landfall.llm.range_coder import BLOCK_IDS, compress, decompress
from landfall.llm.token_files import read_token_files, write_token_files
from landfall.llm.tokens import (
    ID_DTYPE,
    Encoder,
    load_tokenizer,
    supports_per_word_encoding,
)
from tests.llm.made_up import make_documents_df, edge_case_documents, random_text

TEXT_FRAGMENTS = [
    *"ab Z1.,'\n\t\r\0éßЖ語😀\u00a0\u0085\u2003\x1c",
    " ",
    " ",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer = load_tokenizer(request.param)
    by_word = supports_per_word_encoding(tokenizer)
    assert by_word == request.param.startswith("byte")
    return tokenizer, Encoder(tokenizer, by_word, end_id=0)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_encoder_ids_match_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, token_counts = encoder.encode(pa.array(texts))
    actual = [list(part) for part in np.split(ids, token_counts.cumsum()[:-1])]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_per_word_encoding_matches_tokenizer_across_code_points(tokenizer):
    text = " ".join(
        f"a{char}b {char}!{char}. {char}\n{char}" for char in map(chr, range(0x500))
    )
    ids, _ = Encoder(tokenizer, by_word=True, end_id=0).encode(pa.array([text]))
    assert list(ids) == reference_token_ids(tokenizer, text)


def test_bpe_merges_match_tokenizer_on_concatenated_random_tokens(tokenizer):
    sampled_ids = np.random.default_rng(2).integers(
        tokenizer.get_vocab_size(), size=(3000, 3)
    )
    words = [
        word.replace(" ", "") for word in tokenizer.decode_batch(sampled_ids.tolist())
    ]
    text = " ".join(f"{word} {word}ción ж{word}ство" for word in words)
    ids, _ = Encoder(tokenizer, by_word=True, end_id=0).encode(pa.array([text]))
    assert list(ids) == reference_token_ids(tokenizer, text)


def test_ignore_merges_disables_per_word_encoding():
    tokenizer = load_tokenizer()
    tokenizer.model.ignore_merges = True
    assert not supports_per_word_encoding(tokenizer)


_rng = np.random.default_rng(1)
STREAMS = {
    "none": [],
    "one": [2**32 - 1],
    "constant": [7] * (BLOCK_IDS + 1),
    "noise": _rng.integers(0, 2**32, 2 * BLOCK_IDS),
    "skewed": _rng.zipf(1.3, 3 * BLOCK_IDS - 5) % 50_000,
    "highest id most frequent": [*[9999] * 768, *range(BLOCK_IDS - 769), 9999],
    "surprises after order": [*[1, 2] * 700, *range(1000)],
}


@pytest.mark.parametrize("name", STREAMS)
def test_compression_round_trip(name):
    ids = np.array(STREAMS[name], ID_DTYPE)
    assert np.array_equal(decompress(compress(ids)), ids)


def test_blocks_are_compressed_independently(monkeypatch):
    monkeypatch.setattr(range_coder, "LANES", 2)
    ids = np.resize(STREAMS["skewed"], 3 * BLOCK_IDS).astype(ID_DTYPE)
    compressed_blocks = [compress(block) for block in np.split(ids, 3)]
    assert compress(ids) == b"".join(compressed_blocks)
    assert np.array_equal(
        decompress(compress(ids[:3]) + compressed_blocks[2]),
        [*ids[:3], *ids[-BLOCK_IDS:]],
    )


def test_each_context_order_improves_compression():
    def bits_per_id(ids) -> float:
        return 8 * len(compress(np.array(ids, ID_DTYPE))) / len(ids)

    order1_ids = np.resize(np.arange(16), BLOCK_IDS)
    order2_ids = np.resize(
        [token_id for i in range(1, 17) for token_id in (0, i)], BLOCK_IDS
    )
    assert bits_per_id(_rng.permutation(order2_ids)) < math.log2(17) - 0.5
    assert bits_per_id(order1_ids) < 0.6 and bits_per_id(order2_ids) < 0.6


@pytest.mark.parametrize("place", [0, 2, 4, 6, 12, 150, -20])
def test_decompress_rejects_corrupt_block(place):
    # Simulate corruption by changing one byte in the header, alphabet or encoded payload.
    data = bytearray(compress(np.array(STREAMS["skewed"][:300], ID_DTYPE)))
    data[place] ^= 0x15
    with pytest.raises(ValueError):
        decompress(bytes(data))


def test_token_files_store_all_rows_in_doc_id_order(spark, tokenizer, tmp_path):
    rows = [
        (n, random_text(n, 5 * n)) for n in range(40, 0, -1)
    ] + edge_case_documents()
    output_dir = f"{tmp_path}/token files"
    write_token_files(
        make_documents_df(spark, rows), output_dir, tokenizer, ids_per_file=3000
    )
    output_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    actual = [
        (row.doc_id, np.frombuffer(row.ids, ID_DTYPE).tolist()) for row in output_rows
    ]
    expected = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    sort_keys = [math.inf if row.doc_id is None else row.doc_id for row in output_rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start + row.n_tokens for row in output_rows] == [
        *accumulate(len(ids) for _, ids in actual)
    ]
    assert len(list(tmp_path.glob("*/*.tokens"))) > 3


def test_raises_on_existing_output_dir_and_truncated_file(spark, tokenizer, tmp_path):
    input_df = make_documents_df(spark, [(1, random_text(1, 50))])
    output_dir = f"{tmp_path}/out"
    write_token_files(input_df, output_dir, tokenizer)
    with pytest.raises(PySparkException, match="already exists"):
        write_token_files(input_df, output_dir, tokenizer)
    largest_file = max(
        tmp_path.glob("out/*.tokens"), key=lambda path: path.stat().st_size
    )
    largest_file.write_bytes(largest_file.read_bytes()[:-30])
    with pytest.raises(PySparkException, match="damaged"):
        read_token_files(spark, output_dir).collect()
