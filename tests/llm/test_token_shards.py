"""Tests that token shards round-trip token IDs and that lookups match a plain array."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrends.llm import queries, words
from playtrends.llm.token_shards import Shard, write_token_shards
from playtrends.llm.tokenizer import Tokenizer, get_vocabulary_path
from playtrends.llm.wavelet import WaveletMatrix
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows, text_strategy

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def load_reference_encoder(path: str):
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("length", [0, 1, 63, 64, 512, 513, 70_000])
@pytest.mark.parametrize("alphabet", [1, 5, 50_000, 200_000])
def test_wavelet_matrix_matches_plain_array(length, alphabet):
    rng = np.random.default_rng(length)
    ids = (alphabet * rng.random(length) ** 4).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)[::7]), ids[::7])
    for token in {-1, 0, 1, alphabet - 1, 1 << 20, *ids[:5].tolist()}:
        expected = np.flatnonzero(ids.astype(int) == token)
        assert matrix.count(token) == len(expected)
        assert np.array_equal(matrix.locate(token), expected)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(words, "_CACHE_BYTES", 2000)
    path = get_vocabulary_path(name)
    tokenizer = Tokenizer(spark, path, 1)
    reference_encode = load_reference_encoder(path)

    @given(st.lists(text_strategy | st.none(), min_size=1, max_size=8))
    @settings(max_examples=300, deadline=None, database=None)
    def assert_matches_reference(texts):
        ids, lengths = tokenizer.encode(pa.array(texts, pa.string()))
        actual = [part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])]
        assert actual == [reference_encode(text) for text in texts]

    assert_matches_reference()


def test_skips_word_splitting_for_incompatible_tokenizer(spark, tmp_path):
    prefix_tokenizer = tokenizers.Tokenizer.from_file(
        get_vocabulary_path("byte_bpe_50k.json")
    )
    prefix_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_tokenizer.save(path := str(tmp_path / "prefixing.json"))
    ids, _ = Tokenizer(spark, path, 1).encode(pa.array(["One, two.\nThree"]))
    assert ids.tolist() == load_reference_encoder(path)("One, two.\nThree")


def test_shards_store_edge_case_rows_in_order_and_support_lookups(
    spark, sample, tmp_path
):
    rows = edge_case_rows() + read_sample_rows(sample("sf0.001"))
    path = get_vocabulary_path(WORD_TOKENIZER_FILE)
    output_dir = str(tmp_path / "with space é")
    shards = write_token_shards(
        documents(spark, rows), output_dir, Tokenizer(spark, path, 1), 5000
    )
    stored_rows = shards.documents().orderBy("start").collect()
    token_arrays = [np.frombuffer(row.token_ids, "<u4") for row in stored_rows]
    reference_encode = load_reference_encoder(path)

    assert Counter(
        (row.doc_id, *tokens.tolist()) for row, tokens in zip(stored_rows, token_arrays)
    ) == Counter((doc_id, *reference_encode(text)) for doc_id, text in rows)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [*map(len, token_arrays)]
    ).tolist()
    assert all(s.n_tokens <= 5000 or s.n_docs == 1 for s in shards.manifest().collect())

    all_tokens = np.concatenate(token_arrays)
    positions = [0, 4999, 5000, 77_777, len(all_tokens) - 1]
    actual = shards.tokens_at([-1, *positions, len(all_tokens)]).collect()
    assert dict(actual) == {position: all_tokens[position] for position in positions}
    most_common_token = int(np.bincount(all_tokens).argmax())
    counts = {
        token: int((all_tokens == token).sum())
        for token in (1, most_common_token, 49_000)
    }
    assert dict(shards.count(counts).collect()) == counts
    assert sorted(map(tuple, shards.occurrences(most_common_token).collect())) == [
        (row.start + offset, row.doc_id, offset)
        for row, tokens in zip(stored_rows, token_arrays)
        for offset in np.flatnonzero(tokens == most_common_token).tolist()
    ]


def test_empty_table_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    tokenizer = Tokenizer(spark, get_vocabulary_path(WORD_TOKENIZER_FILE), 1)
    shards = write_token_shards(documents(spark, []), str(tmp_path), tokenizer)
    assert shards.documents().isEmpty() and shards.tokens_at([]).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer)


def test_reading_corrupt_shard_raises(tmp_path):
    ids = np.random.default_rng(0).integers(0, 999, 5000, np.uint16)
    shard_path = tmp_path / "shard"
    Shard(pa.array([1]), np.array([5000]), WaveletMatrix.build(ids)).write(
        shard_path.as_uri()
    )
    content = bytearray(shard_path.read_bytes())
    content[len(content) // 2] ^= 1
    shard_path.write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        Shard.read(shard_path.as_uri())


def test_query_checksums_every_document(spark, sample):
    reference_encode = load_reference_encoder(get_vocabulary_path(WORD_TOKENIZER_FILE))
    start = 0
    expected = []
    for doc_id, text in sorted(read_sample_rows(sample("sf0.001"))):
        ids = np.array(reference_encode(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    actual = queries.wavelet_token_shards(spark, sample("sf0.001")).collect()
    assert sorted(map(tuple, actual)) == expected
