"""Tests that the recursive SQL BPE encoder matches tiktoken and that decoding round-trips."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrends.llm import bpe, queries
from playtrends.llm.tokenizer import get_vocabulary_path
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows, text_strategy


@pytest.fixture(scope="module")
def rank_path():
    return get_vocabulary_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(rank_path):
    return bpe.Codec(Path(rank_path).read_bytes())


@pytest.fixture(scope="module")
def expected_ids(rank_path):
    lines = map(bytes.split, Path(rank_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference_encoding.encode_ordinary(text or ""), "<u4"
    ).tobytes()


@given(
    texts=st.lists(
        text_strategy | st.text(st.characters(exclude_categories=["Cn", "Cs"]))
    )
)
@settings(max_examples=150, deadline=None, database=None)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_merge_ties_and_words_around_length_limit(codec, expected_ids):
    rng = random.Random(2)
    lengths = (3, 5, 17, 255, 256, 257, 20_000)
    alphabets = ("a", "ab", "-=", "eéth")
    texts = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in lengths
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_decodes_texts_spanning_multiple_batches(codec, monkeypatch):
    monkeypatch.setattr(bpe, "_DECODED_AT_ONCE", 5)
    texts = ["", "😀" * 9, "", "a", "several more words than one query takes", ""]
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == [
        t.encode() for t in texts
    ]


def test_decode_rejects_unknown_token_id(codec):
    with pytest.raises(ValueError, match="50256"):
        codec.decode(pa.array([np.array([5, 50256], "<u4").tobytes()]))


def test_handles_edge_case_rows_and_empty_input(spark, rank_path, expected_ids):
    encoded_df = bpe.encode(documents(spark, edge_case_rows()), rank_path)
    assert Counter(encoded_df.collect()) == Counter(
        (i, expected_ids(t)) for i, t in edge_case_rows()
    )
    with_null_df = encoded_df.union(spark.sql("SELECT 1, NULL"))
    assert Counter(bpe.decode(with_null_df, rank_path).collect()) == Counter(
        (doc_id, (text or "").encode())
        for doc_id, text in [*edge_case_rows(), (1, None)]
    )
    assert bpe.encode_and_decode(documents(spark, []), rank_path).isEmpty()


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample, expected_ids):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(raw).hexdigest(),
        )
        for doc_id, text in sorted(read_sample_rows(sample("sf0.01")))
        for ids, raw in [(expected_ids(text), text.encode())]
    ]
    assert sorted(queries.bpe_round_trip(spark, sample("sf0.01")).collect()) == expected
