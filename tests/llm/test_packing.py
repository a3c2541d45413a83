"""Tests that bucket boundaries minimise padding and batches include every token within budget."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrends.llm import packing, queries
from playtrends.llm.tokenizer import get_vocabulary_path
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows

SMALL_PACKING_OPTIONS = {"max_length": 512, "buckets": 5, "batch_tokens": 2000}


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=11),
    st.integers(1, 6),
)
@settings(max_examples=300, deadline=None, database=None)
def test_bucket_boundaries_minimise_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = itertools.combinations(shorter, min(num_buckets - 1, len(shorter)))
    boundaries = packing.find_bucket_boundaries(histogram, num_buckets)
    assert len(set(boundaries)) == len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, longest]) for candidate in candidates
    )


def test_batches_contain_every_token_exactly_once(spark, sample):
    rows = edge_case_rows() + read_sample_rows(sample("sf0.001"))
    tokenizer = queries.load_training_tokenizer(spark)
    packed_df = packing.pack(documents(spark, rows), tokenizer, **SMALL_PACKING_OPTIONS)
    actual = packed_df.collect()

    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_vocabulary_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*reference_tokenizer.encode(text or "").ids, 50256], "<u2")
        for chunk_index, start in enumerate(range(0, len(ids), 512)):
            expected[doc_id, chunk_index, ids[start : start + 512].tobytes()] += 1
    assert Counter((row.doc_id, row.piece, row.token_ids) for row in actual) == expected

    boundaries = packing.find_bucket_boundaries(
        Counter(row.n_tokens for row in actual), 5
    )
    batches = defaultdict(list)
    for row in sorted(actual, key=lambda row: row.batch_slot):
        expected_length = min(
            boundary for boundary in boundaries if boundary >= row.n_tokens
        )
        assert row.padded_length == boundaries[row.bucket] == expected_length
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert [row.batch_slot for row in batch] == list(range(len(batch)))
        assert len(batch) * length <= 2000
        partial_batch_counts[length] += len(batch) < 2000 // length
    assert max(partial_batch_counts.values()) <= 1

    for batch in packing.build_padded_batches(
        packed_df, tokenizer.dtype, pad_id=65535
    ).collect():
        matrix = np.frombuffer(batch.token_ids, "<u2").reshape(-1, batch.padded_length)
        sequences = batches[batch.batch_id]
        assert [ids[ids != 65535].tobytes() for ids in matrix] == [
            seq.token_ids for seq in sequences
        ]
        assert batch.doc_ids == [seq.doc_id for seq in sequences]


def test_text_cannot_inject_eos_token(spark):
    # Synthetic test data.
    docs = documents(spark, [(1, "one<|endoftext|>two <|endoftext|>")])
    (row,) = packing.build_token_sequences(
        docs, queries.load_training_tokenizer(spark)
    ).collect()
    ids = np.frombuffer(row.token_ids, "<u2")
    assert np.flatnonzero(ids == 50256).tolist() == [len(ids) - 1]


def test_batches_do_not_depend_on_partitioning(spark, sample, setting):
    baseline = queries.length_bucket_batches(spark, sample("sf0.001")).collect()
    setting("spark.sql.shuffle.partitions", "3")
    docs = documents(spark, read_sample_rows(sample("sf0.001"))[::-1], partitions=2)
    assert sorted(
        packing.pack(docs, queries.load_training_tokenizer(spark)).collect()
    ) == sorted(baseline)


def test_handles_empty_input_and_rejects_insufficient_token_budget(spark):
    tokenizer = queries.load_training_tokenizer(spark)
    assert packing.pack(documents(spark, []), tokenizer).isEmpty()
    with pytest.raises(ValueError):
        packing.pack(documents(spark, []), tokenizer, max_length=100, batch_tokens=99)
