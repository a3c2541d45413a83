"""Tests that streaming dedup matches reference SQL across batches, restarts and hash collisions."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from playtrends.llm import queries
from playtrends.llm.exact_dedup import DedupIndex, drop_exact_duplicates
from playtrends.llm.queries_sql import EXACT_DUPLICATES
from tests.compare import physical_plan
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows

FIRST_BATCH = [
    (5, "a b"),
    (6, "ab"),
    (7, "cd"),
    (8, "😀 e"),
    (9, "a\u00a0b"),
    *edge_case_rows(),
]
SECOND_BATCH = [
    (4, "a\tb"),
    (3, "ab"),
    (20, " c d "),
    (21, "😀e"),
    (22, "Ab"),
    (None, "a\nb"),
    (23, None),
]


def to_arrow_table(rows):
    ids, texts = zip(*rows)
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": texts, "_metadata": ids}
    )


def reference_dedup_decisions(rows):
    return (
        duckdb.from_arrow(to_arrow_table(rows))
        .query("documents", EXACT_DUPLICATES)
        .fetchall()
    )


@pytest.fixture
def inbox(tmp_path):
    (input_dir := tmp_path / "in box [1]").mkdir()
    pq.write_table(
        to_arrow_table(FIRST_BATCH), input_dir / "early.parquet", row_group_size=4
    )
    return input_dir


def test_state_is_recovered_after_restart_and_failed_batch(
    spark, inbox, tmp_path, monkeypatch
):
    index = DedupIndex(spark, str(tmp_path / "index")).ingest(str(inbox))
    actual = index.decisions().drop("identity").collect()
    assert Counter(actual) == Counter(reference_dedup_decisions(FIRST_BATCH))

    def record_and_fail(self, batch_df, batch_id, original_record=DedupIndex._record):
        original_record(self, batch_df, batch_id)
        raise RuntimeError("stopped before the commit")

    pq.write_table(to_arrow_table(SECOND_BATCH), inbox / "late.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DedupIndex, "_record", record_and_fail)
        index.ingest(str(inbox))
    actual = (
        index.ingest(str(inbox))
        .ingest(str(inbox))
        .decisions()
        .drop("identity")
        .collect()
    )
    assert Counter(actual) == Counter(
        reference_dedup_decisions(FIRST_BATCH + SECOND_BATCH)
    )
    assert "RocksDB" in (tmp_path / "index/state/offsets/1").read_text()


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, inbox, tmp_path):
    pq.write_table(to_arrow_table(SECOND_BATCH), inbox / "late.parquet")
    index = DedupIndex(
        spark, str(tmp_path / "index"), lambda content: length(content) % 2
    )
    actual = index.ingest(str(inbox), batch_bytes=1).decisions().collect()
    assert len(list((tmp_path / "index/ledger").glob("batch=*"))) == 2
    expected = reference_dedup_decisions(FIRST_BATCH + SECOND_BATCH)
    assert Counter(row[:4] for row in actual) == Counter(row[:4] for row in expected)


def test_drop_duplicates_preserves_columns_and_shuffles_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(spark, FIRST_BATCH + SECOND_BATCH)
    deduped_df = drop_exact_duplicates(docs)
    assert (
        len(re.findall(r"\) Exchange\nInput .*document#", physical_plan(deduped_df)))
        == 1
    )
    actual = deduped_df.collect()
    expected = [
        doc_id
        for doc_id, _, _, is_kept, _ in reference_dedup_decisions(
            FIRST_BATCH + SECOND_BATCH
        )
        if is_kept
    ]
    assert Counter(row.doc_id for row in actual) == Counter(expected)
    assert set(actual) <= set(docs.collect())
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, sample):
    result_df = queries.exact_duplicates(spark, sample("sf0.01"))
    assert sorted(result_df.collect()) == sorted(
        reference_dedup_decisions(read_sample_rows(sample("sf0.01")))
    )
    assert "Python" not in physical_plan(result_df)
