"""Tests that each pipeline stage feeds the next and that all remaining documents are packed."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from playtrends.llm.queries import read_table
from tests.llm.corpus import edge_case_rows, with_conflicting_columns
from tests.llm.test_exact_dedup import reference_dedup_decisions
from tests.llm.test_simhash import reference_dedup_results


def test_chained_stages_handle_edge_case_rows(spark, sample, tmp_path):
    sample_df = read_table(spark, sample("sf0.001"), "documents")
    longest = sample_df.orderBy("n_chars").tail(1)[0]
    # Synthetic rows: two texts to filter out, an exact duplicate and a near duplicate.
    synthetic_rows = [(3000, "12 34 !!"), (3001, "άγνωστη γραφή")]
    synthetic_rows += [(3002, longest.text + "\n"), (3003, longest.text + " the")]
    extra_df = spark.createDataFrame(
        edge_case_rows() + synthetic_rows, "doc_id long, text string"
    )
    docs = with_conflicting_columns(
        sample_df.unionByName(extra_df, allowMissingColumns=True)
    )

    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, "unused").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append([row[:2] for row in docs.collect()])
    lang_filtered, exact_deduped, near_deduped, sequences = stage_outputs

    ids = {doc_id for doc_id, _ in lang_filtered}
    assert ids >= {*range(200), 3002, 3003} and not ids & {1000, 1007, 1014, 3000, 3001}
    expected_ids = [
        doc_id
        for doc_id, _, _, is_kept, _ in reference_dedup_decisions(lang_filtered)
        if is_kept
    ]
    assert Counter(doc_id for doc_id, _ in exact_deduped) == Counter(expected_ids)
    assert 3002 in expected_ids and longest.doc_id not in expected_ids
    canonical_rows = [
        row
        for row, result in zip(exact_deduped, reference_dedup_results(exact_deduped))
        if row[0] == result[2]
    ]
    assert Counter(near_deduped) == Counter(canonical_rows) and 3003 not in dict(
        near_deduped
    )
    assert Counter(i for i, chunk_index in sequences if chunk_index == 0) == Counter(
        i for i, _ in near_deduped
    )


def test_runs_on_sample_data_and_empty_input(spark, sample, tmp_path):
    docs = read_table(spark, sample("sf0.001"), "documents")
    packed_ids_df = (
        corpus_pipeline.run(spark, sample("sf0.001")).select("doc_id").distinct()
    )
    assert 150 < packed_ids_df.count() <= docs.select("text").distinct().count()
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
