"""Tests for language identification and mixed-language span detection. Texts are synthetic."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from playtrends.llm import language, queries
from tests.builders import create_df
from tests.llm.corpus import documents, edge_case_rows

PHRASES = {
    "en": "the weather was nice and they walked through the town with their children",
    "de": "das Wetter war schön und sie gingen mit ihren Kindern durch die Stadt zurück",
    "ru": "погода была хорошая и они гуляли по городу со своими детьми",
    "hi": "मौसम अच्छा था और वे अपने बच्चों के साथ शहर में घूमे",
    "ja": "天気が良かったので彼らは子供たちと町を歩きました",
}


def create_labelled_df(spark, rows):
    return create_df(spark, "lang string, text string", rows).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    noise = [(None, "unlabelled"), ("fr", None), ("es", "123"), ("und", "undetermined")]
    return language.train(create_labelled_df(spark, [*PHRASES.items()] * 50 + noise))


@pytest.mark.parametrize("penalty", [0, 0.5, 2, 50])
def test_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(3)
    scores = -rng.integers(0, 4, (3, 20)).astype(np.float32)
    offsets = np.cumsum([0, 6, 0, 1, 7, 2, 7, 0, 5])
    word_ids = rng.integers(0, 20, offsets[-1])
    span_starts, states = language.viterbi_spans(scores, word_ids, offsets, penalty)
    labels = np.repeat(states, np.diff([*span_starts, len(word_ids)]))

    def score_path(path, words):
        return scores[list(path), words].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )

    for start, end in itertools.pairwise(offsets):
        paths, words = (
            itertools.product(range(3), repeat=end - start),
            word_ids[start:end],
        )
        assert score_path(labels[start:end], words) == max(
            score_path(path, words) for path in paths
        )


def test_detects_spans_in_mixed_language_text(spark, model):
    assert model.languages == ("de", "en", "hi", "ja", "ru")
    segments = [
        *PHRASES.items(),
        ("und", "γράμματα"),
        ("en", f"{PHRASES['en']} und {PHRASES['en']}"),
    ]
    text = "😀 " + ". ".join(phrase for _, phrase in segments)
    docs = documents(spark, [(1, text)])
    (prediction,) = language.detect_document_languages(docs, model).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang == "en" and 0.4 < prediction.score < 0.6
    for languages, expected_count in ((None, 1), (["en", "de"], 1), (["en"], 0)):
        assert (
            language.filter_by_language(docs, model, 0.6, languages).count()
            == expected_count
        )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *edge_case_rows(),
        (1, "12 + 3 = 15 \u0301"),
        (2, "μόνο ελληνικά"),
        (3, "Город"),
    ]
    docs = documents(spark, rows, partitions=8)
    predictions = language.detect_document_languages(docs, model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        assert (
            (row.lang == "und")
            == (not any(map(str.isalpha, text or "")))
            == (not row.spans)
        )
        assert 0 <= row.score <= 1
    assert predictions[-2].score == 0 and predictions[-1][1:3] == ("ru", 1)

    filtered_df = language.filter_by_language(docs, model, languages=["ru"])
    assert filtered_df.collect() == docs.filter("doc_id = 3").collect()


def test_handles_missing_labels_and_empty_input(spark, model):
    empty_model = language.train(create_labelled_df(spark, [(None, "no label")]))
    docs = documents(spark, [(1, "some words"), (2, "42"), (3, None)])
    assert {
        row[1:3]
        for row in language.detect_document_languages(docs, empty_model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in language.filter_by_language(docs, empty_model).collect()
    ] == [1]
    assert language.train(create_labelled_df(spark, [])).languages == ()
    assert language.detect_document_languages(documents(spark, []), model).isEmpty()


def test_accuracy_on_held_out_documents(spark, sample):
    docs = queries.read_table(spark, sample("sf0.01"), "documents")
    predictions_df = queries.document_languages(spark, sample("sf0.01")).join(
        docs, "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    held_out_count, accuracy = (
        predictions_df.filter("held_out").agg(count("*"), avg(is_correct)).first()
    )
    assert held_out_count > 200 and accuracy >= 0.98
