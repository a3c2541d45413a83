"""Train a language identification model on labelled documents and segment mixed-language text."""

from __future__ import annotations

import dataclasses
import itertools
from collections import defaultdict
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, when, zeroifnull

from playtrends.llm.arrays import iter_bounded_slices, sizes_to_offsets, release_memory
from playtrends.llm.scripts import FEATURE_BITS, NGRAM_LENGTHS, SCRIPTS, Words
from playtrends.tasks import Batches, map_batches, ship_library

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.5
# Each language adds half a megabyte to the broadcast model.
MAX_LANGUAGES = 256

_NUM_FEATURES = 1 << FEATURE_BITS
_SMOOTHING = 0.1
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Cap on a single word's penalty against a candidate, so an isolated name cannot start a span.
_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e6
_SLICE_BYTES = 3 << 20
_SCORE_BYTES = 16 << 20
_SPAN_FIELDS = "start: int, end: int, lang: string, score: double"
_RESULT_SCHEMA = f"lang string, score double, spans array<struct<{_SPAN_FIELDS}>>"


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and the scripts used by each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Score each language (row) for each distinct word (column), relative to the best language.

        An extra last row represents ``und``, the only candidate for scripts that no language uses.
        """
        candidates = self.scripts[:, words.scripts]
        scores = np.zeros((len(self.languages) + 1, len(words.scripts)), np.float32)
        starts = sizes_to_offsets(words.widths)[:-1]
        for features in words.features():
            for lang_id in np.flatnonzero(candidates.any(axis=1)):
                scores[lang_id] += np.add.reduceat(
                    self.weights[lang_id].take(features), starts
                )
        candidates = np.vstack([candidates, ~candidates.any(axis=0)])
        best_scores = np.where(candidates, scores, -np.inf).max(axis=0)
        # Rescale, as overlapping n-grams of different lengths count the same letters repeatedly.
        relative_scores = np.maximum(
            (scores - best_scores) / NGRAM_LENGTHS, -_WORD_EVIDENCE
        )
        return np.where(candidates, relative_scores, np.float32(_EXCLUDED_SCORE))


def train(docs_df: DataFrame) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full ``text`` of rows with a ``lang``.

    Rows with no label, no letters or the label ``und`` are ignored. Duplicate rows are counted on
    every occurrence. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled_df = docs_df.select(col("lang").cast("string"), col("text").cast("string"))
    labelled_df = labelled_df.filter(col("lang") != UNDETERMINED)
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    partial_counts_df = map_batches(
        labelled_df, _count_features, "lang string, cell long, n long"
    )
    totals = (
        partial_counts_df.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    lang_ids = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts = np.zeros((len(languages), _NUM_FEATURES + SCRIPTS))
    counts[lang_ids, totals["cell"].to_numpy()] = totals["n"].to_numpy()
    ngram_counts = counts[:, :_NUM_FEATURES]
    script_counts = counts[:, _NUM_FEATURES:]
    # N-grams unseen in training get zero weight, so they favour no language.
    is_seen = ngram_counts.any(axis=0)
    smoothed_totals = (
        ngram_counts.sum(axis=1, keepdims=True) + _SMOOTHING * is_seen.sum()
    )
    weights = (np.log((ngram_counts + _SMOOTHING) / smoothed_totals) * is_seen).astype(
        np.float32
    )
    script_mask = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(tuple(languages), weights, script_mask)


def detect_language(
    spark: SparkSession,
    text: Column,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
) -> Column:
    """Return a struct of the detected ``lang``, ``score`` and ``spans`` for the full text.

    Each word's candidates are limited to languages that use its script. Viterbi decoding then finds
    the labels that maximise the total word score, minus ``switch_penalty`` per language change. A
    span is a half-open range of code points with its ``lang`` and that language's probability as
    ``score``. Spans in a script unknown to the model are labelled ``und``.

    A language's overall score is the fraction of the text's letters in its spans, weighted by span
    probability. The top-scoring language is returned, with ties broken alphabetically, so a text
    entirely in an unknown script gets a trained language with score 0. Null texts and texts with no
    letters get ``und``, score 0 and no spans. A model with no languages labels every text ``und``.
    """
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    slice_bytes = min(_SLICE_BYTES, _SCORE_BYTES // (len(model.languages) + 1))

    @arrow_udf(_RESULT_SCHEMA)
    def label(texts: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(texts, slice_bytes)
        predictions = [
            _predict_languages(Words(chunk), broadcast_model.value, switch_penalty)
            for chunk in chunks
        ]
        release_memory()
        return pa.concat_arrays(predictions)

    return label(text.cast("string"))


def detect_document_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id`` and the ``detect_language`` fields for every row, including duplicates."""
    prediction = detect_language(
        docs_df.sparkSession, col("text"), model, switch_penalty
    )
    return docs_df.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose text is in ``languages`` (default: all trained languages), unchanged.

    Spans in those languages, weighted by probability, must cover at least ``min_score`` of the total
    span length, so a text may mix them freely. Texts with no letters are always dropped. If the
    model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs_df.filter(col("text").rlike(r"\p{L}"))
    spans = detect_language(docs_df.sparkSession, col("text"), model)["spans"]
    allowed_languages = list(model.languages if languages is None else languages)

    def add_weighted_margin(acc: Column, span: Column) -> Column:
        score = when(span["lang"].isin(allowed_languages), span["score"]).otherwise(0)
        return zeroifnull(acc) + (span["end"] - span["start"]) * (score - min_score)

    return docs_df.filter(
        aggregate(spans, lit(None).cast("double"), add_weighted_margin) >= 0
    )


def viterbi_spans(
    scores: np.ndarray,
    word_ids: np.ndarray,
    text_offsets: np.ndarray,
    switch_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and state of each span on each text's Viterbi path.

    Word ``i`` has emission score ``scores[state, word_ids[i]]``. The forward pass is vectorised
    across texts, one word position per step.
    """
    word_counts = np.diff(text_offsets)
    # Order words by position in their text, longest text first, so each step is a contiguous slice.
    positions = np.arange(len(word_ids)) - np.repeat(text_offsets[:-1], word_counts)
    step_offsets = sizes_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-word_counts)), word_counts
    )
    packed_word_ids = np.empty_like(word_ids)
    packed_word_ids[packed_indices] = word_ids
    path_scores = scores.take(packed_word_ids, axis=1)
    for (prev_start, step_start), end in zip(
        itertools.pairwise(step_offsets.tolist()), step_offsets[2:].tolist()
    ):
        prev_scores = path_scores[:, prev_start : prev_start + end - step_start]
        path_scores[:, step_start:end] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -switch_penalty
        )
    path_scores -= path_scores.max(axis=0)

    # Backtrack, switching state at the last word where it trailed the best by more than the penalty.
    switch_masks = [
        (row < -switch_penalty)[packed_indices].tobytes() for row in path_scores
    ]
    spans = []
    for start, end in itertools.pairwise(text_offsets.tolist()):
        while end > start:
            state = path_scores[:, packed_indices[end - 1]].argmax()
            end = max(start, switch_masks[state].rfind(1, start, end) + 1)
            spans.append((end, state))
    return tuple(np.array(sorted(spans), np.int64).reshape(-1, 2).T)


def _count_features(batches: Batches) -> Batches:
    """Yield a task's partial counts per language. ``cell`` indexes n-grams first, then scripts."""
    counts_by_lang = defaultdict(lambda: np.zeros(_NUM_FEATURES + SCRIPTS))
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = counts_by_lang[lang.as_py()]
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for words in map(Words, iter_bounded_slices(texts, _SLICE_BYTES)):
                frequencies = np.bincount(words.kinds).astype(float)
                counts[_NUM_FEATURES:] += np.bincount(
                    words.scripts, frequencies, SCRIPTS
                )
                frequencies = np.repeat(frequencies, words.widths)
                for features in words.features():
                    counts[1:_NUM_FEATURES] += np.bincount(
                        features, frequencies, _NUM_FEATURES
                    )[1:]
        release_memory()
    for lang, counts in counts_by_lang.items():
        indices = np.flatnonzero(counts)
        columns = [
            pa.repeat(lang, len(indices)),
            indices,
            counts[indices].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "cell", "n"])


def _predict_languages(
    words: Words, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    undetermined_id = len(model.languages)
    scores = model.word_scores(words)
    first_words, states = viterbi_spans(
        scores, words.kinds, words.text_offsets, switch_penalty
    )
    last_words = np.append(first_words, len(words.kinds))[1:] - 1

    span_scores = np.array(
        [np.add.reduceat(row[words.kinds], first_words, dtype=float) for row in scores]
    )
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    span_probs = likelihoods[states, np.arange(len(states))] / likelihoods.sum(axis=0)
    span_bounds = [
        words.starts[first_words].astype(np.int32),
        words.ends[last_words].astype(np.int32),
    ]
    fields = [*span_bounds, labels.take(states), span_probs]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang", "score"])

    span_offsets = np.searchsorted(first_words, words.text_offsets)
    text_ids = np.arange(len(span_offsets) - 1)
    span_text_ids = np.repeat(text_ids, np.diff(span_offsets))
    letters_per_span = np.add.reduceat(words.ends - words.starts, first_words)
    weighted_counts = np.zeros((len(text_ids), len(labels)))
    np.add.at(
        weighted_counts,
        (span_text_ids, states),
        letters_per_span * span_probs * (states != undetermined_id),
    )
    letters_per_text = np.bincount(span_text_ids, letters_per_span, len(text_ids))
    best_lang_ids = np.where(
        letters_per_text > 0, weighted_counts.argmax(axis=1), undetermined_id
    )
    text_scores = weighted_counts[text_ids, best_lang_ids] / np.maximum(
        letters_per_text, 1
    )
    fields = [
        labels.take(best_lang_ids),
        text_scores,
        pa.ListArray.from_arrays(span_offsets, spans),
    ]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])
