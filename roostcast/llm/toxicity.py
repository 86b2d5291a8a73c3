"""Toxicity grading by cumulative-link ordinal regression on sparse text features.

A single weight vector scores each text, and ordered thresholds divide the scores into grades:
P(grade > k) = sigmoid(score - threshold k). Features are binary indicators of words and word prefixes,
so an insult has the same weight in a long text as in a short one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.llm.letters import LetterRuns
from roostcast.llm.optimize import minimise
from roostcast.llm.texts import (
    to_list_array,
    doc_id,
    list_offsets,
    map_batches,
    map_texts,
    offsets_to_segment_ids,
    slice_batches,
    split_words,
    text_or_empty,
)
from roostcast.sources.folders import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
MAX_EXAMPLES = 20_000
MAX_FEATURES = 1024
MIN_FEATURE_DOCS = 2
L1_PENALTY = 0.2
L2_PENALTY = 0.002
TRAINING_STEPS = 400


@dataclass(frozen=True)
class SeverityModel:
    """Sorted hashes of the ``features``, their ``weights``, and ascending ``thresholds``, one per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        _, text_idx, feature_idx = _extract_features(texts, self.features)
        return np.bincount(text_idx, self.weights[feature_idx], len(texts)).astype(
            float
        )


def sample_training_data(
    docs: DataFrame, grades: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the ``text`` and ``grade`` of at most ``max_examples`` labelled documents, sampled by id hash.

    Rows of ``grades`` with a null id, or a null or negative grade, are dropped. If an id has several grades,
    the highest is used.
    """
    labels = grades.select(doc_id(), F.col("grade").cast("int")).filter("grade >= 0")
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select(doc_id()), "doc_id", "semi")
    )
    sampled_labels = labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    sample = docs.select(doc_id(), text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        sample.groupBy("doc_id", "grade").agg(F.max("text").alias("text")), "graded"
    )


def fit(sample: DataFrame, max_features: int = MAX_FEATURES) -> SeverityModel:
    """Fit a severity model on a bounded sample of ``text`` and ``grade``; see ``sample_training_data``.

    Spark selects the ``max_features`` features most correlated with a high grade, and only those are
    collected to the driver. If no example is above grade 0, the model predicts every text as non-toxic.
    """
    features, *training_arrays = _build_training_arrays(sample, max_features)
    return SeverityModel(
        features, *fit_cumulative_link(*training_arrays, len(features))
    )


def fit_from_flags(
    docs: DataFrame,
    flags: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> SeverityModel:
    """Fit a three-grade model from a binary ``toxic`` label (0 or 1) per ``doc_id``.

    An initial binary model scores each text for abusive language. Flagged texts scoring above their median
    get grade 2 and the rest grade 1, so any grade above 0 still means toxic.
    """
    sample = sample_training_data(
        docs, flags.select("doc_id", F.col("toxic").alias("grade")), max_examples
    )
    features, example_idx, feature_idx, grades = _build_training_arrays(
        sample, max_features
    )
    if (is_flagged := grades > 0).any():
        weights, _ = fit_cumulative_link(
            example_idx, feature_idx, grades, len(features)
        )
        scores = np.bincount(example_idx, weights[feature_idx], len(grades))
        grades = is_flagged * (1 + (scores > np.median(scores[is_flagged])))
    return SeverityModel(
        features, *fit_cumulative_link(example_idx, feature_idx, grades, len(features))
    )


def grade(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, expected ``severity``, median ``grade``, ``toxic_probability`` and ``toxic`` per row.

    A text is toxic if P(grade > 0) exceeds 0.5. A null or empty text has no features and
    scores like any non-abusive text. Duplicate rows and null ids are preserved.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        p_above = _sigmoid(model.scores(texts)[:, None] - model.thresholds)
        return [
            p_above.sum(axis=1),
            (p_above > 0.5).sum(axis=1, dtype=np.int32),
            p_above[:, 0],
            p_above[:, 0] > 0.5,
        ]

    return map_texts(
        docs,
        predict_batch,
        "severity double, grade int, toxic_probability double, toxic boolean",
    )


def fit_cumulative_link(
    example_idx: np.ndarray,
    feature_idx: np.ndarray,
    grades: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood on sparse (example, feature) index pairs.

    Thresholds are parameterised as the first threshold followed by log gaps, which keeps them ordered.
    """
    num_thresholds = int(grades.max(initial=0))
    if not num_thresholds:
        return np.zeros(num_features), np.array([np.inf])

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:num_features], np.cumsum(
            [params[num_features], *np.exp(params[num_features + 1 :])]
        )

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, thresholds = unpack(params)
        score = np.bincount(example_idx, weights[feature_idx], len(grades))
        bounds = np.array([-np.inf, *thresholds, np.inf])
        # P(grade) = sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper))
        p_above = _sigmoid(score - bounds[grades + 1])
        p_below = _sigmoid(bounds[grades] - score)
        gap_term = 1 / np.expm1(np.minimum(np.diff(bounds), 700))[grades]
        bound_grad = np.bincount(
            grades, p_below + gap_term, num_thresholds + 2
        ) - np.bincount(grades + 1, p_above + gap_term, num_thresholds + 2)
        gap_grad = np.cumsum(bound_grad[-2:0:-1])[::-1] * [1, *np.diff(thresholds)]
        return np.append(
            np.bincount(feature_idx, (p_above - p_below)[example_idx], num_features)
            + L2_PENALTY * weights,
            gap_grad,
        )

    l1_penalties = np.append(
        np.full(num_features, L1_PENALTY), np.zeros(num_thresholds)
    )
    return unpack(
        minimise(
            gradient,
            np.zeros(num_features + num_thresholds),
            TRAINING_STEPS,
            0.3,
            l1_penalties,
        )
    )


def _build_training_arrays(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, ...]:
    """Return the selected feature hashes, the sparse (example, feature) indices, and each example's grade."""
    num_examples, mean_grade = sample.agg(F.count("*"), F.avg("grade")).first()
    batch_stats = map_batches(
        sample.select("grade", text_or_empty()),
        _aggregate_feature_stats,
        "feature long, docs long, grades double",
    )
    feature_stats = batch_stats.groupBy("feature").agg(
        F.sum("docs").alias("docs"), F.sum("grades").alias("grades")
    )
    trend_score = (F.col("grades") - F.col("docs") * F.lit(mean_grade)) / F.sqrt(
        F.col("docs") * (num_examples + 1 - F.col("docs"))
    )
    ranked = feature_stats.filter(
        (F.col("docs") >= MIN_FEATURE_DOCS) & (trend_score > 0)
    ).orderBy(trend_score.desc(), "feature")
    features = np.sort(
        np.array([row.feature for row in ranked.take(max_features)], np.int64)
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        _, text_idx, feature_idx = _extract_features(texts, features)
        return [
            to_list_array(
                feature_idx.astype(np.int32),
                np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            )
        ]

    grades, encoded = (
        map_texts(sample, encode_batch, "present array<int>", keep=["grade"])
        .toArrow()
        .columns
    )
    encoded = encoded.combine_chunks()
    return (
        features,
        offsets_to_segment_ids(list_offsets(encoded)),
        encoded.flatten().to_numpy(),
        grades.to_numpy(),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``vocabulary``, built from the texts if not given, and the distinct (text, feature) index pairs."""
    words = split_words(texts)
    word_idx, hashes = LetterRuns(words.distinct).stems(STEM_LENGTHS)
    hashes = hashes.view(np.int64)
    if vocabulary is None:
        vocabulary, feature_idx = np.unique(hashes, return_inverse=True)
    else:
        feature_idx = np.searchsorted(vocabulary, hashes)
        in_vocabulary = (feature_idx < len(vocabulary)) & (
            np.append(vocabulary, 0)[feature_idx] == hashes
        )
        word_idx = word_idx[in_vocabulary]
        feature_idx = feature_idx[in_vocabulary]
    token_features = to_list_array(
        feature_idx, np.searchsorted(word_idx, np.arange(len(words.distinct) + 1))
    ).take(words.codes)
    pairs = np.sort(
        offsets_to_segment_ids(list_offsets(token_features)[words.offsets]) << 32
        | token_features.flatten().to_numpy()
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF


def _aggregate_feature_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, text_idx, feature_idx = _extract_features(batch["text"])
        grade_sums = np.bincount(
            feature_idx, batch["grade"].to_numpy()[text_idx]
        ).astype(float)
        yield pa.record_batch(
            {
                "feature": features,
                "docs": np.bincount(feature_idx),
                "grades": grade_sums,
            }
        )
