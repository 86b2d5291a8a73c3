"""Tests for ordinal toxicity grading. The insults are made-up words."""

from random import Random

import numpy as np
import pytest

from roostcast.llm import toxicity
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_numbered_documents,
    generate_text,
)
from tests.tables import make_dataframe

INSULTS = ["", "grumpf", "zwackel", "quoxx"]


def make_graded_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and their grades, each determined by one word stem with a random suffix."""
    rng = Random(seed)
    grades = rng.choices(range(4), [5, 2, 1, 1], k=count)
    return [
        f"{generate_text(rng, 30)} {INSULTS[grade]}{generate_text(rng, 30)}"
        for grade in grades
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = make_graded_texts(1, 600)
    labels = make_dataframe(
        spark,
        "doc_id BIGINT, grade INT",
        [*enumerate(grades), (0, None), (None, 3), (5000, 9), (1, -1)],
    )
    return toxicity.fit(
        toxicity.sample_training_data(
            make_numbered_documents(spark, [*texts, None]), labels, max_examples=500
        )
    )


def test_held_out_grades_and_expected_severities(spark, model):
    texts, grades = make_graded_texts(2, 200)
    predictions = toxicity.grade(
        make_numbered_documents(spark, texts), model
    ).toPandas()
    assert (predictions.grade == grades).mean() >= 0.97
    assert (predictions.severity - grades).abs().mean() < 0.1
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()


def test_fit_recovers_known_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((8000, 3)) < 0.5
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted_params = toxicity.fit_cumulative_link(*np.nonzero(features), grades, 3)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.15
    )


def test_model_fit_on_binary_labels_grades_more_insults_higher(spark):
    rng = Random(3)
    insult_counts = rng.choices(range(4), [6, 2, 1, 1], k=400)
    texts = [
        " ".join([generate_text(rng, 40), *rng.sample(INSULTS[1:], count)])
        for count in insult_counts
    ]
    labels = make_dataframe(
        spark,
        "doc_id BIGINT, toxic INT",
        [(doc_id, min(count, 1)) for doc_id, count in enumerate(insult_counts)],
    )
    fitted_model = toxicity.fit_from_flags(
        make_numbered_documents(spark, texts), labels
    )
    graded = toxicity.grade(
        make_numbered_documents(spark, ["kato", "kato Quoxx!", " ".join(INSULTS)]),
        fitted_model,
    )
    assert collect_rows(graded.select("grade", "toxic")) == [
        (0, False),
        (1, True),
        (2, True),
    ]


def test_edge_case_rows_are_non_toxic_and_insult_at_end_of_long_text_is_detected(
    spark, model
):
    rows = [*EDGE_CASE_ROWS, (7, EDGE_CASE_ROWS[-1][1] + " zwackelto")]
    graded = toxicity.grade(make_documents(spark, rows), model).select(
        "doc_id", "toxic"
    )
    assert_same_rows(graded, [(doc_id, doc_id == 7) for doc_id, *_ in rows])


def test_model_without_training_data_predicts_non_toxic(spark):
    untrained_model = toxicity.fit_from_flags(
        make_documents(spark, []), make_dataframe(spark, "doc_id BIGINT, toxic INT", [])
    )
    assert collect_rows(
        toxicity.grade(make_numbered_documents(spark, ["quoxx"]), untrained_model)
    ) == [(0, 0.0, 0, 0.0, False)]
    assert toxicity.grade(make_documents(spark, []), untrained_model).isEmpty()
