"""Tests for language identification, using synthetic languages."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from roostcast.llm import language
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_numbered_documents,
    generate_text,
)

# More languages than fit in one byte of a filter slot. Most of them share an alphabet.
SYLLABLES = {
    **{
        f"l{n}": " ".join(
            Random(n).sample([a + b for a in "bdgkmnrst" for b in "aeiou"], 12)
        )
        for n in range(9)
    },
    "cyrillic": "ка то ми ра не",
    "han": "天 气 鸡 蛋 冷",
}


def make_labelled_texts(seed: int, texts_per_language: int) -> list[tuple]:
    rng = Random(seed)
    texts = [
        (generate_text(rng, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(texts_per_language)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def filters(spark):
    rows = make_labelled_texts(0, 20)
    mislabelled = [(None, text, "l0") for _, text, _ in rows[::40]]
    return language.fit_filters(
        make_documents(spark, rows + mislabelled + EDGE_CASE_ROWS[:1]), slot_bits=18
    )


def test_identifies_language_of_held_out_texts(spark, filters):
    rows = make_labelled_texts(1, 10)
    predictions = collect_rows(
        language.identify_languages(
            make_numbered_documents(spark, [text.upper() for _, text, _ in rows]),
            filters,
        )
    )
    assert [row[1] for row in predictions] == [row[2] for row in rows]
    assert all(0.5 < row[2] <= 1 for row in predictions)


def test_prediction_corrects_for_false_positives_in_saturated_filter(spark):
    rng = Random(2)
    large_vocab_rows = [
        (n, generate_text(rng, 200, " ".join("bcdfghjlpqvwxyz")), "rich")
        for n in range(3)
    ]
    saturated_filters = language.fit_filters(
        make_documents(spark, [*large_vocab_rows, (9, "ka to mi", "poor")]),
        slot_bits=12,
    )
    text = pa.array([generate_text(rng, 300, "ka to mi ra ne su")])
    assert saturated_filters.false_positive_rates[0] > 0.5
    assert replace(saturated_filters, false_positive_rates=np.zeros(2)).predict(text)[
        0
    ].to_pylist() == ["rich"]
    assert saturated_filters.predict(text)[0].to_pylist() == ["poor"]


def test_filter_keeps_requested_languages_and_all_columns(spark, filters):
    docs = make_numbered_documents(
        spark, ["като мира", "天气 鸡蛋", "καλημέρα κόσμε", "12345", None]
    )
    assert_same_rows(
        language.filter_by_language(docs, filters), docs.filter("doc_id < 2")
    )
    assert_same_rows(
        language.filter_by_language(docs, filters, ["han"]), docs.filter("doc_id = 1")
    )


def test_handles_edge_case_rows_and_language_ties(spark):
    tied_filters = language.fit_filters(
        make_documents(spark, [(1, "words", "zz"), (2, "words", "aa")]), slot_bits=12
    )
    result_df = language.identify_languages(
        make_documents(spark, EDGE_CASE_ROWS), tied_filters
    ).selectExpr("doc_id", "lang_pred", "score > 0")
    identified_rows = [(doc_id, "aa", True) for doc_id in (4, 4, 5, None, 6)]
    assert_same_rows(
        result_df,
        [(1, "und", False), (2, "und", False), (3, "und", False), *identified_rows],
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_filters = language.fit_filters(make_documents(spark, []))
    assert collect_rows(
        language.identify_languages(
            make_numbered_documents(spark, ["words"]), empty_filters
        )
    ) == [(0, "und", 0.0)]
    assert language.identify_languages(
        make_documents(spark, []), empty_filters
    ).isEmpty()
