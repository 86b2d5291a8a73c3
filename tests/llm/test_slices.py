"""Test that a text gives the same result alone or with other texts in its slice. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from roostcast.llm import language, pii, texts, toxicity
from roostcast.llm.letters import LetterRuns
from roostcast.llm.minhash import MinHash
from roostcast.llm.tokenizer import WordTokenizer
from tests.compare import collect_rows

TEXT_FRAGMENTS = [
    *" \n.:@İ🐔\0",
    "Dr. ",
    "Anna",
    "anna",
    "password=",
    "x1",
    "a.b@c.de",
    "12",
]


@pytest.fixture(scope="module")
def computations() -> list:
    bloom_filters = language.LanguageBloomFilters(
        ("a", "b"), (np.arange(256, dtype=np.uint8) % 4)[:, None], np.zeros(2)
    )
    severity_model = toxicity.SeverityModel(
        LetterRuns(pa.array(["anna"])).stems([9])[1].view(np.int64), np.ones(1), None
    )
    tokenizer = WordTokenizer()
    return [
        lambda batch: pii.predict_spans(batch, pii.default_model()),
        lambda batch: bloom_filters.predict(batch)[1].tolist(),
        lambda batch: severity_model.scores(batch).tolist(),
        lambda batch: MinHash().signature_bytes(batch).to_pylist(),
        lambda batch: tokenizer.prefix_counts(batch).to_pylist(),
        lambda batch: tokenizer.ids(batch).to_pylist(),
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    given_texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(given_texts=["", " ", ".", "a", "Dr.", "Anna"])
def test_batch_results_match_single_text_results(computations, given_texts):
    batch = pa.array(given_texts)
    for compute in computations:
        assert compute(batch) == [
            compute(batch.slice(index, 1))[0] for index in range(len(batch))
        ]


def test_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["x" * size for size in (4, 4, 4, 30, 0, 9, 9)]})
    assert [
        len(batch_slice)
        for batch_slice in texts.slice_batches([batch.slice(0, 0), batch])
    ] == [3, 1, 2, 1]


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert collect_rows(
        texts.map_texts(invalid_docs, lambda batch: [batch], "read string")
    ) == [(1, "a\N{REPLACEMENT CHARACTER}")]
