"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roostcast.llm import crf, pii
from roostcast.llm.pii_examples import generate_synthetic_examples
from roostcast.llm.pii_patterns import find_pattern_spans
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_numbered_documents

TEXT_FRAGMENTS = [
    *"a@.-_+ (1",
    "b.c",
    "25",
    "256",
    "007",
    "1.2.",
    "4242 4242 ",
    "é",
    "x@y.z",
    "٣",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                map(
                    int,
                    "".join(
                        str(digit * (1 + n % 2)) for n, digit in enumerate(digits[::-1])
                    ),
                )
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def extract_pii_matches(
    text: str, model: crf.Crf | None = None
) -> list[tuple[str, str]]:
    (spans,) = pii.predict_spans(pa.array([text]), model or pii.default_model())
    return [(kind, text[start:end]) for kind, start, end, _ in spans]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_all_pattern_types_use_code_point_offsets():
    text = "🐔 x@y.zz, 10.0.0.255 or 10.0.0.256; 4242-4242-4242-4242 and +64 (21) 555-0199."
    expected = [
        ("email", "x@y.zz"),
        ("ip", "10.0.0.255"),
        ("card", "4242-4242-4242-4242"),
        ("phone", "+64 (21) 555-0199"),
    ]
    assert extract_pii_matches(text) == expected


@pytest.mark.parametrize("unit", ["a", "1", "1.", "+1 ", "a@", "Aa ", "A ", "A. "])
def test_long_repetitive_input_takes_linear_time(unit):
    assert {kind for kind, _ in extract_pii_matches(unit * 100_000)} <= {"ip"}


@pytest.mark.parametrize(
    ("announcement", "later", "expected"),
    [
        (
            "Dear Anna Kowalski, welcome.",
            "Yesterday Kowalski left for Paris.",
            ("name", "Kowalski"),
        ),
        (
            "Dear Anna Kowalski, welcome.",
            "we saw the Kowalskis in Paris.",
            ("name", "Kowalskis"),
        ),
        (
            "write to john.smith@example.com now.",
            "then John Smith met Mary Jones.",
            ("name", "John Smith"),
        ),
        (
            "my password is hunter2 now.",
            "typed hunter2 and gamma7 again.",
            ("secret", "hunter2"),
        ),
        (
            "call 020 555 1234 soon.",
            "it was 020 555 1234, not 030 444 9999.",
            ("telephone", "020 555 1234"),
        ),
        (
            "SSN 123-45-6789 is filed.",
            "under 123-45-6789 again.",
            ("account", "123-45-6789"),
        ),
    ],
)
def test_label_propagates_to_distant_mentions_only_within_document(
    announcement, later, expected
):
    assert extract_pii_matches(f"{announcement} {'filler words ' * 500}\n{later}")[
        1:
    ] == [expected]
    assert (
        pii.predict_spans(pa.array([announcement, later]), pii.default_model())[1] == []
    )


def test_single_context_cue_labels_many_repeated_mentions():
    assert (
        extract_pii_matches("Mr. Okafor is here. " + "Okafor ran. " * 500)
        == [("name", "Okafor")] * 501
    )


def test_precision_and_recall_on_held_out_examples():
    texts, gold_spans = zip(*generate_synthetic_examples(200, seed=99), strict=True)
    predicted_spans = pii.predict_spans(pa.array(texts), pii.default_model())
    predicted = {
        (n, *span[:3])
        for n, spans in enumerate(predicted_spans)
        for span in spans
        if not span[3]
    }
    expected = {
        (n, *span)
        for n, spans in enumerate(gold_spans)
        for span in spans
        if texts[n][span[2]] != "@"
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    model = crf.Crf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3, 3)))
    graph = crf.Graph(
        np.arange(4)[None],
        np.array([0, 1, 1]),
        np.array([1, 2, 3]),
        np.arange(3),
        np.ones(3),
    )
    joint = np.einsum(
        "a,b,c,d,ab,bc,bd->abcd",
        *np.exp(model.unary.T),
        *np.exp(model.pairwise.transpose(2, 0, 1)),
    )
    exact_marginals = [
        np.einsum(f"abcd->{node}", joint) / joint.sum() for node in "abcd"
    ]
    assert model.marginals(graph)[0].T == pytest.approx(
        np.array(exact_marginals), abs=1e-5
    )


def test_fit_learns_new_contexts_from_annotated_rows(spark):
    names = [
        f"{prefix}{suffix}"
        for prefix in ("Bal", "Cor", "Dun", "Fen", "Gil")
        for suffix in ("ad", "ey", "or", "um")
    ]
    rows = [
        (f"so call {name} now", [("name", 8, 8 + len(name))]) for name in names
    ] * 10
    model = pii.fit(
        spark.createDataFrame(
            rows, "text string, spans array<struct<kind string, start int, end int>>"
        )
    )
    assert (
        extract_pii_matches("so call Marisol now"),
        extract_pii_matches("so call Marisol now", model),
    ) == ([], [("name", "Marisol")])


def test_redaction_replaces_spans_and_handles_overlaps(spark):
    docs = make_numbered_documents(
        spark, ["🐔 Dr. Vance: a@b.cc and +4222222222222.", "nothing", None]
    )
    redacted_df = pii.detect_pii(docs, keep=["text"]).select(
        pii.redact_spans(F.col("text"), F.col("spans"))
    )
    assert collect_rows(redacted_df) == [
        ("🐔 Dr. [NAME]: [EMAIL] and [PHONE].",),
        ("nothing",),
        (None,),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_have_no_spans(spark, rows):
    assert_same_rows(
        pii.detect_pii(make_documents(spark, rows)), [(row[0], []) for row in rows]
    )
