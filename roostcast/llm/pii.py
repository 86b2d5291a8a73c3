"""PII detection using pattern matching and a skip-chain conditional random field (CRF).

Patterns detect fixed-format values. The CRF adds names, secrets, account numbers and local telephone numbers.
Its skip edges propagate a label from a mention identified by context to all other mentions in the document.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.llm import crf, pii_patterns
from roostcast.llm.pii_examples import Example, generate_synthetic_examples
from roostcast.llm.pii_graph import (
    NUM_FEATURES,
    Edge,
    Place,
    find_covering_spans,
    build_skip_chain_graph,
)
from roostcast.llm.pii_patterns import find_pattern_spans
from roostcast.llm.texts import map_texts, text_or_empty

LABELS = (None, "telephone", "name", "secret", "account")
KINDS = (*pii_patterns.KINDS, *LABELS[1:])
MAX_EXAMPLES = 1000
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def detect_pii(
    docs: DataFrame, model: crf.Crf | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and PII ``spans``, with ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are 0-based code points, with exclusive ends. Spans are sorted in ``KINDS`` order, then by start.
    The CRF never removes a pattern match. Null or empty texts have no spans. Duplicate rows and null ids are
    preserved. Ties between labels are broken in ``LABELS`` order, so the non-PII label takes precedence.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    model = model or default_model()
    schema = "spans array<struct<kind string, start int, end int, by_pattern boolean>>"
    return map_texts(
        docs,
        lambda texts: [pa.array(predict_spans(texts, model), pa.list_(SPAN_TYPE))],
        schema,
        keep,
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans are merged into the first."""
    sorted_spans = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted_text = F.concat(
            acc["text"], preceding_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        updated_text = F.when(span["start"] >= acc["end"], redacted_text).otherwise(
            acc["text"]
        )
        return F.struct(
            updated_text.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    return F.aggregate(
        sorted_spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
        append_remainder,
    )


def fit(annotated_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> crf.Crf:
    """Train on the synthetic examples plus up to ``max_examples`` hash-sampled rows of ``text`` and ``spans``."""
    sampled_rows = (
        annotated_df.select(text_or_empty(), "spans")
        .orderBy(F.xxhash64("text"))
        .take(max_examples)
    )
    examples = [
        (text, [(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sampled_rows
    ]
    return _train(generate_synthetic_examples() + examples)


@cache
def default_model() -> crf.Crf:
    """Return a CRF trained only on synthetic examples."""
    return _train(generate_synthetic_examples())


def predict_spans(
    texts: pa.Array, model: crf.Crf
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans of each text, merging adjacent tokens with the same label into one span."""
    pattern_spans = [find_pattern_spans(text) for text in texts.to_pylist()]
    graph, nodes = build_skip_chain_graph(texts, pattern_spans)
    labels = np.where(
        nodes.place == Place.FREE, model.marginals(graph)[0].argmax(axis=0), 0
    )
    is_start = ~nodes.follows | (np.diff(labels, prepend=-1) != 0)
    first = np.flatnonzero(is_start & (labels > 0))
    last = np.flatnonzero(np.roll(is_start, -1) & (labels > 0))
    spans = [[(*span, True) for span in text_spans] for text_spans in pattern_spans]
    crf_spans = np.column_stack(
        [nodes.text[first], labels[first], nodes.start[first], nodes.end[last]]
    )
    for text_id, label_id, start, end in crf_spans.tolist():
        spans[text_id].append((LABELS[label_id], start, end, False))
    return [
        sorted(text_spans, key=lambda span: (KINDS.index(span[0]), span[1]))
        for text_spans in spans
    ]


def _train(examples: Sequence[Example]) -> crf.Crf:
    texts, spans = zip(*examples, strict=True)
    graph, nodes = build_skip_chain_graph(
        pa.array(texts), [find_pattern_spans(text) for text in texts]
    )
    span_labels = [
        LABELS.index(kind) if kind in LABELS else 0
        for text_spans in spans
        for kind, _, _ in text_spans
    ]
    node_labels = np.array([*span_labels, 0])[
        find_covering_spans(spans, nodes.text, nodes.start)
    ]
    return crf.train(graph, node_labels, len(LABELS), NUM_FEATURES, len(Edge))
