"""Test the predefined queries on the sample corpus against Python and SQL reference implementations."""

import re
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pytest

from roostcast.llm import queries, toxicity
from roostcast.llm.banding import cluster_near_duplicates
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import reference_connected_components
from tests.llm.test_minhash import jaccard, shingles
from tests.llm.test_pii import reference_pii_spans


@pytest.fixture(scope="module")
def documents(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet").set_index(
        "doc_id", drop=False
    )


def test_personal_data(spark, sample_dir, documents):
    for doc_id, *counts, digest, spans in collect_rows(
        queries.personal_data(spark, sample_dir)
    ):
        expected_spans = reference_pii_spans(text := documents.text[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            [span[0] for span in expected_spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("secret")
        ] == serialized_spans
        assert spans.count("secret") == len(re.findall("token = |password=", text))


def test_language_id(spark, sample_dir, documents):
    predictions = (
        queries.language_id(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert predictions.held_out.tolist() == [
        crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.index
    ]
    assert (predictions.lang_pred == documents.lang)[
        predictions.held_out
    ].mean() >= 0.99


def test_packed_pieces_and_token_counts(spark, sample_dir, documents, encode):
    ids_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4")
        for doc_id, text in documents.text.items()
    }
    chunks = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows(
        queries.packed_pieces(spark, sample_dir).drop("sequence_id", "offset"), chunks
    )
    sizes = [
        (doc_id, len(documents.text[doc_id].encode()), len(ids) - 1, len(ids) > 2049)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(
        queries.document_tokens(spark, sample_dir).drop("chars_within_limit"), sizes
    )


def test_license_scan(spark, sample_dir, documents):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in documents.text.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 3)
        )
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    assert_same_rows(
        queries.license_scan(spark, sample_dir).drop("labels", "score"), expected
    )


def test_exact_duplicates_match_reference_sql(spark, sample_dir, documents):
    with duckdb.connect() as conn:
        expected = (
            conn.register("documents", documents)
            .sql(queries.EXACT_COPIES_SQL)
            .to_arrow_table()
        )
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)


def test_toxicity_on_held_out_labels(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    graded = toxicity.grade(
        docs, toxicity.fit_from_flags(docs, labels.where("doc_id % 4 > 0"))
    )
    held_out = (
        graded.join(labels.selectExpr("doc_id", "toxic = 1 actual"), "doc_id")
        .where("doc_id % 4 = 0")
        .toPandas()
    )
    assert held_out.toxic[held_out.actual].mean() >= 0.5
    assert held_out.toxic[~held_out.actual].mean() <= 0.05


def test_simhash_components(spark, sample_dir):
    actual = queries.simhash_components(spark, sample_dir).toPandas()
    assert actual.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    fingerprints = np.array(
        [int(digits, 16) for digits in actual.fingerprint], np.uint64
    )
    edges = actual.doc_id.to_numpy()[
        np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4)
    ]
    assert dict(
        zip(actual.doc_id, actual.component_id, strict=True)
    ) == reference_connected_components(actual.doc_id, edges)


def test_minhash_clusters_match_brute_force(spark, sample_dir, documents):
    sets = {
        doc_id: set(map(hash, shingles(text)))
        for doc_id, text in documents.text.items()
    }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(sets, 2)
        if 0.8 <= len(sets[a]) / len(sets[b]) <= 1.25
    )
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if not sets[a].isdisjoint(sets[b]) and jaccard(sets[a], sets[b]) >= 0.8
    )
    assert_same_rows(
        cluster_near_duplicates(queries.read_documents(spark, sample_dir)),
        reference_connected_components(sets, edges).items(),
    )
