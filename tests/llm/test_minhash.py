from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roostcast.llm import joins
from roostcast.llm.banding import cluster_near_duplicates
from roostcast.llm.minhash import MinHash
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    reference_connected_components,
    make_numbered_documents,
    generate_text,
)
from tests.tables import make_dataframe


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_minhash_estimates_jaccard_similarity(spark):
    rng, minhash = Random(1), MinHash()
    text = generate_text(rng, 600)
    pairs = [
        (text, apply_random_edits(rng, text, n_edits))
        for n_edits in (0, 5, 20, 60, 600)
    ]
    pairs += [("Ōne two", " ōne\nTWO "), ("one two", "two one"), (None, "")]
    fingerprints = [minhash.fingerprint(F.col(name)) for name in ("one", "other")]
    estimates = collect_rows(
        make_dataframe(spark, "one STRING, other STRING", pairs).select(
            minhash.likeness(*fingerprints)
        )
    )
    expected = [jaccard(shingles(left or ""), shingles(right)) for left, right in pairs]
    assert [similarity for (similarity,) in estimates] == pytest.approx(
        expected, abs=0.12
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["a b c", LONG_TEXT, "", generate_text(Random(2), 50_000), "d e f g h i"]
    unbatched_signatures = [
        MinHash().signature_bytes(pa.array([text]))[0] for text in texts
    ]
    assert list(MinHash().signature_bytes(pa.array(texts))) == unbatched_signatures


def test_clusters_match_brute_force_when_bucket_leaders_alone_would_miss_edges(spark):
    rng = Random(3)
    base_text, texts = generate_text(rng, 200), []
    for _ in range(40):
        variant = apply_random_edits(rng, base_text, 5)
        texts += [variant, apply_random_edits(rng, variant, 2)]
    texts += (
        [apply_random_edits(rng, base_text, 1) for _ in range(40)]
        + [base_text] * 30
        + [generate_text(rng, 200) for _ in range(20)]
    )
    rng.shuffle(texts)
    shingle_sets = [shingles(text) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    clusters_df = cluster_near_duplicates(
        make_numbered_documents(spark, texts),
        MinHash(bands=8, rows=1),
        docs_per_part=25,
    )
    assert_same_rows(
        clusters_df,
        reference_connected_components(range(len(texts)), similar_pairs).items(),
    )


def test_clusters_edge_case_rows(spark):
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (5, 4),
        (None, None),
        (6, 6),
        (7, 6),
    ]
    assert_same_rows(
        cluster_near_duplicates(
            make_documents(spark, [*EDGE_CASE_ROWS, (7, LONG_TEXT + " more")])
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("sieve_bytes", [8, 1 << 20])
def test_join_returns_requested_texts_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_bytes
):
    monkeypatch.setattr(joins, "MAX_SIEVE_BYTES", sieve_bytes)
    joined_df = joins.join_texts(
        make_numbered_documents(spark, map(str, range(900))),
        spark.range(0, 2000, 7).toDF("doc_id"),
    )
    assert_same_rows(joined_df, [(doc_id, str(doc_id)) for doc_id in range(0, 900, 7)])
