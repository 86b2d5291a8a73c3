from itertools import combinations
from random import Random

import numpy as np
import pytest

from roostcast.llm import hamming, simhash
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    reference_connected_components,
    make_numbered_documents,
    generate_text,
)
from tests.tables import make_dataframe


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Return distinct fingerprints in ascending order, clustered around a few centres."""
    rng = Random(5)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(count)
    )
    return np.unique(
        np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
    )


def test_fingerprints_are_bitwise_majority_of_spark_xxhash64(spark):
    texts = [
        "One",
        "a b",
        "É É É É É",
        " A\tb\r\nC d  e\v",
        "x\xa0y z w v",
        "p q r s t",
        generate_text(Random(1), 200),
    ]
    lowercase_sql = "translate(text, 'ABCO', 'abco')"
    words = make_numbered_documents(spark, texts).selectExpr(
        rf"regexp_extract_all({lowercase_sql}, r'[^\x20\x09-\x0D]+', 0) AS w"
    )
    shingle_hashes_sql = "transform(sequence(1, greatest(size(w) - 3, 1)), n -> xxhash64(array_join(slice(w, n, 4), ' ')))"
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
        for (hashes,) in collect_rows(words.selectExpr(shingle_hashes_sql))
    ]
    assert [
        value % 2**64
        for _, value in collect_rows(
            simhash.compute_fingerprints(make_numbered_documents(spark, texts))
        )
    ] == expected


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_trie_join_matches_brute_force(monkeypatch, max_distance):
    monkeypatch.setattr(hamming, "PAIRS_PER_STEP", 500)
    values = np.concatenate(
        [
            make_clustered_fingerprints(400),
            make_clustered_fingerprints(1),
            make_clustered_fingerprints(50),
        ]
    )
    trie_ids = np.repeat(
        [0, 1, 2],
        [
            len(make_clustered_fingerprints(400)),
            1,
            len(make_clustered_fingerprints(50)),
        ],
    )
    batches = hamming.TrieForest(trie_ids, values).close_pairs(max_distance)
    actual = sorted(
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    )
    pairs = (
        pair
        for pair in combinations(range(len(values)), 2)
        if trie_ids[pair[0]] == trie_ids[pair[1]]
    )
    assert actual == [
        (a, b)
        for a, b in pairs
        if hamming_distance(int(values[a]), int(values[b])) <= max_distance
    ]


@pytest.mark.parametrize(
    ("per_task", "typical_bucket"), [(40, 256), (5000, 0)], ids=["tiles", "many blocks"]
)
def test_components_match_brute_force_for_each_partitioning(
    spark, per_task, typical_bucket
):
    values = make_clustered_fingerprints(800).view(np.int64).tolist()
    fingerprints = make_dataframe(
        spark, "fingerprint BIGINT", [(value,) for value in values]
    )
    edges = collect_rows(
        hamming.find_hamming_edges(fingerprints, 4, per_task, typical_bucket)
    )
    expected_edges = (
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected_edges)


def test_near_duplicates_match_brute_force(spark):
    rng = Random(2)
    originals = [generate_text(rng, 400) for _ in range(10)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(150)
    ]
    actual = {
        doc_id: rest
        for doc_id, *rest in collect_rows(
            simhash.find_near_duplicates(make_numbered_documents(spark, texts))
        )
    }
    edges = [
        (a, b)
        for a, b in combinations(actual, 2)
        if hamming_distance(actual[a][0], actual[b][0]) <= 4
    ]
    assert {
        doc_id: row[1] for doc_id, row in actual.items()
    } == reference_connected_components(range(150), edges)
    assert any(actual[a][0] != actual[b][0] for a, b in edges)


def test_edge_case_rows(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    expected = [(1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 4), (None, None), (6, 6)]
    assert_same_rows(simhash.find_near_duplicates(docs).drop("fingerprint"), expected)
    assert_same_rows(
        simhash.drop_near_duplicates(docs),
        make_documents(spark, [EDGE_CASE_ROWS[index] for index in (0, 3, 6, 7)]),
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_documents(spark, [])).count() == 0
