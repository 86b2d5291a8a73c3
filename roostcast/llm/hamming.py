"""Hamming-distance similarity join of 64-bit fingerprints, using a self-join of binary tries.

Two fingerprints within distance d match on at least m of d + m bit blocks. Spark therefore groups them by
every combination of m blocks, and each group's trie is self-joined: nodes are traversed in pairs, and a pair
is pruned as soon as the number of bits known to differ exceeds the maximum distance.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.llm.joins import tiles
from roostcast.operators.components import label_components
from roostcast.operators.lookup import salted_lookup_join

BITS = 64
TYPICAL_BUCKET = 256
MAX_AGREEING_BLOCKS = 4
FINGERPRINTS_PER_TASK = 32_768
PAIRS_PER_STEP = 1 << 17


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    rows_per_task: int = FINGERPRINTS_PER_TASK,
    target_bucket_size: int = TYPICAL_BUCKET,
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. Each task returns only a
    spanning forest of its pairs. Larger inputs use more matching blocks to keep buckets near ``target_bucket_size``.
    A bucket larger than ``rows_per_task`` is split into parts, and each pair of parts is compared in its own tile.
    """
    if not 0 <= max_distance < BITS - MAX_AGREEING_BLOCKS:
        raise ValueError(f"Cannot link at a distance of {max_distance} bits")
    count = fingerprints.count()
    masks = build_block_masks(count, max_distance, target_bucket_size)
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    members = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    oversized = (
        members.groupBy("bucket")
        .agg(F.ceil(F.count("*") / rows_per_task).alias("parts"))
        .filter("parts > 1")
    )
    members = salted_lookup_join(members, oversized, ["bucket"], "fingerprint").fillna(
        {"parts": 1}
    )
    tiled = tiles(
        members,
        F.expr("pmod(xxhash64(fingerprint), parts)"),
        F.expr("sequence(0, parts - 1)"),
    )
    num_shards = count * len(masks) // rows_per_task + 1
    sharded = tiled.selectExpr(
        "fingerprint", "xxhash64(bucket, tile) AS trie"
    ).selectExpr("*", f"pmod(trie, {num_shards}) AS shard")

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        source, target = find_spanning_edges(
            shard["trie"].to_numpy(), shard["fingerprint"].to_numpy(), max_distance
        )
        return pa.table({"source": source, "target": target})

    return sharded.groupBy("shard").applyInArrow(
        find_shard_edges, "source long, target long"
    )


def build_block_masks(
    count: int, max_distance: int, target_bucket_size: int
) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    for num_matching in range(1, MAX_AGREEING_BLOCKS + 1):
        num_blocks = max_distance + num_matching
        if count <= target_bucket_size << BITS // num_blocks * num_matching:
            break
    masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(masks, num_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def find_spanning_edges(
    trie_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Connect close pairs within each trie and return edges from each fingerprint to its component's minimum."""
    order = np.lexsort((fingerprints.view(np.uint64), trie_ids))
    distinct, inverse = np.unique(fingerprints[order], return_inverse=True)
    root = np.arange(len(distinct))
    for left, right in TrieForest(
        trie_ids[order], fingerprints[order].view(np.uint64)
    ).close_pairs(max_distance):
        sources = root[inverse[left]]
        targets = root[inverse[right]]
        if (needs_merge := sources != targets).any():
            root = label_components(
                len(distinct), sources[needs_merge], targets[needs_merge]
            )[root]
    non_root = root != np.arange(len(distinct))
    return distinct[non_root], distinct[root[non_root]]


class TrieForest:
    """Path-compressed binary tries. Input must be sorted by trie id, then by value, and be unique within each trie.

    Nodes 0 to n-1 are the leaves, and node n+i branches between leaves i and i+1. Each node stores the ``value``
    of one of its leaves and a ``fixed`` mask of the bits common to all of them, including its path from the root.
    """

    def __init__(self, trie_ids: np.ndarray, values: np.ndarray):
        self.leaves = num_leaves = len(values)
        self.value = np.tile(values, 2)
        self.fixed = np.full(2 * num_leaves, ~np.uint64(0))
        self.children = np.zeros((2, 2 * num_leaves), np.int32)
        first_leaf, last_leaf = np.tile(np.arange(num_leaves), (2, 2))
        subtree_root = np.arange(num_leaves)
        diff_bits = np.where(trie_ids[1:] == trie_ids[:-1], values[1:] ^ values[:-1], 0)
        for bit in range(BITS):
            splits = np.flatnonzero(diff_bits >> bit == 1)
            node = num_leaves + splits
            left = subtree_root[splits]
            right = subtree_root[splits + 1]
            self.children[:, node] = left, right
            self.fixed[node] = self.fixed[left] & self.fixed[right] & ~diff_bits[splits]
            first_leaf[node], last_leaf[node] = first_leaf[left], last_leaf[right]
            subtree_root[first_leaf[node]] = subtree_root[last_leaf[node]] = node
        self.size = last_leaf - first_leaf + 1
        self.branches = num_leaves + np.flatnonzero(diff_bits)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all leaf pairs within ``max_distance`` in the same trie, traversing depth-first to bound memory."""
        stack = [self.children[:, self.branches]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > PAIRS_PER_STEP:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            left, right = pairs
            diff_bits = (
                (self.value[left] ^ self.value[right])
                & self.fixed[left]
                & self.fixed[right]
            )
            within_distance = np.bitwise_count(diff_bits) <= max_distance
            left = left[within_distance]
            right = right[within_distance]
            larger = np.where(self.size[left] >= self.size[right], left, right)
            smaller = left + right - larger
            is_leaf = larger < self.leaves
            yield larger[is_leaf], smaller[is_leaf]
            if not is_leaf.all():
                stack.append(
                    np.stack(
                        [
                            self.children[:, larger[~is_leaf]].ravel(),
                            np.tile(smaller[~is_leaf], 2),
                        ]
                    )
                )
