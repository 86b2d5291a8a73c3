"""Near-duplicate clustering: MinHash LSH banding generates candidates, which are verified by Jaccard similarity.

Buckets are never exploded into all pairs. Rows with identical shingles collapse into one node. Each node is
first compared with its bucket leaders, which resolves typical duplicate groups in linear time. Only buckets that
still span multiple clusters are then compared exhaustively, in tiles of bounded size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.llm.joins import join_texts, tiles
from roostcast.llm.minhash import MinHash
from roostcast.llm.texts import map_batches, map_texts, lengths_to_offsets, segment_sums
from roostcast.operators.components import components
from roostcast.operators.lookup import salted_lookup_join
from roostcast.sources.folders import materialize

JACCARD_THRESHOLD = 0.8
DOCS_PER_PART = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    threshold: float = JACCARD_THRESHOLD,
    docs_per_part: int = DOCS_PER_PART,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Two texts are connected if they share a band and their hashed shingle sets have a Jaccard similarity of at
    least ``threshold``. Texts without words form one cluster. The output has one row per input row. If an id
    has multiple texts, each is compared. A row with a null id is clustered only with rows that have identical
    shingles; if there are none, its ``class_id`` is null.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    minhash = minhash or MinHash()
    band_keys = materialize(minhash.band_keys(docs), "bands")
    min_ids = band_keys.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = materialize(
        salted_lookup_join(
            band_keys.drop("buckets"), min_ids, ["digest"], "doc_id"
        ).drop("digest"),
        "band-nodes",
    )
    members = materialize(_find_candidate_buckets(band_keys), "band-members")
    shingle_sets = materialize(
        _compute_shingle_sets(docs, members.select("doc_id").distinct(), minhash),
        "shingles",
    )
    initial_clusters = materialize(
        components(_find_leader_edges(members, shingle_sets, threshold)), "settled"
    )
    cross_edges = _find_cross_cluster_edges(
        members, initial_clusters, shingle_sets, threshold, docs_per_part
    )
    clusters = components(
        initial_clusters.toDF("source", "target").unionByName(cross_edges)
    )
    return salted_lookup_join(nodes, clusters, ["node"], "doc_id").selectExpr(
        "doc_id", "coalesce(component, node) AS class_id"
    )


def _find_candidate_buckets(band_keys: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes, each with its bucket's ``leader`` (smallest id)."""
    nodes = band_keys.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    members = nodes.filter("doc_id IS NOT NULL").select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return salted_lookup_join(
        members, leaders.filter("size > 1").drop("size"), ["bucket"], "doc_id", "inner"
    )


def _compute_shingle_sets(
    docs: DataFrame, doc_ids: DataFrame, minhash: MinHash
) -> DataFrame:
    def encode_shingles(texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = minhash.shingle_sets(texts)
        return [
            pa.array(
                [
                    doc_shingles.tobytes()
                    for doc_shingles in np.split(shingles, offsets[1:-1])
                ],
                pa.binary(),
            )
        ]

    return map_texts(
        join_texts(docs, doc_ids).distinct(), encode_shingles, "shingles binary"
    )


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                _decode_uint32_arrays(batch["shingles"]),
                _decode_uint32_arrays(batch["leader_shingles"]),
                strict=True,
            )
            is_similar = pa.array(
                [_jaccard(left, right) >= threshold for left, right in pairs],
                pa.bool_(),
            )
            yield batch.select(["doc_id", "leader"]).filter(is_similar).rename_columns(
                ["source", "target"]
            )

    pairs = (
        members.filter("doc_id != leader")
        .select("doc_id", "leader")
        .distinct()
        .join(shingle_sets, "doc_id")
    )
    candidates = salted_lookup_join(
        pairs,
        shingle_sets.toDF("leader", "leader_shingles"),
        ["leader"],
        "doc_id",
        "inner",
    )
    return map_batches(candidates, verify_pairs, "source long, target long")


def _find_cross_cluster_edges(
    members: DataFrame,
    initial_clusters: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    docs_per_part: int,
) -> DataFrame:
    """Find edges between clusters in each bucket, skipping comparisons between parts of the leader's cluster."""
    clustered = members.join(
        initial_clusters.toDF("doc_id", "class"), "doc_id", "left"
    ).selectExpr(
        "bucket",
        "doc_id",
        "coalesce(class, doc_id) AS class",
        "doc_id = leader AS leads",
    )
    bucket_stats = clustered.groupBy("bucket").agg(
        F.expr("min(class) FILTER (WHERE leads) AS main"),
        F.expr(
            "min(class) FILTER (WHERE NOT leads) < max(class) FILTER (WHERE NOT leads) AS is_mixed"
        ),
    )
    unresolved = salted_lookup_join(
        clustered.filter("NOT leads"),
        bucket_stats.filter("is_mixed"),
        ["bucket"],
        "doc_id",
        "inner",
    )
    unresolved = materialize(
        unresolved.selectExpr("bucket", "doc_id", "class", "class = main AS in_main"),
        "unsettled",
    )
    part_counts = unresolved.groupBy("bucket").agg(
        F.expr(f"ceil(count_if(NOT in_main) / {docs_per_part}) AS other_parts"),
        F.expr(f"ceil(count_if(in_main) / {docs_per_part}) AS main_parts"),
    )
    tiled = tiles(
        salted_lookup_join(unresolved, part_counts, ["bucket"], "doc_id"),
        F.expr(
            "IF(in_main, other_parts + pmod(xxhash64(doc_id), main_parts), pmod(xxhash64(doc_id), other_parts))"
        ),
        F.expr("sequence(0, other_parts + IF(in_main, 0, main_parts) - 1)"),
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_ids = tile["class"].to_numpy()
        new_ids = _merge_similar_clusters(
            _decode_uint32_arrays(tile["shingles"]), old_ids, threshold
        )
        return pa.table(
            {
                "source": old_ids[old_ids != new_ids],
                "target": new_ids[old_ids != new_ids],
            }
        )

    candidates = tiled.select("bucket", "tile", "doc_id", "class").join(
        shingle_sets, "doc_id"
    )
    return candidates.groupBy("bucket", "tile").applyInArrow(
        find_tile_edges, "source long, target long"
    )


def _merge_similar_clusters(
    shingle_sets: list[np.ndarray], cluster_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge clusters with similar sets. Each set outside the largest cluster is compared to all sets in one pass."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    unique_ids, counts = np.unique(cluster_ids, return_counts=True)
    probes = np.flatnonzero(cluster_ids != unique_ids[counts.argmax()])
    cluster_ids = cluster_ids.copy()
    for probe in probes:
        in_probe = np.zeros(len(vocabulary), np.uint8)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = 1
        overlap = segment_sums(in_probe[codes], offsets)
        matched_ids = np.append(
            cluster_ids[
                overlap / np.maximum(sizes + sizes[probe] - overlap, 1) >= threshold
            ],
            cluster_ids[probe],
        )
        cluster_ids[np.isin(cluster_ids, matched_ids)] = matched_ids.min()
    return cluster_ids


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap / max(len(left) + len(right) - overlap, 1)


def _decode_uint32_arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(buffer, np.uint32) for buffer in column.to_pylist()]
