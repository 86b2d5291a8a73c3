"""Connected components for graphs of any size and shape, computed by sharded graph contraction."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.operators.lookup import salted_lookup_join
from roostcast.sources.folders import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_SHARD = 1 << 20


def components(
    edges: DataFrame, links_per_shard: int = EDGES_PER_SHARD, depth: int = 0
) -> DataFrame:
    """Label each ``node`` of the (``source``, ``target``) edges with its ``component``: the smallest reachable node id.

    Node ids are 64-bit integers, and nodes with only self-loops are dropped. Each shard of about
    ``links_per_shard`` edges is solved in one task. Every node is then merged into its minimum-rank root across
    shards, and the contracted graph is solved recursively. Ranks are rehashed at each depth, so
    even a path graph shrinks by a constant factor per round.
    """
    edges = materialize(
        edges.filter("source != target").select("source", "target").distinct(), "links"
    )
    num_shards = -(-edges.count() // links_per_shard)
    if num_shards <= 1:
        return _find_shard_roots(edges, 1, rank="{}").selectExpr(
            "node", "root AS component"
        )

    shard_roots = materialize(
        _find_shard_roots(edges, num_shards, rank=f"xxhash64({depth}, {{}})"), "stars"
    )
    leaders = materialize(
        shard_roots.groupBy("node").agg(F.min_by("root", "rank").alias("leader")),
        "leaders",
    )
    leader_root_edges = (
        shard_roots.join(leaders, "node")
        .selectExpr("leader AS source", "root AS node")
        .distinct()
    )
    contracted_edges = salted_lookup_join(
        leader_root_edges, leaders, ["node"], "source"
    ).selectExpr(
        "greatest(source, leader) AS source", "least(source, leader) AS target"
    )
    leader_groups = components(contracted_edges, links_per_shard, depth + 1).toDF(
        "leader", "group"
    )
    node_groups = salted_lookup_join(
        leaders, leader_groups, ["leader"], "node"
    ).selectExpr("node", "coalesce(group, leader) AS group")
    node_groups = materialize(node_groups, "groups")
    component_ids = node_groups.groupBy("group").agg(F.min("node").alias("component"))
    return salted_lookup_join(node_groups, component_ids, ["group"], "node").select(
        "node", "component"
    )


def label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node, indexed from 0, with the smallest index in its connected component."""
    root = np.arange(num_nodes)
    while (root[sources] != root[targets]).any():
        endpoint_roots = np.sort([root[sources], root[targets]], axis=0)
        np.minimum.at(root, endpoint_roots[1], endpoint_roots[0])
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_shard_roots(edges: DataFrame, num_shards: int, rank: str) -> DataFrame:
    """Find each node's ``root`` per shard: the reachable node that minimises the ``rank`` SQL template."""

    def solve_shard(shard: pa.Table) -> pa.Table:
        endpoints, endpoint_ranks = (
            np.append(shard[f"source{suffix}"], shard[f"target{suffix}"])
            for suffix in ("", "_rank")
        )
        ranks, first_idx, node_idx = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True
        )
        roots = label_components(len(ranks), *np.split(node_idx, 2))
        return pa.table(
            {
                "node": endpoints[first_idx],
                "root": endpoints[first_idx][roots],
                "rank": ranks[roots],
            }
        )

    rank_exprs = (
        f"{rank.format(endpoint)} AS {endpoint}_rank"
        for endpoint in ("source", "target")
    )
    sharded_edges = edges.selectExpr(
        "*", *rank_exprs, f"pmod(xxhash64(source, target), {num_shards}) AS shard"
    )
    return sharded_edges.groupBy("shard").applyInArrow(
        solve_shard, "node long, root long, rank long"
    )
