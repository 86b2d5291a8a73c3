"""Exact deduplication using a tree merge of sorted runs of digests.

Each input partition sorts its digests into runs. In round r, partitions whose ids differ only in the r-th
digit exchange and merge their runs. Each round also narrows the digest range per task, so the rounds form one
binomial tree per range and no task holds more than about one partition of data. Duplicates are reduced to
their preferred row at every level, so a group of any size is shuffled as one entry per run.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.llm.joins import filter_by_doc_ids, join_texts
from roostcast.llm.texts import WHITE_SPACE, doc_id, text_or_empty
from roostcast.operators.lookup import salted_lookup_join
from roostcast.sources.folders import materialize

FAN_IN = 16

# The key is the SHA-256 digest, followed by an independent checksum and the length to guard against collisions.
ENTRY_DTYPE = np.dtype(
    [
        ("key", "S48"),
        ("n_chars", "i8"),
        ("no_id", "?"),
        ("doc_id", "i8"),
        ("row", "i8"),
        ("size", "i8"),
    ]
)
RUNS_SCHEMA = "node long, slice long, entries binary"
GROUPS_SCHEMA = "key binary, keep_id long, keep_row long, group_size long"


def remove_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def find_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are equal after removing ASCII whitespace; null, empty and blank texts form one
    group. The row with the most code points is kept, with ties broken by smallest id, nulls last. Identical
    rows are treated like any other duplicates: all are counted and exactly one is kept.

    As a final check, the texts in each group are compared byte by byte, and a hash collision raises ``ValueError``.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    entries = materialize(_build_hash_entries(docs), "digests")
    groups = tree_merge_duplicates(entries, fan_in)
    annotated = salted_lookup_join(entries, groups, ["key"], "row").selectExpr(
        "doc_id",
        "IF(keep_row IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_row = row, true) AS kept",
        "lower(hex(substring(key, 1, 32))) AS text_sha256",
    )
    annotated = materialize(annotated, "copies")
    _check_hash_collisions(
        join_texts(docs, annotated.filter("group_size > 1").select("doc_id").distinct())
    )
    return annotated


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_by_doc_ids(docs, find_exact_duplicates(docs).filter("kept"))


def tree_merge_duplicates(entries: DataFrame, fan_in: int) -> DataFrame:
    """Return the preferred row and group size of each duplicated ``key``, merging up from the ``leaf`` partitions."""
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2")
    num_nodes = (entries.agg(F.max("leaf")).first()[0] or 0) + 1
    num_slices = 1
    round_fan_in = min(fan_in, num_nodes)
    runs = _build_leaf_runs(entries, round_fan_in)
    while num_nodes > round_fan_in:
        num_nodes = -(-num_nodes // round_fan_in)
        num_slices = num_slices * round_fan_in
        round_fan_in = min(fan_in, num_nodes)
        runs = _merge_round(runs, round_fan_in, num_slices * round_fan_in)
    return runs.groupBy("node", "slice").applyInArrow(
        _collect_duplicate_groups, GROUPS_SCHEMA
    )


def _check_hash_collisions(duplicates: DataFrame) -> None:
    """Raise if different texts share a digest. Map-side deduplication shuffles one text per group and task."""
    distinct_texts = duplicates.select(
        remove_whitespace(F.col("text")).alias("bare")
    ).distinct()
    if (
        collision := distinct_texts.groupBy(F.sha2("bare", 256))
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(f"Different texts share the digest {collision[0]}")


def _build_hash_entries(docs: DataFrame) -> DataFrame:
    texts = docs.select(doc_id(), text_or_empty())
    normalized = texts.select(
        "doc_id",
        F.length("text").alias("n_chars"),
        remove_whitespace(F.col("text")).alias("bare"),
    )
    return normalized.selectExpr(
        "unhex(concat(sha2(bare, 256), lpad(hex(xxhash64(bare)), 16, '0'), lpad(hex(octet_length(bare)), 16, '0')))"
        " AS key",
        "n_chars",
        "doc_id",
        "monotonically_increasing_id() AS row",
        "spark_partition_id() AS leaf",
    )


def _build_leaf_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    def sort_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = np.ones(len(batch), ENTRY_DTYPE)
            run["key"] = batch["key"].to_pylist()
            run["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            for name in ("n_chars", "doc_id", "row"):
                run[name] = batch[name].fill_null(0).to_numpy()
            leaves = batch["leaf"].to_numpy()
            for leaf in np.unique(leaves):
                yield from _range_partition_run(
                    _merge_sorted_runs([run[leaves == leaf]]),
                    int(leaf) // fan_in,
                    fan_in,
                ).to_batches()

    return entries.mapInArrow(sort_batches, RUNS_SCHEMA)


def _merge_round(runs: DataFrame, fan_in: int, num_slices: int) -> DataFrame:
    def merge_and_partition(group_key: tuple, received: pa.Table) -> pa.Table:
        return _range_partition_run(
            _merge_sorted_runs(_decode_runs(received)),
            group_key[0].as_py() // fan_in,
            num_slices,
        )

    return runs.groupBy("node", "slice").applyInArrow(merge_and_partition, RUNS_SCHEMA)


def _collect_duplicate_groups(received: pa.Table) -> pa.Table:
    run = _merge_sorted_runs(_decode_runs(received))
    run = run[run["size"] > 1]
    keys = pa.array(run["key"].view("V48").tolist(), pa.binary())
    ids = pa.array(run["doc_id"].copy(), mask=run["no_id"].copy())
    return pa.table(
        {
            "key": keys,
            "keep_id": ids,
            "keep_row": run["row"].copy(),
            "group_size": run["size"].copy(),
        }
    )


def _decode_runs(received: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(run, ENTRY_DTYPE) for run in received["entries"].to_pylist()]


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs, keeping the preferred entry for each key. On presorted runs, the stable sort acts as a merge."""
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["key"], kind="stable")]
    is_new_key = np.append(True, entries["key"][1:] != entries["key"][:-1])
    order = np.lexsort(
        (
            entries["row"],
            entries["doc_id"],
            entries["no_id"],
            -entries["n_chars"],
            is_new_key.cumsum(),
        )
    )
    merged = entries[order[is_new_key]]
    merged["size"] = np.add.reduceat(entries["size"], np.flatnonzero(is_new_key))
    return merged


def _range_partition_run(run: np.ndarray, node: int, num_slices: int) -> pa.Table:
    """Partition a sorted run into ``num_slices`` equal-width digest ranges."""
    key_prefixes = np.frombuffer(run["key"].astype("S4").tobytes(), ">u4").astype(
        np.int64
    )
    slice_ids, starts = np.unique(key_prefixes * num_slices >> 32, return_index=True)
    parts = pa.array(
        [part.tobytes() for part in np.split(run, starts[1:])], pa.binary()
    )
    return pa.table(
        {"node": np.full(len(slice_ids), node), "slice": slice_ids, "entries": parts}
    )
