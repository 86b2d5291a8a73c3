"""Shuffles with a bounded row count per task, so downstream operations avoid further shuffles and spills."""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARD = 250_000
# Below this row count, an extra task is not worth the overhead, even if cores stay idle.
SMALL_ROW_COUNT = 10_000


class Shards:
    """Splits rows grouped into sections (e.g. days or areas) into even shards. Large sections span several shards.

    ``section_counts`` holds the row ``count`` per ``section`` (BIGINT). It is collected to the driver, so the
    number of sections must be small. ``weight`` is a row's memory size relative to a typed reading, and scales
    the shard count accordingly.
    """

    def __init__(self, section_counts: DataFrame, weight: int = 1):
        spark = section_counts.sparkSession
        counts = dict(sorted(section_counts.select("section", "count").collect()))
        *start_offsets, total_rows = accumulate(counts.values(), initial=0)
        parallelism = min(
            spark.sparkContext.defaultParallelism, total_rows // SMALL_ROW_COUNT
        )
        # Use at least two shards, because Spark would reshuffle a single partition for a join.
        self.count = max(
            math.ceil(total_rows * weight / ROWS_PER_SHARD), parallelism, 2
        )
        self.size = max(math.ceil(total_rows / self.count), 1)
        self.section_rows = counts
        ranges = {
            "section": list(counts),
            "section_start": start_offsets,
            "section_rows": list(counts.values()),
        }
        self._ranges = F.broadcast(
            spark.createDataFrame(
                pa.table(
                    {
                        name: pa.array(column, pa.int64())
                        for name, column in ranges.items()
                    }
                )
            )
        )

    def assign(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``shard`` column. Rows with the same ``section`` and ``keys`` get the same shard."""
        key_hash = F.xxhash64("section", *keys)
        shard = F.coalesce(
            self._shard_at(F.pmod(key_hash, "section_rows")),
            F.pmod(key_hash, F.lit(self.count)).cast("int"),
        )
        return df.join(self._ranges, "section", "left").select(
            *df.columns, shard.alias("shard")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``shard`` of its ``section``."""
        shard = F.explode(
            F.sequence(
                self._shard_at(F.lit(0)), self._shard_at(F.col("section_rows") - 1)
            )
        )
        return df.join(self._ranges, "section").select(
            *df.columns, shard.alias("shard")
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per ``shard``. Aggregations and joins whose keys include it need no new shuffle."""
        return df.repartitionById(self.count, "shard")

    def _shard_at(self, offset_in_section: Column) -> Column:
        return F.floor((F.col("section_start") + offset_in_section) / self.size).cast(
            "int"
        )


def aggregate_by_folder(
    df: DataFrame,
    partition_cols: Sequence[str | Column],
    keys: Sequence[str],
    *aggs: Column,
    weight: int = 1,
) -> DataFrame:
    """Aggregate by high-cardinality ``keys``, keeping each output partition's groups colocated for writing.

    The keys must determine ``partition_cols``. Map-side aggregation of such rows would spill and barely reduce
    the data, so it is used only for shards skewed by a hot key. For ``weight``, see ``Shards``.
    """
    df = df.withColumn("section", F.xxhash64(*partition_cols))
    shards = Shards(df.groupBy("section").count(), weight)
    df = shards.assign(df, keys)
    skew_threshold = 2 * ROWS_PER_SHARD
    skewed_shards = []
    if large_sections := [
        section
        for section, count in shards.section_rows.items()
        if count > skew_threshold
    ]:
        shard_counts = (
            df.filter(F.col("section").isin(large_sections)).groupBy("shard").count()
        )
        skewed_shards = [
            row.shard
            for row in shard_counts.filter(F.col("count") > skew_threshold).collect()
        ]
    is_skewed = F.col("shard").isin(skewed_shards)
    agg_df = shards.deal(df.filter(~is_skewed)).groupBy("shard", *keys).agg(*aggs)
    if skewed_shards:
        agg_df = agg_df.union(
            df.filter(is_skewed)
            .groupBy("shard", *keys)
            .agg(*aggs)
            .hint("rebalance", "shard")
        )
    return agg_df.drop("shard")
