"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    bucket_width: int,
) -> DataFrame:
    """Compute ``value_count`` and the named nearest-rank percentiles of an integer column for each group.

    Percentile 0 is the minimum and 100 the maximum; nulls are ignored. Spark's built-in exact percentile
    buffers a group's distinct values in memory. This instead uses a histogram to find the buckets containing the
    target ranks and sorts only their distinct values, at most twice ``bucket_width`` per bucket.
    """
    bucket_keys = [*keys, "bucket"]
    value_counts = (
        df.select(
            *keys,
            F.expr(f"{value_column} div {bucket_width}").alias("bucket"),
            value_column,
        )
        .filter(
            " AND ".join(f"{name} IS NOT NULL" for name in (*bucket_keys, value_column))
        )
        .groupBy(*bucket_keys, value_column)
        .agg(F.count("*").alias("times"))
    )
    ranks = {
        name: f"greatest((value_count * {percentile} + 99) div 100, 1)"
        for name, percentile in percentiles.items()
    }

    cumulative_window = Window.partitionBy(*keys).orderBy("bucket")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = (
        value_counts.groupBy(*bucket_keys)
        .agg(F.sum("times").alias("in_bucket"))
        .withColumns(
            {
                "below": F.sum("in_bucket").over(cumulative_window)
                - F.col("in_bucket"),
                "value_count": F.sum("in_bucket").over(unbounded_window),
            }
        )
        .filter(
            " OR ".join(
                f"{rank} - below BETWEEN 1 AND in_bucket" for rank in ranks.values()
            )
        )
    )

    cumulative_count = F.col("below") + F.sum("times").over(
        Window.partitionBy(*bucket_keys).orderBy(value_column)
    )
    return (
        value_counts.join(target_buckets, bucket_keys)
        .withColumn("reached", cumulative_count)
        .groupBy(*keys, "value_count")
        .agg(
            *(
                F.expr(f"min({value_column}) FILTER (WHERE reached >= {rank})").alias(
                    name
                )
                for name, rank in ranks.items()
            )
        )
    )
