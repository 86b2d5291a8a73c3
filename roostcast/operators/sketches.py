"""Approximate aggregations in bounded memory: quantiles, distinct counts and heavy hitters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import utc_date
from roostcast.functions.measures import finite_or_null
from roostcast.schemas import MAIN_MEASURES

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_daily_quantiles(
    readings: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact count and approximate quantiles of finite values per day and main measure."""
    summaries = (
        F.struct(
            F.count(finite_or_null(name)).alias("value_count"),
            F.percentile_approx(
                finite_or_null(name), list(quantiles.values()), int(1 / rank_error)
            ).alias("estimates"),
        ).alias(name)
        for name in MAIN_MEASURES
    )
    return (
        readings.groupBy(utc_date("observed_at").alias("local_date"))
        .agg(*summaries)
        .unpivot("local_date", list(MAIN_MEASURES), "measure", "summary")
        .select(
            "local_date",
            "measure",
            "summary.value_count",
            *(
                F.col("summary.estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
        .filter("value_count > 0")
    )


def build_daily_sketches(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Build daily reading counts and HyperLogLog sketches of distinct cities and observations.

    The default precision takes 8 KB per sketch and has a standard error of 0.8%.
    """
    return readings.groupBy(utc_date("observed_at").alias("local_date")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(F.xxhash64("city"), precision).alias("cities"),
        F.hll_sketch_agg(F.xxhash64("city", "observed_at"), precision).alias(
            "observations"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame, *period_cols: Column) -> DataFrame:
    """Merge daily sketches into distinct count estimates by ``period_cols``, or one row if none are given."""
    return sketches.groupBy(*period_cols).agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        *(
            _estimate_cardinality(F.hll_union_agg(name)).alias(name)
            for name in ("cities", "observations")
        ),
    )


def find_heavy_hitter_cities(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the cities with more than ``min_share`` of all messages, with their counts and the overall total.

    A frequent-items pass finds at most ``2 / min_share`` candidates. A second pass counts them exactly and puts
    all other cities in one group, so neither memory use nor shuffle size grows with the number of cities.
    """
    candidates = messages.freqItems(["city"], min_share / 2).first()[0]
    counts = messages.groupBy(
        F.when(F.col("city").isin(candidates), F.col("city")).alias("city")
    ).count()
    return (
        counts.agg(
            F.collect_list(F.struct("city", "count")).alias("counts"),
            F.sum("count").alias("total_messages"),
        )
        .selectExpr("inline(counts) AS (city, messages)", "total_messages")
        .filter(
            F.col("city").isNotNull()
            & (F.col("messages") > F.col("total_messages") * min_share)
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on update order. A self-union makes it use only the registers,
    # so the result is unaffected by duplicates or partitioning.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
