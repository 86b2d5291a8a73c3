"""Deduplicate, aggregate and audit a changelog that has one row per window update."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import HOUR, floor_time
from roostcast.functions.measures import finite_or_null
from roostcast.operators.latest import get_max_row_per_group, least_first
from roostcast.operators.running import MAX, with_running_totals
from roostcast.operators.windows import WINDOW_KEY, WINDOW_SIZE, window_end
from roostcast.schemas import AVERAGES


def get_final_updates(
    updates: DataFrame,
    arrival_cols: Sequence[str] = ("id",),
    keys: Sequence[str] = WINDOW_KEY,
) -> DataFrame:
    """Return the final update for each window, with its number of ``updates``.

    The final update has the highest reading count, with ties broken by earliest arrival. Arrival order alone
    is unreliable because updates can be late or redelivered.
    """
    return get_max_row_per_group(
        updates,
        keys,
        ["reading_count", *map(least_first, arrival_cols)],
        updates=F.count("*"),
    )


def roll_up_hours(updates: DataFrame) -> DataFrame:
    """Compute hourly averages per city from the final window updates, weighted by reading count."""
    non_empty_updates = updates.filter(F.col("reading_count") > 0).select(
        "id", *WINDOW_KEY, *AVERAGES, "reading_count"
    )
    weight = F.col("reading_count")
    return (
        get_final_updates(non_empty_updates)
        .groupBy("city", floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("windows"),
            *(
                (
                    F.sum(finite_or_null(name) * weight)
                    / F.sum(F.when(finite_or_null(name).isNotNull(), weight))
                ).alias(name)
                for name in AVERAGES
            ),
            F.sum(weight).alias("reading_count"),
        )
    )


def audit_updates(
    updates: DataFrame, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Count updates per city that are superseded, misaligned, or have a duplicate, regressed or null reading count."""
    is_misaligned = (
        floor_time("window_start", window_size) != F.col("window_start")
    ) | (window_end(window_size) != F.col("window_end"))
    per_city = (
        updates.groupBy(*WINDOW_KEY, "reading_count")
        .agg(F.count("*").alias("times"), F.count_if(is_misaligned).alias("off_grid"))
        .groupBy("city")
        .agg(
            F.sum("times").alias("updates"),
            F.count_distinct("window_start").alias("windows"),
            F.expr("sum(IF(reading_count IS NULL, 0, times - 1))").alias("repeats"),
            F.expr("sum(IF(reading_count IS NULL, times, 0))").alias("null_counts"),
            F.sum("off_grid").alias("bad_bounds"),
        )
    )
    regression_counts = (
        with_running_totals(
            updates.select(*WINDOW_KEY, "id", "reading_count"),
            WINDOW_KEY,
            ["id"],
            {"reading_count": MAX},
        )
        .filter("running_reading_count > reading_count")
        .groupBy("city")
        .count()
    )
    return per_city.join(regression_counts, "city", "left").selectExpr(
        "city",
        "updates",
        "windows",
        "updates - windows AS superseded",
        "repeats",
        "coalesce(count, 0) AS regressions",
        "null_counts",
        "bad_bounds",
    )
