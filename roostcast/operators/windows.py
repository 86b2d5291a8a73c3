"""Averages per city and time window, as final results or as a changelog of incremental updates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import floor_time, format_interval, to_micros
from roostcast.functions.measures import finite_or_null
from roostcast.operators.running import SUM, with_running_totals
from roostcast.schemas import (
    ARRIVAL_ORDER,
    AVERAGES,
    MAIN_MEASURES,
    POSITION_KEY,
    WINDOW_VALUES,
)

WINDOW_SIZE = timedelta(minutes=5)
WINDOW_KEY = ("city", "window_start")

# Per-window sums and counts. These are additive, so partial aggregates can be stored and merged.
TOTALS = (
    *(f"{stat}_{measure}" for measure in MAIN_MEASURES for stat in ("sum", "count")),
    "readings",
)
TOTALS_DDL = ", ".join(
    f"{name} {'DOUBLE' if name.startswith('sum') else 'BIGINT'}" for name in TOTALS
)


def compute_window_averages(
    readings: DataFrame,
    time: str = "record_ts",
    size: timedelta = WINDOW_SIZE,
    slide: timedelta | None = None,
) -> DataFrame:
    """Compute mean temperature, humidity and wind, and the reading count, per city and epoch-aligned window.

    Supports batch and streaming DataFrames. Uses tumbling windows unless ``slide`` is given.
    """
    window = F.window(time, format_interval(size), format_interval(slide or size))
    return (
        readings.groupBy("city", window)
        .agg(
            *(
                F.avg(finite_or_null(measure)).alias(average)
                for average, measure in AVERAGES.items()
            ),
            F.count("*").alias("reading_count"),
        )
        .selectExpr(
            "city",
            "window.start AS window_start",
            "window.end AS window_end",
            *WINDOW_VALUES,
        )
    )


def contribution_columns() -> list[Column]:
    """Return the columns for one reading's contribution to ``TOTALS``. Measures must be finite or null."""
    measure_exprs = (
        expr
        for measure in MAIN_MEASURES
        for expr in (
            f"{measure} AS sum_{measure}",
            f"IF({measure} IS NULL, 0L, 1L) AS count_{measure}",
        )
    )
    return [F.expr(expr) for expr in (*measure_exprs, "1L AS readings")]


def to_window_contributions(
    readings: DataFrame, size: timedelta = WINDOW_SIZE, keep: Sequence[str] = ()
) -> DataFrame:
    """Map each reading to its window key, based on the message timestamp, and its contribution to ``TOTALS``."""
    return readings.select(
        *keep,
        "city",
        floor_time("record_ts", size).alias("window_start"),
        *contribution_columns(),
    )


def mean_from_totals(measure: str, prefix: str = "") -> Column:
    return F.try_divide(f"{prefix}sum_{measure}", f"{prefix}count_{measure}")


def summed_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in TOTALS]


def window_end(size: timedelta = WINDOW_SIZE) -> Column:
    return F.timestamp_micros(F.unix_micros("window_start") + to_micros(size))


def window_from_totals(size: timedelta = WINDOW_SIZE, prefix: str = "") -> list[Column]:
    """Derive the ``schemas.WINDOW`` columns from a window's key and ``TOTALS``."""
    return [
        *map(F.col, WINDOW_KEY),
        window_end(size).alias("window_end"),
        *(
            mean_from_totals(measure, prefix).alias(average)
            for average, measure in AVERAGES.items()
        ),
        F.coalesce(f"{prefix}readings", F.lit(0)).alias("reading_count"),
    ]


def compute_running_averages(
    readings: DataFrame, size: timedelta = WINDOW_SIZE, earlier: DataFrame | None = None
) -> DataFrame:
    """Build the changelog: one row per reading, with its window's aggregates just after it arrived.

    ``earlier`` holds each window's ``TOTALS`` from before these readings.
    """
    contributions = to_window_contributions(readings, size, keep=POSITION_KEY)
    running_totals = with_running_totals(
        contributions, WINDOW_KEY, ARRIVAL_ORDER, dict.fromkeys(TOTALS, SUM), earlier
    )
    return running_totals.select(
        *POSITION_KEY, *window_from_totals(size, prefix="running_")
    )
