"""Gaps-and-islands detection: find maximal runs of consecutive rows per day, then merge them across days."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roostcast.functions.clock import DAY, to_micros, time_bucket_index


def find_runs(
    spans: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
    same: Sequence[str] = (),
    max_gap: timedelta | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Merge consecutive spans in each group into runs with the same columns as the input.

    A span covers ``started_at`` to ``ended_at`` and must not overlap others in its group. It extends the
    previous span's run if their ``same`` columns match (null-safe) and the gap between them is at most
    ``max_gap``. ``aggregates`` maps each remaining column to an associative aggregate, and ``keep`` filters
    the resulting runs.

    Each window partition holds at most one day of a group, or the first and last partial run of each of its days.
    """
    keep = F.lit(True) if keep is None else keep

    def continues_run(window: WindowSpec) -> Column:
        previous_end = F.lag("ended_at").over(window)
        condition = previous_end.isNotNull()
        if max_gap is not None:
            condition &= F.unix_micros("started_at") - F.unix_micros(
                previous_end
            ) <= to_micros(max_gap)
        for name in same:
            condition &= F.col(name).eqNullSafe(F.lag(name).over(window))
        return condition

    def merge_spans(
        df: DataFrame, window: WindowSpec, *extra_aggs: Column
    ) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            df.withColumn("run", F.count_if(~F.col("continues")).over(running_window))
            .groupBy(*keys, "day", "run", *same)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()),
                *extra_aggs,
            )
        )

    day_window = Window.partitionBy(*keys, "day").orderBy("started_at")
    flagged = spans.withColumn("day", time_bucket_index("started_at", DAY)).withColumns(
        {
            "continues": continues_run(day_window),
            "opens_day": F.lag("ended_at").over(day_window).isNull(),
            "closes_day": F.lead("started_at").over(day_window).isNull(),
        }
    )
    daily_runs = merge_spans(
        flagged,
        day_window,
        F.max("opens_day").alias("opens_day"),
        F.max("closes_day").alias("closes_day"),
    )

    # Null out the day on each day's first and last run so they share a window partition. Other runs are complete.
    is_boundary = F.col("opens_day") | F.col("closes_day")
    candidate_runs = (
        daily_runs.filter(is_boundary | keep)
        .withColumn("day", F.when(~is_boundary, F.col("day")))
        .withColumn("continues", F.col("opens_day") & continues_run(day_window))
    )
    return merge_spans(candidate_runs, day_window).filter(keep).select(*spans.columns)


def instant_span_columns(time_col: str) -> list[Column]:
    """Return the columns that represent a timestamp as a zero-length span for ``find_runs``."""
    return [F.col(time_col).alias("started_at"), F.col(time_col).alias("ended_at")]
