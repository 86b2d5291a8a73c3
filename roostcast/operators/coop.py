"""Coop comfort metrics: time spent in each comfort band, and weather alert episodes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import MINUTE, QUARTER_HOUR, to_micros, utc_date
from roostcast.functions.comfort import HEN_COMFORT_THRESHOLDS, SEVERITIES, Comfort
from roostcast.operators.runs import instant_span_columns, find_runs
from roostcast.operators.series import city_day_window, with_day_overlap


def compute_band_minutes(
    observations: DataFrame,
    thresholds: Comfort = HEN_COMFORT_THRESHOLDS,
    max_duration: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Compute the minutes spent in each temperature band and in high humidity per city and day.

    An observation applies until the next one, up to ``max_duration``, so outages do not count towards any band.
    """
    micros_to_next = F.unix_micros(
        F.lead("observed_at").over(city_day_window())
    ) - F.unix_micros("observed_at")

    def sum_minutes(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("duration")).otherwise(0)) / to_micros(
            MINUTE
        )

    return (
        with_day_overlap(observations, after=max_duration)
        .withColumn("duration", F.least(micros_to_next, F.lit(to_micros(max_duration))))
        .filter("own")
        .withColumn(
            "band",
            F.coalesce(thresholds.status(F.col("temperature_c")), F.lit("unknown")),
        )
        .groupBy("city", "day")
        .agg(
            F.min(utc_date("observed_at")).alias("local_date"),
            *(
                sum_minutes(F.col("band") == band).alias(f"{band}_minutes")
                for band in (*SEVERITIES, "unknown")
            ),
            sum_minutes(thresholds.humidity_alert(F.col("humidity_pct"))).alias(
                "humid_minutes"
            ),
        )
        .drop("day")
    )


def find_stress_episodes(
    observations: DataFrame,
    thresholds: Comfort = HEN_COMFORT_THRESHOLDS,
    max_gap: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Find contiguous 'heat_stress', 'freezing' and 'humid' episodes per city, with their time span and peak."""
    value = F.col("value")
    alert = (
        F.when(
            F.col("measure") == "humidity_pct",
            F.when(thresholds.humidity_alert(value), "humid"),
        )
        .when(value > thresholds.heat_stress_above, "heat_stress")
        .when(value < thresholds.freezing_below, "freezing")
    )
    spans = (
        observations.unpivot(
            ["city", "observed_at"],
            ["temperature_c", "humidity_pct"],
            "measure",
            "value",
        )
        .filter(value.isNotNull())
        .select(
            "city",
            "measure",
            alert.alias("alert"),
            *instant_span_columns("observed_at"),
            F.lit(1).alias("observations"),
            value.alias("lowest"),
            value.alias("highest"),
        )
    )
    aggregates = {"observations": F.sum, "lowest": F.min, "highest": F.max}
    runs = find_runs(
        spans,
        ["city", "measure"],
        aggregates,
        ["alert"],
        max_gap,
        keep=F.col("alert").isNotNull(),
    )
    return runs.selectExpr(
        "city",
        "alert",
        "started_at",
        "ended_at",
        "observations",
        "IF(alert = 'freezing', lowest, highest) AS peak",
    )
