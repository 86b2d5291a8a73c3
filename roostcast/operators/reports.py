"""Standard reports on stored readings and window updates. Readings are not deduplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import (
    HOUR,
    classify_local_time,
    floor_time,
    local_to_utc,
)
from roostcast.functions.comfort import HEN_COMFORT_THRESHOLDS, Comfort, severity
from roostcast.functions.labels import label
from roostcast.functions.measures import finite_or_null
from roostcast.operators.latest import get_max_row_per_group, get_top_n_rows
from roostcast.schemas import (
    AVERAGES,
    WINDOW_BOUNDS,
    MAIN_MEASURES,
    MEASURES,
    STATION_ZONE,
)


def latest_reading(readings: DataFrame) -> DataFrame:
    """Return the reading with the latest observation time, breaking ties by latest arrival."""
    latest = readings.orderBy(F.desc("observed_at"), F.desc("id")).limit(1)
    return latest.select("city", *MAIN_MEASURES, "observed_at")


def reading_trend(readings: DataFrame) -> DataFrame:
    """Return all readings, oldest first. Also sorting by id spreads a skewed timestamp across tasks."""
    return readings.orderBy("observed_at", "id").select("observed_at", *MAIN_MEASURES)


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity and wind by observation hour across all cities, oldest first."""
    temperature = finite_or_null("temperature_c")
    return (
        readings.groupBy(floor_time("observed_at", HOUR).alias("hour_start"))
        .agg(
            F.avg(temperature).alias("avg_temp"),
            F.min(temperature).alias("min_temp"),
            F.max(temperature).alias("max_temp"),
            F.avg(finite_or_null("humidity_pct")).alias("avg_humidity"),
            F.avg(finite_or_null("wind_speed_kmh")).alias("avg_wind"),
        )
        .orderBy("hour_start")
    )


def recent_windows(updates: DataFrame, count: int = 20) -> DataFrame:
    """Return up to ``count`` updates from the most recent windows, including superseded updates."""
    recent = get_top_n_rows(updates, [F.desc("window_start"), F.desc("id")], count)
    return recent.select(
        "row_no",
        "city",
        *WINDOW_BOUNDS,
        "avg_temperature",
        "avg_wind_speed",
        "reading_count",
    )


def ingest_summary(readings: DataFrame) -> DataFrame:
    return readings.agg(
        F.count("*").alias("total_readings"),
        F.min("observed_at").alias("first_reading"),
        F.max("observed_at").alias("last_reading"),
    )


def with_alerts(
    readings: DataFrame, comfort: Comfort = HEN_COMFORT_THRESHOLDS
) -> DataFrame:
    """Add the coop's temperature ``status``, its ``severity`` and the independent ``humidity_alert``."""
    return readings.withColumn(
        "status", comfort.status(finite_or_null("temperature_c"))
    ).withColumns(
        {
            "severity": severity("status"),
            "humidity_alert": comfort.humidity_alert(finite_or_null("humidity_pct")),
        }
    )


def with_observed_utc(readings: DataFrame, zone: str = STATION_ZONE) -> DataFrame:
    """Add ``observed_utc``, the stored local time converted to UTC, and its ``clock_case`` classification."""
    converted = readings.withColumn("observed_utc", local_to_utc("observed_at", zone))
    return converted.withColumn(
        "clock_case", classify_local_time("observed_at", "observed_utc", zone)
    )


def format_latest_conditions(readings: DataFrame) -> DataFrame:
    """Format each city's latest observation as text with units."""
    latest = get_max_row_per_group(
        readings.select("city", "id", "observed_at", *MEASURES),
        ["city"],
        ["observed_at", "id"],
    )
    return latest.select(
        "city", "observed_at", *(label(measure, measure) for measure in MEASURES)
    )


def format_window_updates(updates: DataFrame) -> DataFrame:
    """Format the averages of each window update as text with units."""
    return updates.select(
        "id",
        "city",
        *(label(average, measure) for average, measure in AVERAGES.items()),
    )


def downsample_temperature(
    readings: DataFrame, bucket_size: timedelta = 6 * HOUR
) -> DataFrame:
    """Downsample for line charts, keeping the first, last, min and max temperature per city and time bucket."""
    points = readings.select(
        "city", "observed_at", "id", finite_or_null("temperature_c").alias("temp")
    ).dropna()
    agg_exprs = {
        "first": F.min(F.struct("observed_at", "id", "temp")),
        "last": F.max(F.struct("observed_at", "id", "temp")),
        "min": F.min(F.struct("temp", "observed_at")),
        "max": F.min(F.struct(-F.col("temp"), "observed_at", "temp")),
    }
    return points.groupBy(
        "city", floor_time("observed_at", bucket_size).alias("bucket_start")
    ).agg(
        F.count("*").alias("readings"),
        *(
            column
            for name, agg in agg_exprs.items()
            for column in (
                agg["observed_at"].alias(f"{name}_at"),
                agg["temp"].alias(f"{name}_temp"),
            )
        ),
    )
