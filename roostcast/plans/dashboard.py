"""Snapshots of the live dashboard tables after replaying the full archived log."""

from pyspark.sql import DataFrame, SparkSession

from roostcast.plans import shared_sql as sql
from roostcast.schemas import WINDOW_VALUES
from roostcast.sources.folders import resolve_work_folder
from roostcast.sources.topics import archived_log
from roostcast.streaming.dashboard import (
    BufferCounts,
    CurrentConditions,
    RecentReadings,
    RecentWindows,
)

_AGE = (
    "row_number() OVER (PARTITION BY city ORDER BY msg_offset DESC, partition_no DESC)"
)


def live_coop_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each city's latest reading by arrival order, with its temperature status and humidity alert."""
    job = CurrentConditions(resolve_work_folder(spark, work_dir, "current_conditions"))
    return job.catch_up(archived_log(spark, data_dir)).result()


LIVE_COOP_STATUS_SQL = f"""
    SELECT city, {sql.MEASURE_LIST}, observed_at, {sql.ALERTS} FROM {sql.READINGS_WITH_CITY} QUALIFY {_AGE} = 1"""


def live_trend_series(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return temperature, humidity and wind series for each city's last 500 readings."""
    job = RecentReadings(resolve_work_folder(spark, work_dir, "recent_readings"))
    return job.catch_up(archived_log(spark, data_dir)).result()


LIVE_TREND_SERIES_SQL = f"""
    SELECT city, partition_no, msg_offset, unnest(['temperature_c', 'humidity_pct', 'wind_speed_kmh']) AS metric,
           observed_time AS observed_at, unnest([temperature_c, humidity_pct, wind_speed_kmh]) AS metric_value
    FROM (FROM {sql.READINGS_WITH_CITY} QUALIFY {_AGE} <= 500 AND count(*) OVER (PARTITION BY city) > 1)"""


def live_window_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the final result per window from each city's last 100 updates."""
    job = RecentWindows(resolve_work_folder(spark, work_dir, "recent_windows"))
    return job.catch_up(archived_log(spark, data_dir)).result()


LIVE_WINDOW_REPORT_SQL = f"""
    SELECT city, opens AS window_start,
           {", ".join(f"if({sql.upper_or_lower_field(name)} IS NULL, 0, {name}) AS {name}" for name in WINDOW_VALUES)}
    FROM (SELECT *, {sql.millis_to_timestamp(sql.integer(sql.upper_or_lower_field("window_start")))} AS opens,
                 if({sql.upper_or_lower_field("reading_count")} IS NULL, 0, reading_count) AS shown_count
          FROM {sql.UPDATES} QUALIFY {_AGE} <= 100)
    WHERE opens IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, opens ORDER BY shown_count DESC NULLS LAST, msg_offset, partition_no) = 1"""


def live_buffer_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the buffered readings and window updates for each city."""
    job = BufferCounts(resolve_work_folder(spark, work_dir, "buffer_counts"))
    return job.catch_up(archived_log(spark, data_dir)).result()


LIVE_BUFFER_COUNTS_SQL = f"""
    SELECT city, least(count(*) FILTER (topic = 'weather-raw'), 500) AS raw_readings,
           least(count(*) FILTER (topic = 'weather-aggregated'), 100) AS aggregate_updates
    FROM (SELECT city, topic FROM {sql.READINGS_WITH_CITY} UNION ALL SELECT city, topic FROM {sql.UPDATES})
    GROUP BY city"""
