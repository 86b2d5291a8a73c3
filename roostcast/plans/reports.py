"""Reports on the stored readings and window updates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roostcast.functions.clock import utc_date
from roostcast.jobs.hourly import HourlyStats
from roostcast.operators import changelog, reports
from roostcast.operators.windows import compute_window_averages
from roostcast.plans import shared_sql as sql
from roostcast.schemas import UPDATE_FIELDS
from roostcast.sources.folders import resolve_work_folder
from roostcast.sources.inputs import read_table
from roostcast.sources.tables import replace_day_partitions

FIRST_LOAD_UNTIL = datetime(2025, 4, 2, tzinfo=UTC)


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reading with the latest observation time."""
    return reports.latest_reading(read_table(spark, data_dir, "stored_readings"))


LATEST_READING_SQL = f"""
    SELECT city, temperature_c, humidity_pct, wind_speed_kmh, observed_at
    FROM {sql.READINGS} ORDER BY observed_at DESC, id DESC LIMIT 1"""


def reading_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature, humidity and wind for all stored readings, oldest first."""
    return reports.reading_trend(read_table(spark, data_dir, "stored_readings"))


READING_TREND_SQL = f"""
    SELECT observed_at, temperature_c, humidity_pct, wind_speed_kmh FROM {sql.READINGS} ORDER BY observed_at"""


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly temperature, humidity and wind statistics across all cities."""
    return reports.hourly_stats(read_table(spark, data_dir, "stored_readings"))


_HOUR_STATS = """
    avg(temperature_c) AS avg_temp, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
    avg(humidity_pct) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind"""
HOURLY_STATS_SQL = f"""
    SELECT date_trunc('hour', observed_at) AS hour_start, {_HOUR_STATS}
    FROM {sql.FINITE_READINGS} GROUP BY ALL ORDER BY hour_start"""


def recent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty stored updates with the latest window start times."""
    return reports.recent_windows(read_table(spark, data_dir, "stored_aggregates"))


RECENT_WINDOWS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY window_start DESC, id DESC))::INT AS row_no,
           city, window_start, window_end, avg_temperature, avg_wind_speed, reading_count
    FROM {sql.STORED_UPDATES} QUALIFY row_no <= 20"""


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and observation time range of the stored readings."""
    return reports.ingest_summary(read_table(spark, data_dir, "stored_readings"))


INGEST_SUMMARY_SQL = f"""
    SELECT count(*) AS total_readings, min(observed_at) AS first_reading, max(observed_at) AS last_reading
    FROM {sql.READINGS}"""


def reading_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coop temperature status and humidity alert for each stored reading."""
    alerts = reports.with_alerts(read_table(spark, data_dir, "stored_readings"))
    return alerts.select(
        "id", "city", "observed_at", "status", "severity", "humidity_alert"
    )


READING_ALERTS_SQL = (
    f"SELECT id, city, observed_at, {sql.ALERTS} FROM {sql.FINITE_READINGS}"
)


def observed_at_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert observation times, stored as local wall-clock time labelled as UTC, to actual UTC."""
    return reports.with_observed_utc(
        read_table(spark, data_dir, "stored_readings").select("id", "observed_at")
    )


OBSERVED_AT_TO_UTC_SQL = f"""
    SELECT id, observed_at, observed_utc,
           CASE WHEN {sql.utc_to_local("observed_utc")} != observed_at THEN 'skipped'
                WHEN later != observed_utc AND {sql.utc_to_local("later")} = observed_at THEN 'repeated'
                ELSE 'normal' END AS clock_case
    FROM (SELECT *, {sql.local_to_utc("observed_at")} AS observed_utc,
                 {sql.to_utc_with_nearby_offset("observed_at", 2)} AS later
          FROM {sql.READINGS})"""


def latest_conditions_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each city's latest stored observation as strings with units."""
    return reports.format_latest_conditions(
        read_table(spark, data_dir, "stored_readings")
    )


LATEST_CONDITIONS_WITH_UNITS_SQL = f"""
    SELECT city, observed_at, printf('%.1f°C', temperature_c) AS temperature,
           printf('%.0f%%', humidity_pct) AS humidity, printf('%.1f km/h', wind_speed_kmh) AS wind_speed,
           printf('%.1f mm', precipitation_mm) AS precipitation, printf('%.1f hPa', pressure_hpa) AS pressure,
           printf('%.0f%%', cloud_cover_pct) AS cloud_cover
    FROM {sql.OBSERVATIONS} QUALIFY observed_at = max(observed_at) OVER (PARTITION BY city)"""


def aggregate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the averages of each stored window update as strings with units."""
    return reports.format_window_updates(
        read_table(spark, data_dir, "stored_aggregates")
    )


AGGREGATE_LABELS_SQL = f"""
    SELECT id, city, printf('%.1f°C', {sql.finite_or_null("avg_temperature")}) AS temperature,
           printf('%.0f%%', {sql.finite_or_null("avg_humidity")}) AS humidity,
           printf('%.1f km/h', {sql.finite_or_null("avg_wind_speed")}) AS wind_speed
    FROM stored_aggregates"""


def trend_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's temperatures for charting, keeping the first, last, min and max per 6-hour bucket."""
    return reports.downsample_temperature(
        read_table(spark, data_dir, "stored_readings")
    )


TREND_DOWNSAMPLE_SQL = f"""
    SELECT city, time_bucket(INTERVAL 6 HOUR, observed_at) AS bucket_start, count(*) AS readings,
           min(observed_at) AS first_at, first(temperature_c ORDER BY observed_at, id) AS first_temp,
           max(observed_at) AS last_at, last(temperature_c ORDER BY observed_at, id) AS last_temp,
           first(observed_at ORDER BY temperature_c, observed_at) AS min_at, min(temperature_c) AS min_temp,
           first(observed_at ORDER BY temperature_c DESC, observed_at) AS max_at, max(temperature_c) AS max_temp
    FROM {sql.FINITE_READINGS} WHERE temperature_c IS NOT NULL GROUP BY ALL"""


def final_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final update for each city and window in the stored changelog."""
    updates = read_table(spark, data_dir, "stored_aggregates")
    return changelog.get_final_updates(updates.select("city", *UPDATE_FIELDS, "id"))


FINAL_AGGREGATES_SQL = f"""
    SELECT city, window_start, window_end, {sql.AVERAGE_LIST}, reading_count, id,
           count(*) OVER (PARTITION BY city, window_start) AS updates
    FROM {sql.STORED_UPDATES}
    QUALIFY row_number() OVER (PARTITION BY city, window_start ORDER BY reading_count DESC NULLS LAST, id) = 1"""


def hourly_from_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up final 5-minute windows to hourly averages per city, for periods that no longer have raw readings."""
    return changelog.roll_up_hours(read_table(spark, data_dir, "stored_aggregates"))


HOURLY_FROM_WINDOWS_SQL = f"""
    SELECT city, date_trunc('hour', window_start) AS hour_start, count(*) AS windows,
           weighted_avg({sql.finite_or_null("avg_temperature")}, reading_count) AS avg_temperature,
           weighted_avg({sql.finite_or_null("avg_humidity")}, reading_count) AS avg_humidity,
           weighted_avg({sql.finite_or_null("avg_wind_speed")}, reading_count) AS avg_wind_speed,
           sum(reading_count)::BIGINT AS reading_count
    FROM ({FINAL_AGGREGATES_SQL}) WHERE reading_count > 0 GROUP BY 1, 2"""


def changelog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count superseded, duplicate, out-of-order and malformed changelog updates per city."""
    return changelog.audit_updates(read_table(spark, data_dir, "stored_aggregates"))


CHANGELOG_AUDIT_SQL = f"""
    SELECT city, count(*) AS updates, count(DISTINCT window_start) AS windows, updates - windows AS superseded,
           count(*) FILTER (list_contains(earlier, reading_count)) AS repeats,
           count(*) FILTER (list_max(earlier) > reading_count) AS regressions,
           count(*) FILTER (reading_count IS NULL) AS null_counts,
           count(*) FILTER (epoch_us(window_start) % 300000000 != 0
                            OR window_end != window_start + INTERVAL 5 MINUTE) AS bad_bounds
    FROM (SELECT *, list(reading_count) OVER (PARTITION BY city, window_start ORDER BY id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
          FROM {sql.STORED_UPDATES})
    GROUP BY city"""


def backfill_observation_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute 5-minute averages of stored readings by observation time and write them partitioned by day."""
    windows = compute_window_averages(
        read_table(spark, data_dir, "stored_readings"), time="observed_at"
    )
    return replace_day_partitions(
        resolve_work_folder(spark, work_dir, "observation_windows"),
        windows,
        utc_date("window_start"),
    )


BACKFILL_OBSERVATION_WINDOWS_SQL = f"""
    SELECT city, time_bucket(INTERVAL 5 MINUTE, observed_at) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end, {sql.WINDOW_AVERAGES}, count(*) AS reading_count
    FROM {sql.FINITE_READINGS} GROUP BY city, window_start"""


def refresh_city_hourly_stats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Build hourly statistics per city up to an ingestion time cutoff, then incrementally merge later readings."""
    readings = read_table(spark, data_dir, "stored_readings")
    stats = HourlyStats(resolve_work_folder(spark, work_dir, "city_hourly_stats"))
    stats.refresh(readings, until=first_until)
    stats.refresh(readings)
    return stats.read(since=first_until)


REFRESH_CITY_HOURLY_STATS_SQL = f"""
    SELECT city, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings, {_HOUR_STATS},
           CASE count(*) FILTER (ingested_at >= TIMESTAMPTZ '2025-04-02 00:00:00+00')
                WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM {sql.FINITE_READINGS} GROUP BY city, hour_start"""
