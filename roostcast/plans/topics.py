"""Batch analyses of the message log."""

from pyspark.sql import DataFrame, SparkSession

from roostcast.operators import delivery, reconcile, sketches, windows
from roostcast.operators.messages import (
    decode_message_keys,
    decode_readings_with_key_city,
)
from roostcast.plans import shared_sql as sql
from roostcast.sources.inputs import read_for_decoding, read_table


def window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-minute averages over the whole raw topic in one batch, for backfills that need no changelog."""
    return windows.compute_window_averages(
        decode_readings_with_key_city(
            read_for_decoding(spark, data_dir, "topic_messages")
        )
    )


WINDOW_AVERAGES_SQL = f"""
    SELECT city, window_start, window_end, {sql.WINDOW_AVERAGES}, count(*) AS reading_count
    FROM {sql.KEYED_READINGS} GROUP BY ALL"""


def window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full changelog of 5-minute averages, with each window's running result after every reading."""
    return windows.compute_running_averages(
        decode_readings_with_key_city(
            read_for_decoding(spark, data_dir, "topic_messages")
        )
    )


WINDOW_CHANGELOG_SQL = f"""
    SELECT partition_no, msg_offset, city, window_start, window_end,
           avg(temperature_c) OVER so_far AS avg_temperature, avg(humidity_pct) OVER so_far AS avg_humidity,
           avg(wind_speed_kmh) OVER so_far AS avg_wind_speed, count(*) OVER so_far AS reading_count
    FROM {sql.KEYED_READINGS}
    WINDOW so_far AS (PARTITION BY city, window_start ORDER BY msg_offset, partition_no)"""


def reconcile_published_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the aggregate topic against windows recomputed from the raw topic."""
    return reconcile.compare_published_with_raw(
        read_for_decoding(spark, data_dir, "topic_messages")
    )


RECONCILE_PUBLISHED_WINDOWS_SQL = f"""
    SELECT city, window_start, raw_count, raw_temperature, reading_count AS published_count,
           avg_temperature AS published_temperature,
           CASE WHEN msg_offset IS NULL THEN 'unpublished' WHEN raw_count IS NULL THEN 'no_readings'
                WHEN raw_count = reading_count AND (abs(raw_temperature - avg_temperature) <= 1e-6
                     OR raw_temperature IS NULL AND avg_temperature IS NULL) THEN 'equal'
                ELSE 'differs' END AS verdict
    FROM (SELECT city, window_start, count(*) AS raw_count, avg(temperature_c) AS raw_temperature
          FROM {sql.KEYED_READINGS} GROUP BY ALL)
    FULL JOIN (FROM {sql.UPDATES} WHERE window_start IS NOT NULL AND octet_length(msg_key) > 8
               QUALIFY row_number() OVER (PARTITION BY city, window_start
                                          ORDER BY reading_count DESC NULLS LAST, msg_offset, partition_no) = 1)
    USING (city, window_start)"""


def observation_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latency from observation to publication, per hour."""
    return delivery.summarise_observation_ages(
        read_for_decoding(spark, data_dir, "topic_messages")
    )


OBSERVATION_AGE_SQL = f"""
    SELECT hour_start, len(ages) AS messages, ages[1] AS min_seconds, ages[(messages + 1) // 2] AS median_seconds,
           ages[(95 * messages + 99) // 100] AS p95_seconds, ages[messages] AS max_seconds
    FROM (SELECT date_trunc('hour', record_ts) AS hour_start,
                 list_sort(list((epoch_us(record_ts) - epoch_us({sql.local_to_utc("observed_time")})) / 1e6)) AS ages
          FROM {sql.RAW_MESSAGES} WHERE observed_time IS NOT NULL GROUP BY hour_start)"""


def late_message_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message lateness per topic partition to help size the grace period."""
    return delivery.profile_lateness(read_table(spark, data_dir, "topic_messages"))


LATE_MESSAGE_PROFILE_SQL = """
    SELECT topic, partition_no, count(*) AS messages, count(*) FILTER (lateness > 0) AS late,
           count(*) FILTER (lateness > 300) AS over_5_minutes, count(*) FILTER (lateness > 3600) AS over_1_hour,
           count(*) FILTER (lateness > 86400) AS over_24_hours, max(lateness) AS max_late_seconds
    FROM (SELECT *, (max(epoch_us(record_ts)) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)
                     - epoch_us(record_ts)) / 1e6 AS lateness
          FROM topic_messages)
    GROUP BY ALL"""


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that exceed 1% of the raw topic, such as a default city left unchanged in many producers."""
    return sketches.find_heavy_hitter_cities(
        decode_message_keys(read_table(spark, data_dir, "topic_messages"))
    )


APPROX_HEAVY_CITIES_SQL = f"""
    SELECT key_city AS city, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
    FROM {sql.MESSAGES} WHERE topic = 'weather-raw' AND key_city IS NOT NULL
    GROUP BY key_city QUALIFY 100 * messages > total_messages"""
