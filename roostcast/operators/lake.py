"""Decoding of raw lake lines (``schemas.LAKE_LINE_SCHEMA``) and reports built on the data lake."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions import wire
from roostcast.functions.clock import (
    HOUR,
    SECOND,
    floor_time,
    from_epoch_millis,
    to_micros,
)
from roostcast.functions.lake_hours import (
    PARTITION_COLUMNS,
    PARTITION_KEYS,
    partition_hour_sql,
)
from roostcast.operators.latest import get_top_n_rows
from roostcast.operators.messages import filter_by_topic
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    WINDOW_BOUNDS,
    MAIN_MEASURES,
    RAW_TOPIC,
    READING_FIELDS,
    WINDOW_VALUES,
)


def filter_valid_hour_partitions(lines: DataFrame) -> DataFrame:
    """Add ``folder_hour`` and filter out invalid partitions, such as 1970 from producers with unset clocks."""
    return lines.selectExpr(
        "*", f"{partition_hour_sql(*PARTITION_COLUMNS)} AS folder_hour"
    ).filter("folder_hour IS NOT NULL")


def decode_raw_lines(
    lines: DataFrame, fields: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Parse ``fields`` from raw-topic lines and add a ``readable`` flag that is true for valid JSON objects."""
    parsed = filter_by_topic(lines, RAW_TOPIC).selectExpr(
        "*", wire.reading_body("json_text", fields)
    )
    return parsed.selectExpr("*", "body IS NOT NULL AS readable", "body.*").drop("body")


def decode_lake_readings(
    lines: DataFrame, fields: Sequence[str] = READING_FIELDS
) -> DataFrame:
    return decode_raw_lines(lines, fields).filter("readable").drop("readable")


def decode_lake_updates(lines: DataFrame) -> DataFrame:
    """Parse valid aggregate-topic lines. The result has no city because the lake does not store message keys."""
    parsed = filter_by_topic(lines, AGGREGATE_TOPIC).selectExpr(
        "*", wire.update_body("json_text")
    )
    return parsed.filter("body IS NOT NULL").select("*", "body.*").drop("body")


def compute_hourly_coverage(
    lines: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count a topic's total and unreadable lines for every hourly partition in a period, including missing hours.

    ``lines`` must have ``json_text`` and the partition keys, as in the lake's SQL tables of raw lines.
    """
    hour_indexes = lines.sparkSession.range(
        -(-to_micros(start) // to_micros(HOUR)),
        -(-to_micros(end) // to_micros(HOUR)),
        1,
        1,
    )
    expected_hours = hour_indexes.select(
        F.timestamp_micros(F.col("id") * to_micros(HOUR)).alias("folder_hour")
    )
    parsed = lines.selectExpr(
        f"{partition_hour_sql(*PARTITION_KEYS)} AS folder_hour",
        wire.reading_body("json_text", ()),
    )
    counts = parsed.groupBy("folder_hour").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("body").isNull()).alias("unreadable"),
    )
    status_sql = "CASE line_count WHEN 0 THEN 'missing' WHEN unreadable THEN 'unreadable' ELSE 'present' END AS status"
    return (
        expected_hours.join(counts, "folder_hour", "left")
        .fillna(0)
        .selectExpr("*", status_sql)
    )


def get_latest_readings(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` lake readings. ``observed_at`` is a string and is sorted lexicographically."""
    order_by = [
        F.desc_nulls_last("observed_at"),
        *map(F.asc_nulls_last, ("city", *MAIN_MEASURES)),
    ]
    return get_top_n_rows(
        readings.select("city", *MAIN_MEASURES, "observed_at"), order_by, count
    )


def with_window_timestamps(updates: DataFrame) -> DataFrame:
    """Convert the window bounds of lake updates from epoch milliseconds to timestamps, floored to the second."""
    converted = updates.withColumns(
        {bound: from_epoch_millis(bound) for bound in WINDOW_BOUNDS}
    )
    return converted.select(
        *(floor_time(bound, SECOND).alias(bound) for bound in WINDOW_BOUNDS),
        *WINDOW_VALUES,
    )


def newest_first(updates: DataFrame) -> DataFrame:
    """Sort updates by window start, descending. The secondary sort on values lets one window span several tasks."""
    return updates.orderBy(F.desc_nulls_last("window_start"), *WINDOW_VALUES)
