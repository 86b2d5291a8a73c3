"""Reconciliation checks between the topics, the lake and the store, which are written independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.wire import WINDOW_SUFFIX_BYTES
from roostcast.operators.changelog import get_final_updates
from roostcast.operators.messages import (
    decode_updates,
    decode_readings_with_key_city,
    with_observation_time,
)
from roostcast.operators.observations import OBSERVATION_KEY
from roostcast.operators.windows import WINDOW_KEY, compute_window_averages
from roostcast.schemas import ARRIVAL_ORDER, UNKNOWN_CITY, WINDOW_VALUES
from roostcast.sources.folders import materialize


def compare_lake_with_store(
    lake_readings: DataFrame, stored_readings: DataFrame
) -> DataFrame:
    """Return observations whose row counts differ between the lake and the store, within the lake's time range."""
    lake_counts = materialize(
        with_observation_time(lake_readings)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.count("*").alias("lake_rows"))
        .dropna(),
        "lake-observations",
    )
    # Use literal bounds so the filter is pushed down to the store scan and skips the rest of its history.
    time_range = lake_counts.agg(
        F.min(F.unix_micros("observed_at")), F.max(F.unix_micros("observed_at"))
    ).first()
    start, end = (F.timestamp_micros(F.lit(bound).cast("long")) for bound in time_range)
    stored_counts = (
        stored_readings.filter(F.col("observed_at").between(start, end))
        .groupBy(*OBSERVATION_KEY)
        .agg(F.count("*").alias("stored_rows"))
    )
    return (
        lake_counts.join(stored_counts, list(OBSERVATION_KEY), "full")
        .fillna({"lake_rows": 0, "stored_rows": 0})
        .filter("lake_rows != stored_rows")
        .selectExpr(
            "*",
            """CASE WHEN stored_rows = 0 THEN 'lake_only'
                    WHEN lake_rows = 0 THEN 'store_only'
                    ELSE 'count_differs' END AS verdict""",
        )
    )


def compare_published_with_raw(
    messages: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare each window recomputed from the raw topic with its latest published update, adding a ``verdict``."""
    recomputed = compute_window_averages(
        decode_readings_with_key_city(messages)
    ).selectExpr(
        *WINDOW_KEY, "reading_count AS raw_count", "avg_temperature AS raw_temperature"
    )
    updates = (
        decode_updates(messages.filter(F.length("msg_key") > WINDOW_SUFFIX_BYTES))
        .filter("window_start IS NOT NULL")
        .select(*WINDOW_KEY, *ARRIVAL_ORDER, "reading_count", "avg_temperature")
    )
    published = get_final_updates(updates, ARRIVAL_ORDER).selectExpr(
        *WINDOW_KEY,
        "reading_count AS published_count",
        "avg_temperature AS published_temperature",
        "updates",
    )
    values_match_sql = (
        "raw_count = published_count AND (raw_temperature <=> published_temperature "
        f"OR abs(raw_temperature - published_temperature) <= {tolerance})"
    )
    verdict_sql = f"""CASE WHEN updates IS NULL THEN 'unpublished'
                       WHEN raw_count IS NULL THEN 'no_readings'
                       WHEN {values_match_sql} THEN 'equal'
                       ELSE 'differs' END"""
    return (
        recomputed.join(published, list(WINDOW_KEY), "full")
        .withColumn("verdict", F.expr(verdict_sql))
        .drop("updates")
    )


def recover_cities(lake_updates: DataFrame, stored_updates: DataFrame) -> DataFrame:
    """Match lake updates to stored updates by value, adding the candidate city count and the city if it is unique."""
    join_keys = ["window_start", *WINDOW_VALUES]
    # Aggregate the store to one row per join key so that common values do not cause join fan-out.
    city_candidates = (
        stored_updates.filter(
            (F.col("city") != UNKNOWN_CITY)
            & (F.unix_micros("window_start") % 1000 == 0)
        )
        .groupBy(F.unix_millis("window_start").alias("window_start"), *WINDOW_VALUES)
        .agg(F.count_distinct("city").alias("candidates"), F.min("city").alias("city"))
    )
    join_condition = F.expr(
        " AND ".join(f"line.{name} <=> stored.{name}" for name in join_keys)
    )
    return (
        lake_updates.alias("line")
        .join(city_candidates.alias("stored"), join_condition, "left")
        .selectExpr(
            *(f"line.{name}" for name in join_keys),
            "coalesce(candidates, 0) AS candidates",
            "IF(candidates = 1, city, NULL) AS city",
        )
    )
