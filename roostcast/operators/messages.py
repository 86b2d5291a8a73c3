"""Decoding and encoding of topic messages. All functions support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions import wire
from roostcast.functions.clock import from_epoch_millis, parse_local_datetime
from roostcast.functions.measures import finite_or_null
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    AVERAGES,
    WINDOW_BOUNDS,
    MAIN_MEASURES,
    MEASURES,
    NUMERIC_FIELDS,
    POSITION_KEY,
    RAW_TOPIC,
    READING_FIELDS,
    WINDOW_VALUES,
)


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def decode_readings(
    messages: DataFrame, fields: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Parse ``fields`` from raw-topic messages whose value is a JSON object. Parsing fewer fields is faster."""
    parsed = filter_by_topic(messages, RAW_TOPIC).selectExpr(
        "*", wire.reading_body(wire.VALUE_TEXT, fields)
    )
    return parsed.filter("body IS NOT NULL").select("*", "body.*").drop("body")


def typed_readings(messages: DataFrame) -> DataFrame:
    """Decode valid raw messages, taking the city from the key and flagging whether the value's city matches."""
    key_city = wire.decode_key_city()
    key_matches = F.coalesce(key_city == F.col("city"), F.lit(False))
    return decode_readings(messages).select(
        *POSITION_KEY,
        "record_ts",
        key_city.alias("city"),
        *NUMERIC_FIELDS,
        "observed_at",
        key_matches.alias("key_matches"),
    )


def decode_readings_with_key_city(
    messages: DataFrame, fields: Sequence[str] = MAIN_MEASURES
) -> DataFrame:
    """Decode readings that have a city in the message key. These feed the windowed averages."""
    readings = decode_readings(messages, fields).select(
        *POSITION_KEY, "record_ts", wire.decode_key_city().alias("city"), *fields
    )
    return readings.filter("city IS NOT NULL")


def decode_readings_with_value_city(
    messages: DataFrame, fields: Sequence[str] = (*MEASURES, "observed_at")
) -> DataFrame:
    """Decode readings that have a city in the message value, ignoring the key. These feed the live views."""
    readings = decode_readings(messages, ["city", *fields]).select(
        *POSITION_KEY, "record_ts", "city", *fields
    )
    return readings.filter("city IS NOT NULL")


def with_observation_time(readings: DataFrame) -> DataFrame:
    """Parse the ``observed_at`` string into a timestamp, interpreting its wall-clock time as UTC."""
    return readings.withColumn("observed_at", parse_local_datetime("observed_at"))


def decode_message_keys(messages: DataFrame) -> DataFrame:
    """Return the city and timestamp of each raw message with a city in its key. Message values are not read."""
    decoded = filter_by_topic(messages, RAW_TOPIC).select(
        wire.decode_key_city().alias("city"), "record_ts"
    )
    return decoded.filter(F.col("city").isNotNull())


def decode_updates(
    messages: DataFrame,
    for_display: bool = False,
    min_city_bytes: int = 1,
    any_year: bool = False,
) -> DataFrame:
    """Decode valid aggregate-topic messages into window updates, taking the city from the message key.

    A window bound is null unless it is an epoch-millisecond value in the years 1970 to 9999. Set ``any_year``
    to skip this range check for trusted publishers. ``for_display`` parses more leniently than storage allows:
    it also accepts lower-case bound names and defaults missing value fields to 0.
    """
    to_timestamp = F.timestamp_millis if any_year else from_epoch_millis
    body_sql = wire.update_body(
        wire.VALUE_TEXT,
        lower_case_bounds=for_display,
        if_absent="0" if for_display else "NULL",
    )
    return (
        filter_by_topic(messages, AGGREGATE_TOPIC)
        .selectExpr("*", body_sql)
        .filter("body IS NOT NULL")
        .select(
            *POSITION_KEY,
            wire.decode_windowed_key_city(min_city_bytes=min_city_bytes).alias("city"),
            *(to_timestamp(f"body.{bound}").alias(bound) for bound in WINDOW_BOUNDS),
            *(f"body.{name}" for name in WINDOW_VALUES),
        )
        .filter("city IS NOT NULL")
    )


def encode_readings(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode readings as raw-topic messages, keyed by city."""
    return readings.select(
        *keep,
        F.col("city").cast("binary").alias("msg_key"),
        wire.encode_json_value(*READING_FIELDS).alias("msg_value"),
        "record_ts",
    )


def encode_updates(updates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode window updates as aggregate-topic messages. The city is encoded only in the key."""
    payload = wire.encode_json_value(
        *(F.unix_millis(bound).alias(bound.upper()) for bound in WINDOW_BOUNDS),
        *(finite_or_null(average).alias(average.upper()) for average in AVERAGES),
        F.col("reading_count").alias("READING_COUNT"),
    )
    return updates.select(
        *keep,
        wire.encode_windowed_key("city", "window_start").alias("msg_key"),
        payload.alias("msg_value"),
        F.current_timestamp().alias("record_ts"),
    )
