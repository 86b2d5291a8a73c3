"""Validate each message against the store's constraints so that one invalid message never fails a batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions import wire
from roostcast.functions.clock import from_epoch_millis
from roostcast.functions.json_sql import WHOLE_NUMBER
from roostcast.operators.messages import filter_by_topic, with_observation_time
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    WINDOW_BOUNDS,
    MAX_CITY_LENGTH,
    MEASURES,
    MESSAGE_SCHEMA,
    POSITION_KEY,
    RAW_TOPIC,
    TOPICS,
)

REJECTED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, reason STRING"

UNREADABLE_CONDITIONS = {
    "no_value": "msg_value IS NULL",
    "bad_encoding": f"body IS NULL AND {wire.VALUE_TEXT} IS NULL",
    "bad_json": "body IS NULL",
}
INVALID_CITY_CONDITION = f"city IS NULL OR length(city) > {MAX_CITY_LENGTH}"


def check_readable(messages: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to messages whose value is not a UTF-8 JSON object, regardless of topic."""
    return _with_rejection_reason(
        messages.selectExpr("*", wire.reading_body(wire.VALUE_TEXT, names=()))
    )


def check_readings(messages: DataFrame, keep_others: bool = False) -> DataFrame:
    """Decode raw-topic messages and add ``reason``: the first failed check, or null if valid."""
    readings = _decode(
        messages, RAW_TOPIC, partial(wire.reading_body, with_faults=True), keep_others
    )
    return _with_rejection_reason(
        with_observation_time(readings),
        missing_field="missing_field",
        bad_city=INVALID_CITY_CONDITION,
        bad_number="bad_number",
        bad_time="observed_at IS NULL",
    )


def check_observations(messages: DataFrame) -> DataFrame:
    """Like ``check_readings``, but only the observation key fields (city and time) must be valid."""
    readings = _decode(
        messages,
        RAW_TOPIC,
        partial(wire.reading_body, names=["city", *MEASURES, "observed_at"]),
    )
    return _with_rejection_reason(
        with_observation_time(readings),
        bad_city=INVALID_CITY_CONDITION,
        bad_time="observed_at IS NULL",
    )


def check_updates(messages: DataFrame, keep_others: bool = False) -> DataFrame:
    """Decode aggregate-topic messages and add ``reason``: the first failed check, or null if valid."""
    build_body_sql = partial(
        wire.update_body, lower_case_bounds=False, count=WHOLE_NUMBER, with_faults=True
    )
    updates = _decode(
        messages, AGGREGATE_TOPIC, build_body_sql, keep_others
    ).withColumns(
        {
            "city": wire.decode_windowed_key_city(),
            **{bound: from_epoch_millis(bound) for bound in WINDOW_BOUNDS},
        }
    )
    return _with_rejection_reason(
        updates,
        bad_city=INVALID_CITY_CONDITION,
        bad_bounds="window_start IS NULL OR window_end IS NULL",
        bad_number="bad_number",
    )


def check_both_topics(messages: DataFrame) -> DataFrame:
    """Apply ``check_readings`` and ``check_updates`` in one pass. Fields from the other topic are null."""
    renames = {"city": "raw_city", "reason": "raw_reason"}
    readings = check_readings(
        messages.filter(F.col("topic").isin(*TOPICS)), keep_others=True
    )
    validated = check_updates(
        readings.drop("missing_field", "bad_number").withColumnsRenamed(renames),
        keep_others=True,
    )
    merged_cols = {
        name: F.expr(f"IF(topic = '{RAW_TOPIC}', {raw_name}, {name})")
        for name, raw_name in renames.items()
    }
    return validated.withColumns(merged_cols).drop(
        *renames.values(), "missing_field", "bad_number"
    )


def project_for_caching(validated: DataFrame, *columns: str) -> DataFrame:
    """Select message metadata and ``columns`` for caching, keeping raw bytes only for rejected messages."""
    payload_exprs = (
        f"IF(reason IS NULL, NULL, {name}) AS {name}"
        for name in ("msg_key", "msg_value")
    )
    return validated.selectExpr(
        "topic", *POSITION_KEY, *payload_exprs, "record_ts", "reason", *columns
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the original invalid messages with their rejection reason, matching ``REJECTED_MESSAGE_SCHEMA``."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select(
        "topic", *POSITION_KEY, "msg_key", "msg_value", "record_ts", "reason"
    )


def _decode(
    messages: DataFrame,
    topic: str,
    build_body_sql: Callable[[str], str],
    keep_others: bool = False,
) -> DataFrame:
    """Parse a topic's messages into columns. With ``keep_others``, other topics pass through unparsed."""
    text_sql = (
        f"IF(topic = '{topic}', {wire.VALUE_TEXT}, NULL)"
        if keep_others
        else wire.VALUE_TEXT
    )
    df = messages if keep_others else filter_by_topic(messages, topic)
    return df.selectExpr("*", build_body_sql(text_sql)).select("*", "body.*")


def _with_rejection_reason(decoded: DataFrame, **conditions: str) -> DataFrame:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in (UNREADABLE_CONDITIONS | conditions).items()
    )
    return decoded.withColumn("reason", F.expr(f"CASE {cases} END")).drop("body")
