"""Tests for message validation and encode/decode consistency. The malformed messages are synthetic."""

import json
import math

from roostcast.operators import validation
from roostcast.operators.changelog import get_final_updates
from roostcast.operators.messages import decode_readings_with_key_city
from roostcast.operators.windows import (
    compute_running_averages,
    compute_window_averages,
)
from roostcast.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA, UPDATE_FIELDS
from roostcast.sources.inputs import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    ABSENT,
    make_dataframe,
    make_raw_message,
    make_reading,
    to_json,
    make_window_update,
    make_update_message,
)


def test_reading_rejection_reason_is_first_failed_check(spark):
    cases = [
        (make_reading(pressure_hpa=None, temperature_c="1.5", extra=[1]), None),
        (make_reading(city="🐔" * 50), None),
        (None, "no_value"),
        (b'{"unit": "\xb0C"}', "bad_encoding"),
        (b"", "bad_json"),
        (make_reading(pressure_hpa=ABSENT, city=None), "missing_field"),
        (make_reading(city="x" * 51, latitude="n/a"), "bad_city"),
        (make_reading(city=7), "bad_city"),
        (make_reading(latitude=True, observed_at=None), "bad_number"),
        (
            to_json(make_reading(latitude={"a": 1, "b": 2})).replace(b'"b"', b'"a"'),
            "bad_number",
        ),
        (make_reading(observed_at="2025-04-05T13:00 "), "bad_time"),
    ]
    messages_df = make_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [make_raw_message(offset, value) for offset, (value, _) in enumerate(cases)],
    )
    assert collect_rows(validation.check_readings(messages_df).select("reason")) == [
        case[1:] for case in cases
    ]


def test_update_rejection_reason_is_first_failed_check(spark):
    cases = [
        (
            make_update_message(
                0, make_window_update(READING_COUNT="5.0"), msg_key=None
            ),
            ("unknown", 5, None),
        ),
        (
            make_update_message(1, make_window_update(READING_COUNT=-(2**31))),
            ("Ōrere", -(2**31), None),
        ),
        (
            make_update_message(
                2, make_window_update(READING_COUNT=None, reading_count="n/a")
            ),
            ("Ōrere", None, None),
        ),
        (
            make_update_message(
                3, make_window_update(READING_COUNT=ABSENT, reading_count=4)
            ),
            ("Ōrere", 4, None),
        ),
        (
            make_update_message(
                4, make_window_update(WINDOW_END=None), msg_key=b"\xff" * 9
            ),
            (None, 1, "bad_city"),
        ),
        (
            make_update_message(5, make_window_update(WINDOW_END=ABSENT, window_end=1)),
            ("Ōrere", 1, "bad_bounds"),
        ),
        (
            make_update_message(6, make_window_update(WINDOW_START=-1)),
            ("Ōrere", 1, "bad_bounds"),
        ),
        (
            make_update_message(7, make_window_update(READING_COUNT=1.5)),
            ("Ōrere", None, "bad_number"),
        ),
        (
            make_update_message(8, make_window_update(READING_COUNT=1e30)),
            ("Ōrere", None, "bad_number"),
        ),
        (
            make_update_message(9, make_window_update(READING_COUNT=2**31)),
            ("Ōrere", None, "bad_number"),
        ),
    ]
    validated_df = validation.check_updates(
        make_dataframe(spark, MESSAGE_SCHEMA, [message for message, _ in cases])
    )
    assert collect_rows(validated_df.select("city", "reading_count", "reason")) == [
        expected for _, expected in cases
    ]


def test_final_changelog_updates_match_window_averages(spark, awkward_dir):
    readings_df = decode_readings_with_key_city(
        read_table(spark, awkward_dir, "topic_messages")
    )
    final_updates_df = get_final_updates(
        compute_running_averages(readings_df), ARRIVAL_ORDER
    ).select("city", *UPDATE_FIELDS)
    assert_same_rows(final_updates_df, compute_window_averages(readings_df))
