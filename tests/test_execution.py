"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from roostcast.operators.latest import get_latest_messages
from roostcast.operators.validation import check_readings, filter_rejected
from roostcast.plans.catalog import PLANS, get_reference_sql
from roostcast.sources.inputs import read_for_decoding, read_table
from tests.compare import assert_matches_sql


def executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "window_changelog",
        "observation_age",
        "observation_gaps",
        "stuck_feed_runs",
        "rolling_day_trend",
        "smoothed_temperature",
        "observation_anomaly_scores",
    ],
)
def test_input_is_scanned_once_and_processed_in_jvm(spark, awkward_dir, name):
    plan = executed_plan(PLANS[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["latest_reading", "recent_windows"])
def test_top_n_avoids_global_sort(spark, awkward_dir, name):
    plan = executed_plan(PLANS[name](spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_scan_prunes_unused_columns(spark, awkward_dir):
    plan = executed_plan(PLANS["temperature_spikes"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<id:bigint,city:string,temperature_c:double,observed_at:timestamp>"
        in plan
    )


def test_messages_are_decoded_in_one_operator_and_topic_filter_is_pushed_down(
    spark, awkward_dir
):
    plan = executed_plan(
        filter_rejected(
            check_readings(read_table(spark, awkward_dir, "topic_messages"))
        )
    )
    (decode_node,) = (node for node in plan.splitlines() if "from_json" in node)
    assert (
        decode_node.count("from_json") == 2
    ), "the typed pass, and the exact one for rows in doubt"
    assert "EqualTo(topic,weather-raw)" in plan


def test_decoding_prunes_unused_json_fields(spark, awkward_dir):
    plan = executed_plan(PLANS["observation_age"](spark, awkward_dir))
    assert "StructField(observed_at" in plan and "temperature_c" not in plan


@pytest.mark.parametrize("name", ["poll_outcomes", "typed_reading_stream"])
def test_large_input_is_decoded_without_shuffle(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr("roostcast.sources.inputs.SMALL_BYTES_PER_CORE", 0)
    assert "Exchange" not in executed_plan(
        read_for_decoding(spark, awkward_dir, "topic_messages")
    )
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


def test_latest_messages_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = executed_plan(
        get_latest_messages(
            read_table(spark, awkward_dir, "topic_messages"), 500, ["msg_key"]
        )
    )
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL
    )
