"""Test plans on small synthetic datasets against hand-calculated results."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from roostcast.plans.catalog import PLANS
from roostcast.schemas import RAW_TOPIC
from roostcast.sources.inputs import read_table
from tests.compare import assert_same_rows
from tests.tables import (
    at,
    make_raw_message,
    make_reading,
    make_window_update,
    make_update_message,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60
FIRST, SECOND, THIRD, NINTH = (date(2025, 4, day) for day in (1, 2, 3, 9))


def at_minute(minute: float) -> datetime:
    return at("2025-04-01") + timedelta(minutes=minute)


def make_reading_series(
    minute_offsets: list[float], city: str = "A", **measures: list
) -> list[dict]:
    """Build stored readings at the given minute offsets, using list order as arrival order."""
    return [
        {
            "id": i,
            "city": city,
            "observed_at": at_minute(minute),
            **{name: values[i] for name, values in measures.items()},
        }
        for i, minute in enumerate(minute_offsets)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan_name, *args, **tables: PLANS[plan_name](
        spark, write_tables(tmp_path, **tables), *args
    )


@pytest.fixture
def coop() -> dict:
    """Return three days of weather, plus egg counts with a correction, a retraction, a null city and a day without weather."""
    weather = make_reading_series(
        [0, 60, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY],
        temperature_c=[1.0, 19.0, 20.0, 33.0],
        humidity_pct=[50.0] * 4,
    )
    entries = [
        (1, "A", FIRST, 9),
        (1, "A", FIRST, 2),
        (1, "A", SECOND, 1),
        (2, "A", SECOND, 2),
        (1, "A", THIRD, 0),
    ]
    entries += [
        (2, "A", THIRD, 1),
        (2, "A", THIRD, -1),
        (3, None, THIRD, 1),
        (1, "A", NINTH, 3),
    ]
    return {
        "stored_readings": weather,
        "egg_counts": [(i, *entry, None) for i, entry in enumerate(entries)],
    }


def test_hourly_stats(run):
    rows = make_reading_series(
        [0, 0, 59, 60],
        temperature_c=[10.0, 10.0, 16.0, math.nan],
        humidity_pct=[None, 40.0, 60.0, 70.0],
    )
    expected = [
        (at_minute(0), 12.0, 10.0, 16.0, 50.0, None),
        (at_minute(60), None, None, None, 70.0, None),
    ]
    assert_same_rows(run("hourly_stats", stored_readings=rows), expected)


def test_alert_episodes(run):
    rows = make_reading_series(
        [-15, 0, 15, 46, 60, 75, 90],
        temperature_c=[31.0, None, 34.0, 32.0, 30.0, 1.0, -2.0],
    )
    expected = [
        ("A", "heat_stress", at_minute(-15), at_minute(15), 2, 34.0),
        ("A", "heat_stress", at_minute(46), at_minute(46), 1, 32.0),
        ("A", "freezing", at_minute(75), at_minute(90), 2, -2.0),
    ]
    assert_same_rows(run("alert_episodes", stored_readings=rows), expected)


def test_comfort_band_minutes(run):
    rows = make_reading_series(
        [-5, 2.5, 60, 70],
        temperature_c=[30.0, None, 2.0, 8.0],
        humidity_pct=[81.0, 90.0, 80.0, None],
    )
    expected = [
        ("A", date(2025, 3, 31), 0, 7.5, 0, 0, 0, 0, 7.5),
        ("A", FIRST, 0, 0, 15, 10, 0, 15, 15),
    ]
    expected_doubles = [(*row[:2], *map(float, row[2:])) for row in expected]
    assert_same_rows(
        run("comfort_band_minutes", stored_readings=rows), expected_doubles
    )


def test_rolling_day_trend(run):
    rows = make_reading_series(
        [0, 180, MINUTES_PER_DAY],
        temperature_c=[10.0, 20.0, 40.0],
        precipitation_mm=[1.0, None, None],
        pressure_hpa=[1000.0, 997.0, 990.0],
    )
    expected = [
        ("A", at_minute(0), 1, 10.0, 10.0, 10.0, 1.0, None),
        ("A", at_minute(180), 2, 15.0, 10.0, 20.0, 1.0, -3.0),
        ("A", at_minute(MINUTES_PER_DAY), 2, 30.0, 20.0, 40.0, None, None),
    ]
    assert_same_rows(run("rolling_day_trend", stored_readings=rows), expected)


def test_regular_temperature_series(run):
    rows = make_reading_series([-10, 15, 30, 165], temperature_c=[0.0, None, 8.0, 5.0])
    expected = [(0, 2.0, True), (15, 5.0, True), (30, 8.0, False), (165, 5.0, False)]
    actual_df = run("regular_temperature_series", stored_readings=rows)
    assert_same_rows(
        actual_df, [("A", at_minute(minute), *rest) for minute, *rest in expected]
    )


def test_temperature_spikes(run):
    rows = make_reading_series(
        [0, 30, 45, 60, 75, 106], temperature_c=[10.0, 16.0, 10.0, 15.0, 0.0, 15.0]
    )
    assert_same_rows(
        run("temperature_spikes", stored_readings=rows),
        [("A", at_minute(30), 16.0, 10.0, 10.0)],
    )


def test_observation_gaps(run):
    expected = [
        ("A", at_minute(30), at_minute(60), 2),
        ("A", at_minute(75), at_minute(2 * MINUTES_PER_DAY), 187),
    ]
    assert_same_rows(
        run(
            "observation_gaps",
            stored_readings=make_reading_series([2 * MINUTES_PER_DAY, 0, 29, 74, 74]),
        ),
        expected,
    )


def test_changelog_audit(run):
    updates = [(0, 5, 2), (0, 5, 3), (0, 5, 2), (0, 5, None), (6, 11, 1), (10, 16, 1)]
    rows = [
        {
            "id": i,
            "city": "A",
            "window_start": at_minute(start),
            "window_end": at_minute(end),
            "reading_count": count,
        }
        for i, (start, end, count) in enumerate(updates)
    ]
    assert_same_rows(
        run("changelog_audit", stored_aggregates=rows), [("A", 6, 3, 3, 1, 1, 1, 2)]
    )


def test_reconcile_lake_with_store(run):
    payloads = [
        json.dumps(make_reading(city="A", observed_at=f"2025-04-01T00:{minute}"))
        for minute in ("00", "15", "15", "45")
    ]
    lines = [
        ("f", RAW_TOPIC, "2025", "04", "01", "00", payload) for payload in payloads
    ]
    expected = [
        (15, 2, 1, "count_differs"),
        (30, 0, 1, "store_only"),
        (45, 1, 0, "lake_only"),
    ]
    actual_df = run(
        "reconcile_lake_with_store",
        lake_lines=lines,
        stored_readings=make_reading_series([0, 15, 30, 60]),
    )
    assert_same_rows(
        actual_df, [("A", at_minute(minute), *rest) for minute, *rest in expected]
    )


def test_reconcile_published_windows(run):
    raw_messages = [
        make_raw_message(
            offset, make_reading(temperature_c=10.5), str(at_minute(minute))
        )
        for offset, minute in enumerate([0, 5, 9, 10])
    ]
    update_messages = [
        make_update_message(offset, make_window_update(at_minute(minute)))
        for offset, minute in enumerate([0, 5, 15])
    ]
    expected = [
        ("Ōrere", at_minute(0), 1, 10.5, 1, 10.5, "equal"),
        ("Ōrere", at_minute(5), 2, 10.5, 1, 10.5, "differs"),
        ("Ōrere", at_minute(10), 1, 10.5, None, None, "unpublished"),
        ("Ōrere", at_minute(15), None, None, 1, 10.5, "no_readings"),
    ]
    assert_same_rows(
        run(
            "reconcile_published_windows", topic_messages=raw_messages + update_messages
        ),
        expected,
    )


def test_daily_eggs_with_weather_joins_valid_entries_and_quarantines_invalid(
    run, coop, spark, tmp_path
):
    expected = [
        (1, FIRST, "A", 2, 2, 10.0, 1.0, 19.0, 50.0, None),
        (1, SECOND, "A", 1, 1, 20.0, 20.0, 20.0, 50.0, None),
        (2, SECOND, "A", 2, 1, 20.0, 20.0, 20.0, 50.0, None),
        (1, THIRD, "A", 0, 1, 33.0, 33.0, 33.0, 50.0, None),
        (1, NINTH, "A", 3, 0, None, None, None, None, None),
    ]
    assert_same_rows(run("daily_eggs_with_weather", str(tmp_path), **coop), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "eggs" / "invalid_entries"))
    assert_same_rows(
        quarantined_df.select("entry_id", "reason"),
        [(6, "negative_count"), (7, "no_city")],
    )


def test_flock_lay_trend(run, coop):
    expected = [
        ("A", FIRST, 1, 2, 2.0, 2.0, 10.0, 50.0, None),
        ("A", SECOND, 2, 3, 1.5, 5 / 3, 20.0, 50.0, None),
        ("A", THIRD, 1, 0, 0.0, 5 / 4, 33.0, 50.0, None),
        ("A", NINTH, 1, 3, 3.0, 3 / 2, None, None, None),
    ]
    assert_same_rows(run("flock_lay_trend", **coop), expected)


def test_egg_weather_correlation(run, coop):
    # At lag 0, temperatures (10, 20, 33) and lay rates (2, 1.5, 0) give Sxy = -23.5, Sxx = 266 and Syy = 13/6.
    correlations = {
        ("temperature_c", 0): -23.5 / math.sqrt(266 * 13 / 6),
        ("temperature_c", 1): -1.0,
    }
    expected = [
        (
            measure,
            lag,
            0 if measure == "pressure_hpa" else 3 - lag,
            correlations.get((measure, lag)),
        )
        for measure in ("temperature_c", "humidity_pct", "pressure_hpa")
        for lag in range(4)
    ]
    assert_same_rows(run("egg_weather_correlation", **coop), expected)


def test_lay_rate_by_comfort(run, coop):
    expected = [
        ("unknown", 2, 1, 5, 2.5),
        ("freezing", 2, 2, 3, 1.5),
        ("comfortable", 1, 1, 0, 0.0),
    ]
    assert_same_rows(run("lay_rate_by_comfort", **coop), expected)


def test_repair_inserts_each_line_of_missing_observation_exactly_once(
    run, spark, tmp_path
):
    payloads = [
        json.dumps(make_reading(city="A", observed_at=f"2025-04-01T00:{minute}"))
        for minute in ("00", "15", "15", "99")
    ]
    lines = [
        (f"file {i}", RAW_TOPIC, "2025", "04", "01", "00", payload)
        for i, payload in enumerate(payloads)
    ]
    for _ in range(2):
        inserted_df = run(
            "repair_store_from_lake",
            str(tmp_path),
            lake_lines=lines,
            stored_readings=make_reading_series([0]),
        )
        assert_same_rows(inserted_df.select("observed_at"), [(at_minute(15),)] * 2)
    assert (
        read_table(spark, f"{tmp_path}/store_repair/store", "stored_readings")
        .select("id")
        .distinct()
        .count()
        == 3
    )
    quarantined_df = (
        spark.read.parquet(f"{tmp_path}/store_repair/rejects")
        .select("file_name", "reason")
        .distinct()
    )
    assert_same_rows(quarantined_df, [("file 3", "bad_time")])
