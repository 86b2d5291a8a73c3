"""Test that operators that split large groups match a plain Python loop over each group."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from roostcast.operators.percentiles import compute_exact_percentiles
from roostcast.operators.running import MAX, SUM, with_running_totals, with_previous
from roostcast.operators.runs import instant_span_columns, find_runs
from roostcast.operators.series import smooth_temperatures
from tests.compare import assert_same_rows, collect_rows
from tests.tables import at, make_dataframe

SEQUENCE_SCHEMA = "name STRING, place BIGINT, amount BIGINT"


def make_sequence_rows() -> list[tuple]:
    rng = Random(3)
    return [
        (rng.choice("aaab"), position, rng.choice([None, *range(-3, 4)]))
        for position in sorted(rng.sample(range(-200, 200), 150))
    ]


@pytest.mark.parametrize("chunk_width", [1, 16, 1000])
@pytest.mark.parametrize(
    ("total", "plain"), [(SUM, sum), (MAX, max)], ids=["sum", "max"]
)
def test_running_totals(spark, total, plain, chunk_width):
    amounts_by_name = {"a": [2], "b": []}
    expected = []
    for name, position, amount in make_sequence_rows():
        amounts_by_name[name] += [] if amount is None else [amount]
        expected.append(
            (
                name,
                position,
                amount,
                plain(amounts_by_name[name]) if amounts_by_name[name] else None,
            )
        )
    initial_state_df = make_dataframe(
        spark, "name STRING, amount BIGINT", [("a", 2), ("gone", 5)]
    )
    df = make_dataframe(spark, SEQUENCE_SCHEMA, make_sequence_rows())
    assert_same_rows(
        with_running_totals(
            df, ["name"], ["place"], {"amount": total}, initial_state_df, chunk_width
        ),
        expected,
    )


@pytest.mark.parametrize("chunk_width", [1, 16, 1000])
def test_previous_values(spark, chunk_width):
    previous_by_name, expected = {"a": 9}, []
    for name, position, amount in make_sequence_rows():
        expected.append((name, position, amount, previous_by_name.get(name)))
        previous_by_name[name] = amount
    initial_state_df = make_dataframe(
        spark, "name STRING, amount BIGINT", [("a", 9), ("gone", 5)]
    )
    df = make_dataframe(spark, SEQUENCE_SCHEMA, make_sequence_rows())
    assert_same_rows(
        with_previous(df, ["name"], ["place"], "amount", initial_state_df, chunk_width),
        expected,
    )


@pytest.mark.parametrize("bucket_width", [1, 3, 1000])
def test_exact_percentiles(spark, bucket_width):
    rows = [*make_sequence_rows(), ("single", 0, 7), ("empty", 0, None)]
    percentiles = {f"p{percent}": percent for percent in (0, 5, 50, 95, 100)}
    expected = []
    for name in ("a", "b", "single"):
        values = sorted(
            amount for group, _, amount in rows if group == name and amount is not None
        )
        ranks = (
            max(-(-len(values) * percent // 100), 1) for percent in percentiles.values()
        )
        expected.append((name, len(values), *(values[rank - 1] for rank in ranks)))
    result_df = compute_exact_percentiles(
        make_dataframe(spark, SEQUENCE_SCHEMA, rows),
        ["name"],
        "amount",
        percentiles,
        bucket_width,
    )
    assert_same_rows(result_df, expected)


def test_runs_merge_across_day_boundaries_and_empty_days(spark):
    rng, time, rows = Random(5), at("1969-12-20"), []
    for _ in range(60):
        state = rng.choice([None, 1, 2])
        for _ in range(rng.choice([1, 1, 2, 15])):
            time += timedelta(hours=rng.choice([1, 1, 5, 80]))
            rows.append(("a", time, state))
    runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
    spans_df = make_dataframe(
        spark, "name STRING, time TIMESTAMP, state INT", rows
    ).select("name", *instant_span_columns("time"), "state", F.lit(1).alias("size"))
    assert_same_rows(
        find_runs(
            spans_df, ["name"], {"size": F.sum}, same=["state"], keep=F.col("size") > 1
        ),
        [
            ("a", run[0][1], run[-1][1], run[0][2], len(run))
            for run in runs
            if len(run) > 1
        ],
    )


@pytest.mark.parametrize("half_life", [timedelta(hours=1), timedelta(minutes=1)])
def test_exponential_smoothing_matches_recurrence(spark, half_life):
    rng, expected = Random(11), []
    for city, count in (("long", 1500), ("single", 1), ("steady", 200)):
        time, smoothed = at("1969-12-25"), None
        for _ in range(count):
            interval = timedelta(
                seconds=rng.choice([1e-6, 30, 900, 900, 900, 900, 900, 4000, 90_000])
            )
            time += interval
            temperature = 12.3 if city == "steady" else rng.uniform(-20, 40)
            decay = 0.5 ** (interval / half_life)
            smoothed = (
                temperature
                if smoothed is None
                else decay * smoothed + (1 - decay) * temperature
            )
            expected.append((city, time, temperature, smoothed))
    rows = [row[:3] for row in expected] + [("long", at("1970-01-02 00:00:00.5"), None)]
    observations_df = make_dataframe(
        spark, "city STRING, observed_at TIMESTAMP, temperature_c DOUBLE", rows
    )
    result_df = smooth_temperatures(observations_df, half_life)
    assert_same_rows(result_df, expected)
    assert collect_rows(
        result_df.filter("city = 'steady'").select("smoothed_c").distinct()
    ) == [(12.3,)]
