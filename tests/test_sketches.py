"""Test that sketch estimates match the exact results within their error bounds."""

import numpy as np
import pytest

from roostcast.operators import sketches
from roostcast.plans import shared_sql as sql
from roostcast.plans.weather import approx_daily_quantiles, approx_distinct_counts
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.tables import write_tables


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    readings_pdf = run_sql(f"FROM {sql.FINITE_READINGS}", data_dir).to_pandas()
    estimates = collect_rows(approx_daily_quantiles(spark, data_dir))
    assert len(estimates) == 3 * readings_pdf.local_date.nunique()
    for day, measure, count, *quantiles in estimates:
        values = readings_pdf[measure][readings_pdf.local_date == day].dropna()
        assert count == len(values)
        for probability, estimate in zip(
            sketches.QUANTILES.values(), quantiles, strict=True
        ):
            assert np.sum(values < estimate) <= (probability + 0.01) * count + 1
            assert np.sum(values <= estimate) >= (probability - 0.01) * count - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT coalesce(local_date::VARCHAR, 'all'), count(*), count(DISTINCT city), count(DISTINCT (city, observed_at))
        FROM {sql.FINITE_READINGS} GROUP BY ROLLUP (local_date)"""
    exact_counts = sorted(collect_rows(run_sql(query, data_dir)))
    for actual, expected in zip(
        sorted(collect_rows(approx_distinct_counts(spark, data_dir))),
        exact_counts,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        np.testing.assert_allclose(actual[2:], expected[2:], rtol=0.05)


def test_distinct_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    readings_df = spark.range(0, 40_000, numPartitions=1).selectExpr(
        "string(id) AS city", "timestamp(0) AS observed_at"
    )
    input_dfs = (
        readings_df,
        readings_df.orderBy("city").coalesce(1),
        readings_df.union(readings_df).repartition(3),
    )
    estimates = {
        sketches.estimate_distinct_counts(sketches.build_daily_sketches(df)).first()[1:]
        for df in input_dfs
    }
    assert len(estimates) == 1


def test_distinct_counts_are_zero_for_empty_table(spark, tmp_path):
    assert collect_rows(approx_distinct_counts(spark, write_tables(tmp_path))) == [
        ("all", 0, 0, 0)
    ]


def test_finds_heavy_hitters_among_many_rare_cities(spark):
    city_expr = "CASE WHEN id >= 70000 THEN 'flood' WHEN id % 60 = 0 THEN 'steady' ELSE string(id) END AS city"
    heavy_hitters_df = sketches.find_heavy_hitter_cities(
        spark.range(0, 100_000, numPartitions=7).selectExpr(city_expr)
    )
    assert_same_rows(
        heavy_hitters_df, [("flood", 30_000, 100_000), ("steady", 1167, 100_000)]
    )
