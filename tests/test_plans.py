"""Test that every plan with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from roostcast.plans.catalog import PLANS, get_reference_sql
from tests.compare import assert_matches_sql, collect_rows
from tests.tables import write_tables

WITH_SQL = [name for name in PLANS if get_reference_sql(name)]
EMPTY_INPUT_PLANS = [
    "stream_window_averages",
    "land_raw_lake",
    "lake_range_scan",
    "reconcile_lake_with_store",
    "latest_reading",
    "ingest_summary",
    "refresh_city_hourly_stats",
    "approx_heavy_cities",
    "egg_weather_correlation",
]


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since small jobs mostly wait. Return futures by plan name."""

    def compare_with_reference(name: str) -> int:
        return assert_matches_sql(
            PLANS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )

    plan_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_reference, name) for name in plan_names}


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_edge_cases(awkward_comparisons, name):
    assert awkward_comparisons[name].result() > 0


@pytest.mark.parametrize("name", EMPTY_INPUT_PLANS)
def test_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    empty_dir = write_tables(tmp_path)
    assert_matches_sql(
        PLANS[name](spark, empty_dir), get_reference_sql(name), empty_dir
    )


@pytest.mark.parametrize(
    ("name", "newest_first"),
    [("reading_trend", False), ("hourly_stats", False), ("lake_window_history", True)],
)
def test_reports_are_sorted_by_time_with_nulls_last(
    spark, awkward_dir, name, newest_first
):
    times = [row[0] for row in collect_rows(PLANS[name](spark, awkward_dir))]
    non_null_times = sorted(filter(None, times), reverse=newest_first)
    assert times == non_null_times + [None] * (len(times) - len(non_null_times))
