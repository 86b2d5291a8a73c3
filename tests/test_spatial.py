"""Test the distance join and connected components on dense clusters and long chains of stations."""

from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from roostcast.operators import spatial
from roostcast.operators.components import components
from roostcast.operators.nearby import Neighbourhoods
from roostcast.plans.coops import ALERT_REGIONS_SQL
from roostcast.plans.inputs import read_observations
from roostcast.plans.quality import NEIGHBOUR_CHECK_SQL, neighbour_check
from roostcast.schemas import MEASURES_DDL, STATION_SCHEMA
from roostcast.session import temporary_defaults
from roostcast.sources.folders import materialize
from roostcast.sources.inputs import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import at, make_dataframe, write_tables
from tests.traffic import count_shuffled_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = Random(2)
    locations = [
        *(
            (rng.uniform(-40.4, -40), (rng.uniform(179.7, 180.3) + 180) % 360 - 180)
            for _ in range(200)
        ),
        *[(-40.2, 179.9)] * 40,
        *((rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(40)),
        *((0.0, step * 0.22) for step in range(60)),
    ]
    stations = [(f"Station {n}", *location) for n, location in enumerate(locations)]
    readings = [
        {
            "id": 2 * n + day,
            "city": city,
            "observed_at": at(f"2025-04-0{day + 1}"),
            "temperature_c": (
                35.0 if lat == 0 and day == 0 else float(rng.randint(-5, 35))
            ),
        }
        for n, (city, lat, _) in enumerate(stations)
        for day in range(2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), stations=stations, stored_readings=readings
    )


@pytest.fixture(scope="module")
def finely_split(spark, crowded_dir) -> Neighbourhoods:
    return Neighbourhoods(read_table(spark, crowded_dir, "stations"), crowd=8)


def test_neighbour_medians_in_dense_clusters(spark, crowded_dir, finely_split):
    outliers_df = spatial.disagreeing_temperatures(
        read_observations(spark, crowded_dir), finely_split
    )
    assert assert_matches_sql(outliers_df, NEIGHBOUR_CHECK_SQL, crowded_dir) > 100


def test_neighbours_are_found_across_shards(
    spark, crowded_dir, finely_split, monkeypatch
):
    monkeypatch.setattr("roostcast.sources.shards.ROWS_PER_SHARD", 100)
    monkeypatch.setattr("roostcast.operators.nearby.SECTION_KM", 30)
    outliers_df = spatial.disagreeing_temperatures(
        read_observations(spark, crowded_dir), finely_split
    )
    assert assert_matches_sql(outliers_df, NEIGHBOUR_CHECK_SQL, crowded_dir) > 100


def test_observations_are_not_shuffled_per_neighbouring_cell(spark):
    rng, start = Random(5), at("2025-01-01")
    stations = [
        (f"S{n}", rng.uniform(-40.45, -40), rng.uniform(175, 175.59))
        for n in range(100)
    ]
    rows = [
        (f"S{n}", start + timedelta(hours=hour), 20.0 if n else 40.0)
        for n in range(100)
        for hour in range(100)
    ]
    temperatures_df = make_dataframe(
        spark, "city STRING, observed_at TIMESTAMP, temperature_c DOUBLE", rows
    )
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates_df = spatial.find_outlier_candidates(
            temperatures_df,
            Neighbourhoods(make_dataframe(spark, STATION_SCHEMA, stations)),
        )
        assert len(rows) <= count_shuffled_rows(candidates_df) < 8 * len(rows)
    assert [row.city for row in candidates_df.collect()] == ["S0"] * 100


def test_histograms_and_medians_reuse_observation_shuffles(spark):
    start = at("2025-01-01")
    stations = [(f"S{n}", -40 + n / 1000, 175.0) for n in range(20)]
    rows = [
        (f"S{n}", start + timedelta(hours=h), 20.0 if n or h else 40.0)
        for n in range(20)
        for h in range(500)
    ]
    temperatures_df = make_dataframe(
        spark, "city STRING, observed_at TIMESTAMP, temperature_c DOUBLE", rows
    )
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outliers_df = spatial.disagreeing_temperatures(
            temperatures_df,
            Neighbourhoods(make_dataframe(spark, STATION_SCHEMA, stations)),
        )
        assert count_shuffled_rows(outliers_df) < 2.5 * len(
            rows
        ), "once to find their stations, and once to their shards"
    assert_same_rows(outliers_df, [("S0", start, 40.0, 19, 20.0)])


def test_neighbour_check_handles_nulls_and_duplicates(spark, tmp_path):
    noon = at("2025-01-01 12:00")
    stations = [
        (city, -40.0, 175.0)
        for city in ("Hot", "Twice", "Twice", "", "Blank", "Silent", None)
    ]
    stations += [
        ("Nowhere", None, None),
        ("Moved", -40.1, 175.0),
        ("Moved", 10.0, 10.0),
    ]
    temperature_by_city = {
        "Hot": 30.0,
        "Twice": 10.0,
        "": 11.0,
        "Moved": 12.0,
        "Blank": None,
        "Nowhere": 1.0,
        None: 1.0,
    }
    readings = [
        {
            "id": n,
            "city": city,
            "observed_at": time,
            "temperature_c": temperature_by_city[city],
        }
        for n, city in enumerate(temperature_by_city)
        for time in (noon, noon, None)
    ]
    data_dir = write_tables(
        tmp_path / "odd", stations=stations, stored_readings=readings
    )
    assert_same_rows(neighbour_check(spark, data_dir), [("Hot", noon, 30.0, 4, 10.0)])
    assert_same_rows(
        neighbour_check(spark, write_tables(tmp_path / "empty", stations=stations)), []
    )


def test_alert_regions_for_dense_clusters_and_long_chains(
    spark, crowded_dir, finely_split
):
    regions_df = spatial.regions(read_observations(spark, crowded_dir), finely_split)
    assert assert_matches_sql(regions_df, ALERT_REGIONS_SQL, crowded_dir) > 100


def test_dense_cluster_is_aggregated_without_enumerating_all_pairs(spark):
    num_stations = 3000
    stations_df = make_dataframe(
        spark,
        STATION_SCHEMA,
        [(f"Station {n}", -40 + n * 1e-6, 175.0) for n in range(num_stations)],
    )
    temperatures_df = stations_df.select(
        "city", F.lit(1).alias("moment"), F.lit(20.0).alias("degrees")
    )
    pairs_df = Neighbourhoods(stations_df).around(
        temperatures_df, temperatures_df, ["moment"], "degrees"
    )
    row_count, pair_count = pairs_df.agg(F.count("*"), F.sum("near_count")).first()
    assert pair_count == num_stations * num_stations
    assert row_count <= 8 * num_stations


def test_join_output_grows_subquadratically_with_station_count(spark, monkeypatch):
    row_counts = []

    def record_row_count(df):
        row_counts[-1] += df.count()
        return df

    class CountingNeighbourhoods(Neighbourhoods):
        def around(self, *args):
            return record_row_count(super().around(*args))

        def bounds_around(self, *args):
            return record_row_count(super().bounds_around(*args))

    def materialize_and_count_boxes(df, purpose):
        return (
            record_row_count(materialize(df, purpose))
            if purpose == "boxes"
            else materialize(df, purpose)
        )

    monkeypatch.setattr(
        "roostcast.operators.nearby.materialize", materialize_and_count_boxes
    )
    rng = Random(1)
    schema = f"{STATION_SCHEMA}, observed_at TIMESTAMP, {MEASURES_DDL}"
    for num_stations in (1000, 4000):
        # Simulate a 50 km by 50 km area on a hot day, with a few faulty sensors.
        stations = [
            (f"S{n}", rng.uniform(-40.45, -40), rng.uniform(175, 175.59))
            for n in range(num_stations)
        ]
        temperatures = [
            rng.gauss(33, 1.5) + 15 * (n % 200 == 0) for n in range(num_stations)
        ]
        observations_df = make_dataframe(
            spark,
            schema,
            [
                (*stations[n], at("2025-01-01"), temperatures[n], *[None] * 5)
                for n in range(num_stations)
            ],
        )
        observations_df = materialize(observations_df, "square")
        for operator in (spatial.disagreeing_temperatures, spatial.regions):
            row_counts.append(0)
            operator(
                observations_df.drop("lat", "lon"),
                CountingNeighbourhoods(observations_df),
            )
    assert row_counts[2] <= 6 * row_counts[0] and row_counts[2] < 4000 * 120
    assert row_counts[3] <= 6 * row_counts[1] and row_counts[3] < 4000 * 5


def test_connected_components_merge_across_shards(spark):
    nodes = list(range(-50, 50))
    Random(4).shuffle(nodes)
    edges = [
        *pairwise(nodes),
        *((500, leaf) for leaf in range(400, 460)),
        (901, 900),
        (900, 901),
        (7000, 7000),
    ]
    expected = [
        *((node, -50) for node in nodes),
        *((node, 400) for node in [*range(400, 460), 500]),
    ]
    result_df = components(
        make_dataframe(spark, "source BIGINT, target BIGINT", edges), links_per_shard=30
    )
    assert_same_rows(result_df, [*expected, (900, 900), (901, 900)])
