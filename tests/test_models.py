"""Test models against exact solutions, and forecasts against simple baselines on the holdout period."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roostcast.models import climate, forecast, laying, offsets
from roostcast.plans import models
from roostcast.plans.inputs import read_daily_weather, read_hen_days, read_observations
from roostcast.schemas import MAIN_MEASURES_DDL
from tests.compare import assert_same_rows, collect_rows
from tests.fortnight import make_fortnight_tables
from tests.tables import at, make_dataframe, write_tables

OBSERVATION_SCHEMA = f"city STRING, observed_at TIMESTAMP, {MAIN_MEASURES_DDL}"
START = at("2025-03-01")


@pytest.fixture(scope="module", params=["made up", "sample"])
def weather_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(tmp_path_factory.mktemp("fortnight"), **make_fortnight_tables())


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_offsets_match_least_squares_solution(spark):
    rng = Random(6)
    groups = [
        {f"chain {i}": range(2 * i, 2 * i + 3) for i in range(5)},
        {f"dense {i}": rng.sample(range(100, 106), 4) for i in range(6)},
        {"alone": [200, 201]},
    ]
    rows, expected = [], {}
    for group in groups:
        hourly_means = [
            (city, hour, rng.uniform(0, 30))
            for city, hours in group.items()
            for hour in hours
        ]
        hourly_pdf = pd.DataFrame(hourly_means, columns=["city", "hour", "value"])
        design_matrix = pd.concat(
            [pd.get_dummies(hourly_pdf.city), pd.get_dummies(hourly_pdf.hour)], axis=1
        ).astype(float)
        solution = np.linalg.lstsq(design_matrix, hourly_pdf.value)[0][: len(group)]
        for city, offset in zip(
            design_matrix.columns, solution - solution.mean(), strict=False
        ):
            expected[city] = (
                len(group[city]),
                hourly_pdf.value[hourly_pdf.city == city].mean(),
                offset,
            )
        for city, hour, value in hourly_means:
            midpoint = START + timedelta(hours=hour, minutes=30)
            rows += [
                (city, midpoint + timedelta(minutes=shift), value + shift, None, None)
                for shift in (-1, 1)
            ]

    actual = {
        city: values
        for city, *values in collect_rows(
            offsets.estimate_temperature_offsets(
                make_dataframe(spark, OBSERVATION_SCHEMA, rows)
            )
        )
    }
    assert actual == {
        city: pytest.approx(values, abs=0.005) for city, values in expected.items()
    }


def test_anomaly_scores_are_squared_mahalanobis_distances(spark):
    rng = np.random.default_rng(1)
    samples = rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)) + [1e4, 70, 10]
    samples[0] += 40
    samples_by_city = {
        "usual": samples,
        "too few": samples[:47],
        "constant": np.column_stack([samples[:, :2], np.full(60, 0.1)]),
        "dependent": np.column_stack(
            [samples[:, :2], samples[:, 0] - 2 * samples[:, 1]]
        ),
    }
    times = [START + timedelta(hours=hour) for hour in range(61)]
    rows = [
        (city, times[hour], *point)
        for city in samples_by_city
        for hour, point in enumerate(samples_by_city[city].tolist())
    ]
    rows.append(("usual", times[-1], 1.0, None, 1.0))

    centred = samples - samples.mean(axis=0)
    scores = (
        (centred @ np.linalg.inv(np.cov(samples.T, bias=True)) * centred)
        .sum(axis=1)
        .tolist()
    )
    expected = [
        ("usual", time, score, score > 16)
        for time, score in zip(times, scores, strict=False)
    ]
    assert expected[0][-1]
    assert_same_rows(
        climate.score_anomalies(make_dataframe(spark, OBSERVATION_SCHEMA, rows)),
        expected,
    )


def test_constant_measure_is_detected_regardless_of_partitioning(spark):
    rng = Random(8)
    rows = [
        (
            f"Town {i}",
            START + timedelta(hours=hour),
            rng.random(),
            rng.random(),
            0.1 * i,
        )
        for i in range(1, 60)
        for hour in range(50 + i)
    ]
    assert climate.score_anomalies(
        make_dataframe(spark, OBSERVATION_SCHEMA, rows).repartition(3)
    ).isEmpty()


def test_clusters_converge_with_low_inertia(spark, weather_dir):
    cities_pdf = as_pandas(models.station_climate_clusters(spark, weather_dir))
    means = cities_pdf[list(climate.MEANS)]
    scaled_features = (means - means.mean()) / means.std(ddof=0)
    centroids = scaled_features.groupby(cities_pdf.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == cities_pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances[cities_pdf.index, cities_pdf.cluster_no].sum()
        <= 0.65 * (scaled_features**2).sum().sum()
    )


def test_identical_climates_share_one_cluster(spark):
    row_counts = {"a": 24, "b": 31, "too few": 23}
    rows = [
        (city, START + timedelta(hours=hour), 0.1, 70.3, 5.7)
        for city in row_counts
        for hour in range(row_counts[city])
    ]
    clusters_df = climate.cluster_cities(
        make_dataframe(spark, OBSERVATION_SCHEMA, rows)
    )
    assert_same_rows(clusters_df.select("city", "cluster_no"), [("a", 0), ("b", 0)])


def test_temperature_forecast_beats_persistence_baseline_without_leakage(
    spark, weather_dir
):
    result_df = models.temperature_forecast(spark, weather_dir)
    result_pdf = as_pandas(result_df)
    assert np.isfinite(result_pdf.forecast_c).all()
    assert (result_pdf.forecast_c - result_pdf.actual_c).abs().mean() <= 0.75 * (
        result_pdf.temperature_c - result_pdf.actual_c
    ).abs().mean()

    observations_df = read_observations(spark, weather_dir)
    temperatures = (
        as_pandas(observations_df.where("temperature_c IS NOT NULL"))
        .set_index(["city", "observed_at"])
        .temperature_c
    )
    assert (
        len(result_pdf)
        == (
            temperatures.index.get_level_values(1) >= models.TEMPERATURE_FORECAST_START
        ).sum()
    )
    expected_labels = temperatures.reindex(
        pd.MultiIndex.from_arrays(
            [result_pdf.city, result_pdf.observed_at + timedelta(hours=3)]
        )
    )
    np.testing.assert_array_equal(result_pdf.actual_c, expected_labels)

    is_past = F.col("observed_at") <= models.TEMPERATURE_FORECAST_START + timedelta(
        hours=1
    )
    perturbed_df = observations_df.withColumn(
        "temperature_c", F.when(is_past, F.col("temperature_c")).otherwise(99.0)
    )
    perturbed_result_df = forecast.forecast_temperatures(
        perturbed_df, models.TEMPERATURE_FORECAST_START
    )
    assert_same_rows(
        perturbed_result_df.where(is_past).drop("actual_c"),
        result_df.where(is_past).drop("actual_c"),
    )


def test_temperature_forecast_is_robust_to_training_outlier(spark, sample_dir):
    observations_df = read_observations(spark, sample_dir)
    city = observations_df.groupBy("city").count().orderBy(F.desc("count")).first().city
    is_outlier_row = (F.col("city") == city) & (
        F.col("observed_at") == models.TEMPERATURE_FORECAST_START - timedelta(hours=36)
    )
    perturbed_df = observations_df.withColumn(
        "temperature_c", F.when(is_outlier_row, 1e6).otherwise(F.col("temperature_c"))
    )
    assert perturbed_df.where("temperature_c = 1e6").count() == 1
    result_pdf = as_pandas(
        forecast.forecast_temperatures(perturbed_df, models.TEMPERATURE_FORECAST_START)
    )
    assert (result_pdf.forecast_c - result_pdf.actual_c).abs().mean() <= 0.4 * (
        result_pdf.temperature_c - result_pdf.actual_c
    ).abs().mean()


def test_night_window_spans_evening_hour_to_8am(spark):
    temperatures = {
        "01 16:59": -9.0,
        "01 17:00": 9.0,
        "01 18:00": -1.0,
        "02 08:00": 3.0,
        "02 08:01": -9.0,
        "02 17:30": 5.0,
    }
    rows = [
        ("a", at(f"2025-04-{time}"), temperature, None, None)
        for time, temperature in temperatures.items()
    ]
    assert collect_rows(
        forecast.summarise_nights(make_dataframe(spark, OBSERVATION_SCHEMA, rows))
    ) == [("a", at("2025-04-01").date(), -1.0, 3.0)]


def test_frost_risk_beats_base_rate_without_leakage(spark, weather_dir):
    observations_df = read_observations(spark, weather_dir)
    start = models.FROST_FORECAST_START
    nights_pdf = as_pandas(forecast.summarise_nights(observations_df))
    base_rate = (nights_pdf.lowest_c[nights_pdf.local_date < start] < 2).mean()
    result_df = models.frost_risk_forecast(spark, weather_dir)
    result_pdf = as_pandas(result_df)
    assert len(result_pdf) == (nights_pdf.local_date >= start).sum()
    assert result_pdf.risk.between(0, 1).all()
    assert ((result_pdf.risk - result_pdf.froze) ** 2).mean() <= 0.9 * (
        (base_rate - result_pdf.froze) ** 2
    ).mean()

    is_past = F.expr(f"observed_at <= TIMESTAMP '{start} 18:00:00Z'")
    perturbed_df = observations_df.withColumn(
        "temperature_c", F.col("temperature_c") - F.when(is_past, 0).otherwise(20)
    )
    is_first_day = F.col("local_date") == start
    perturbed_result_df = forecast.forecast_frost(perturbed_df, start)
    assert_same_rows(
        perturbed_result_df.where(is_first_day).drop("froze"),
        result_df.where(is_first_day).drop("froze"),
    )


def test_laying_model_beats_base_rate_without_leakage(spark, weather_dir, tmp_path):
    hen_days_df = read_hen_days(spark, weather_dir)
    weather_df = read_daily_weather(spark, weather_dir)
    start = models.LAYING_FORECAST_START
    weather_pdf = as_pandas(weather_df.where("avg_temp IS NOT NULL"))
    examples_pdf = as_pandas(hen_days_df).merge(
        weather_pdf.assign(lay_date=weather_pdf.local_date + timedelta(days=1))
    )
    base_rate = (examples_pdf.eggs[examples_pdf.lay_date < start] > 0).mean()
    result_df = models.egg_lay_model(spark, weather_dir, str(tmp_path))
    result_pdf = as_pandas(result_df)
    assert len(result_pdf) == (examples_pdf.lay_date >= start).sum()
    assert ((result_pdf.lay_chance - result_pdf.laid) ** 2).mean() <= 0.95 * (
        (base_rate - result_pdf.laid) ** 2
    ).mean()

    weights = (
        pd.concat(map(pd.read_csv, tmp_path.glob("laying_model/effects-*/*.csv")))
        .set_index("input")
        .weight
    )
    assert weights["warm_degrees"] < 0 and weights["cold_degrees"] < 0

    perturbed_hen_days_df = hen_days_df.withColumn(
        "eggs", F.when(F.col("lay_date") < start, F.col("eggs")).otherwise(0)
    )
    perturbed_max_temp = F.when(
        F.col("local_date") < start, F.col("max_temp")
    ).otherwise(45.0)
    perturbed_weather_df = weather_df.withColumn("max_temp", perturbed_max_temp)
    perturbed_result_df = laying.forecast_laying(
        perturbed_hen_days_df, perturbed_weather_df, start
    ).chances
    is_first_day = F.col("lay_date") == start
    assert_same_rows(
        perturbed_result_df.where(is_first_day).drop("laid"),
        result_df.where(is_first_day).drop("laid"),
    )


@pytest.mark.parametrize(
    "plan",
    [
        models.station_temperature_offsets,
        models.station_climate_clusters,
        models.temperature_forecast,
        models.frost_risk_forecast,
        models.egg_lay_model,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, plan):
    assert plan(spark, write_tables(tmp_path)).isEmpty()
