"""Station models and forecasts, each evaluated on a holdout period."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from roostcast.models import climate, forecast, laying, offsets
from roostcast.plans.inputs import read_daily_weather, read_hen_days, read_observations
from roostcast.sources.folders import resolve_work_folder
from roostcast.sources.tables import export_csv

TEMPERATURE_FORECAST_START = datetime(2025, 4, 3, tzinfo=UTC)
FROST_FORECAST_START = date(2025, 4, 1)
LAYING_FORECAST_START = date(2025, 4, 2)


def station_temperature_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's temperature offset from the others, adjusting for different reporting times."""
    return offsets.estimate_temperature_offsets(read_observations(spark, data_dir))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four groups by temperature, humidity and wind, to compare coops in similar climates."""
    return climate.cluster_cities(read_observations(spark, data_dir))


def observation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's anomaly score relative to its city from temperature, humidity and wind."""
    return climate.score_anomalies(read_observations(spark, data_dir))


def temperature_forecast(
    spark: SparkSession, data_dir: str, start: datetime = TEMPERATURE_FORECAST_START
) -> DataFrame:
    """Forecast each city's temperature three hours ahead so that keepers can act before an alert."""
    return forecast.forecast_temperatures(read_observations(spark, data_dir), start)


def frost_risk_forecast(
    spark: SparkSession, data_dir: str, start: date = FROST_FORECAST_START
) -> DataFrame:
    """Predict, for each evening, the probability that a coop falls below the freezing threshold overnight."""
    return forecast.forecast_frost(read_observations(spark, data_dir), start)


def egg_lay_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: date = LAYING_FORECAST_START,
) -> DataFrame:
    """Predict each hen's laying probability from the previous day's weather and export the feature effects."""
    result = laying.forecast_laying(
        read_hen_days(spark, data_dir), read_daily_weather(spark, data_dir), start
    )
    export_csv(
        result.effects, resolve_work_folder(spark, work_dir, "laying_model"), "effects"
    )
    return result.chances
