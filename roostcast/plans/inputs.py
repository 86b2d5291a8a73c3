"""Derived input DataFrames shared by several plans."""

from pyspark.sql import DataFrame, SparkSession

from roostcast.operators.eggs import get_valid_hen_days
from roostcast.operators.observations import (
    aggregate_daily_weather,
    get_latest_observations,
)
from roostcast.sources.inputs import read_table


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_observations(read_table(spark, data_dir, "stored_readings"))


def read_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily_weather(read_observations(spark, data_dir))


def read_hen_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_hen_days(read_table(spark, data_dir, "egg_counts"))
