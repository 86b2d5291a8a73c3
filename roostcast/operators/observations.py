"""Deduplication of readings into observations.

The service updates every 15 minutes, so more frequent polling stores duplicate observations, sometimes with
revised values. Weather statistics need only the latest revision of each. Rows are pre-aggregated before the
shuffle, which also removes skew from high-volume cities. Detecting revisions needs aggregation state several
times the size of a reading, so in that case only hot keys are pre-aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostcast.functions.clock import utc_date
from roostcast.functions.measures import finite_or_null
from roostcast.schemas import MEASURES
from roostcast.sources.shards import aggregate_by_folder

OBSERVATION_KEY = ("city", "observed_at")


def get_latest_observations(readings: DataFrame) -> DataFrame:
    """Return the latest stored reading per city and observation time, replacing non-finite measures with null."""
    # Aggregating each measure separately, rather than as a struct, uses hash instead of sort aggregation and
    # lets Spark prune unused measures. IDs are unique, so all values come from the same row.
    return readings.groupBy(*OBSERVATION_KEY).agg(
        *(F.max_by(finite_or_null(name), "id").alias(name) for name in MEASURES)
    )


def filter_complete_observations(observations: DataFrame, *measures: str) -> DataFrame:
    """Select the observation key and ``measures``, dropping rows where any of them is null."""
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in (*OBSERVATION_KEY, *measures)
    )
    return observations.select(*OBSERVATION_KEY, *measures).filter(not_null_sql)


def deduplicate_readings(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Keep the latest reading per observation as is, adding a ``polls`` count and a ``revised`` flag.

    The result is partitioned by the date of ``observed_at``, ready for a date-partitioned write.
    """
    revised_sql = " OR ".join(
        f"NOT min({name}) <=> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in measures
    )
    return aggregate_by_folder(
        readings,
        [utc_date("observed_at")],
        OBSERVATION_KEY,
        F.max("id").alias("id"),
        *(F.max_by(name, "id").alias(name) for name in measures),
        F.count("*").alias("polls"),
        F.expr(revised_sql).alias("revised"),
    )


def aggregate_daily_weather(observations: DataFrame) -> DataFrame:
    """Aggregate observations per city and day. Observation times are local wall-clock times, so dates are local."""
    return observations.groupBy(
        "city", utc_date("observed_at").alias("local_date")
    ).agg(
        F.count("*").alias("observations"),
        F.min("temperature_c").alias("min_temp"),
        F.avg("temperature_c").alias("avg_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.avg("humidity_pct").alias("avg_humidity"),
        F.avg("pressure_hpa").alias("avg_pressure"),
        F.avg("cloud_cover_pct").alias("avg_cloud_cover"),
        F.max("wind_speed_kmh").alias("max_wind"),
        F.sum("precipitation_mm").alias("rain_mm"),
    )


def find_daily_extremes(observations: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's ``count`` hottest and coldest cities, with the time each first reached its extreme."""
    temperature = F.col("temperature_c")
    extremes = (
        filter_complete_observations(observations, "temperature_c")
        .groupBy(utc_date("observed_at").alias("local_date"), "city")
        .agg(
            F.min(
                F.struct((-temperature).alias("order"), "observed_at", temperature)
            ).alias("hottest"),
            F.min(
                F.struct(temperature.alias("order"), "observed_at", temperature)
            ).alias("coldest"),
        )
        .unpivot(["local_date", "city"], ["hottest", "coldest"], "ranking", "extreme")
    )
    rank = F.row_number().over(
        Window.partitionBy("local_date", "ranking").orderBy("extreme.order", "city")
    )
    return extremes.select(
        "local_date",
        "ranking",
        rank.alias("row_no"),
        "city",
        "extreme.temperature_c",
        "extreme.observed_at",
    ).filter(F.col("row_no") <= count)
