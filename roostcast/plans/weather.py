"""Weather statistics and time series computed from deduplicated observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostcast.operators import series, sketches
from roostcast.operators.observations import find_daily_extremes
from roostcast.plans import shared_sql as sql
from roostcast.plans.inputs import read_daily_weather, read_observations
from roostcast.sources.folders import resolve_work_folder
from roostcast.sources.inputs import read_table
from roostcast.sources.tables import replace_day_partitions


def daily_weather(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the per-city daily weather table used by the trend and egg production analyses."""
    daily_df = read_daily_weather(spark, data_dir)
    return replace_day_partitions(
        resolve_work_folder(spark, work_dir, "daily_weather"),
        daily_df,
        F.col("local_date"),
    )


DAILY_WEATHER_SQL = f"""
    SELECT city, local_date, count(*) AS observations, min(temperature_c) AS min_temp,
           avg(temperature_c) AS avg_temp, max(temperature_c) AS max_temp, avg(humidity_pct) AS avg_humidity,
           avg(pressure_hpa) AS avg_pressure, avg(cloud_cover_pct) AS avg_cloud_cover,
           max(wind_speed_kmh) AS max_wind, sum(precipitation_mm) AS rain_mm
    FROM {sql.OBSERVATIONS} GROUP BY ALL"""


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten hottest and ten coldest cities to show which coops need attention first."""
    return find_daily_extremes(read_observations(spark, data_dir))


DAILY_EXTREME_CITIES_SQL = f"""
    WITH scored AS (
        SELECT *, unnest(['hottest', 'coldest']) AS ranking, unnest([-temperature_c, temperature_c]) AS score
        FROM {sql.TEMPERATURES})
    SELECT local_date, ranking,
           (row_number() OVER (PARTITION BY local_date, ranking ORDER BY score, city))::INT AS row_no,
           city, temperature_c, observed_at
    FROM (FROM scored
          QUALIFY row_number() OVER (PARTITION BY local_date, ranking, city ORDER BY score, observed_at) = 1)
    QUALIFY row_no <= 10"""


def rolling_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling 24-hour temperature and rainfall statistics and the 3-hour pressure change to each observation."""
    return series.with_trailing_day_stats(read_observations(spark, data_dir))


ROLLING_DAY_TREND_SQL = f"""
    SELECT city, observed_at, count(*) OVER last_day AS observations_24h,
           avg(temperature_c) OVER last_day AS avg_temp_24h, min(temperature_c) OVER last_day AS min_temp_24h,
           max(temperature_c) OVER last_day AS max_temp_24h, sum(precipitation_mm) OVER last_day AS rain_24h,
           pressure_hpa - earlier_pressure AS pressure_change_3h
    FROM {sql.OBSERVATIONS}
    LEFT JOIN (SELECT city, observed_at + INTERVAL 3 HOUR AS observed_at, pressure_hpa AS earlier_pressure
               FROM {sql.OBSERVATIONS}) USING (city, observed_at)
    WINDOW last_day AS (PARTITION BY city ORDER BY epoch_us(observed_at) RANGE 86399999999 PRECEDING)"""


def regular_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperature to 15-minute intervals, interpolating gaps of up to two hours."""
    return series.resample_temperatures(read_observations(spark, data_dir))


REGULAR_TEMPERATURE_SERIES_SQL = f"""
    WITH points AS MATERIALIZED (SELECT city, observed_at AS t, temperature_c AS c FROM {sql.TEMPERATURES}),
    grid AS (
        SELECT DISTINCT city, time_bucket(INTERVAL 15 MINUTE, t) + to_minutes(unnest(range(0, 135, 15))) AS slot_at
        FROM points)
    SELECT grid.city, slot_at,
           if(a.t = slot_at, a.c, a.c + (b.c - a.c) * epoch(slot_at - a.t) / epoch(b.t - a.t)) AS temperature_c,
           a.t != slot_at AS interpolated
    FROM grid ASOF JOIN points a ON a.city = grid.city AND slot_at >= a.t
              ASOF JOIN points b ON b.city = grid.city AND slot_at <= b.t
    WHERE b.t <= a.t + INTERVAL 2 HOUR"""


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a one-hour half-life to each city's temperature."""
    return series.smooth_temperatures(read_observations(spark, data_dir))


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of temperature, humidity and wind speed across all stations."""
    return sketches.estimate_daily_quantiles(
        read_table(spark, data_dir, "stored_readings")
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily sketches of cities and observations, and estimate distinct counts per day and overall."""
    sketches_df = sketches.build_daily_sketches(
        read_table(spark, data_dir, "stored_readings")
    )
    stored_df = replace_day_partitions(
        resolve_work_folder(spark, work_dir, "daily_sketches"),
        sketches_df,
        F.col("local_date"),
    )
    daily_counts_df = sketches.estimate_distinct_counts(
        stored_df, F.col("local_date").cast("string").alias("period")
    )
    return daily_counts_df.unionByName(
        sketches.estimate_distinct_counts(stored_df).withColumn("period", F.lit("all"))
    )
