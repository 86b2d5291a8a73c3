"""Plans that analyse the effect of weather on coop conditions and egg production."""

from pyspark.sql import DataFrame, SparkSession

from roostcast.operators import coop, eggs, spatial
from roostcast.operators.nearby import Neighbourhoods
from roostcast.plans import shared_sql as sql
from roostcast.plans.inputs import read_daily_weather, read_hen_days, read_observations
from roostcast.plans.weather import DAILY_WEATHER_SQL
from roostcast.sources.folders import cached, resolve_work_folder
from roostcast.sources.inputs import read_table
from roostcast.sources.tables import replace_table


def comfort_band_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes per day that each coop spent in each temperature band and in high humidity."""
    return coop.compute_band_minutes(read_observations(spark, data_dir))


_BANDS = ("heat_stress", "warm", "comfortable", "cold", "freezing", "unknown")
COMFORT_BAND_MINUTES_SQL = f"""
    SELECT city, local_date,
           {", ".join(f"sum(if(band = '{band}', lasted, 0)) AS {band}_minutes" for band in _BANDS)},
           sum(if(humidity_pct > 80, lasted, 0)) AS humid_minutes
    FROM (SELECT *, coalesce({sql.status()}, 'unknown') AS band,
                 least(epoch(lead(observed_at) OVER by_time - observed_at) / 60, 15) AS lasted
          FROM {sql.OBSERVATIONS} WINDOW by_time AS (PARTITION BY city ORDER BY observed_at))
    GROUP BY ALL"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of heat stress, freezing and high humidity, with their time range and peak value."""
    return coop.find_stress_episodes(read_observations(spark, data_dir))


ALERT_EPISODES_SQL = f"""
    WITH tested AS (
        SELECT city, observed_at, unnest(['heat_stress', 'freezing', 'humid']) AS alert,
               unnest([temperature_c, temperature_c, humidity_pct]) AS amount,
               unnest([temperature_c > 30, temperature_c < 2, humidity_pct > 80]) AS met
        FROM {sql.OBSERVATIONS}),
    marked AS (
        SELECT *, lag(met, 1, false) OVER by_time
                  AND lag(observed_at) OVER by_time >= observed_at - INTERVAL 30 MINUTE AS continues
        FROM tested WHERE amount IS NOT NULL WINDOW by_time AS (PARTITION BY city, alert ORDER BY observed_at))
    SELECT city, alert, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS observations,
           if(alert = 'freezing', min(amount), max(amount)) AS peak
    FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY city, alert ORDER BY observed_at) AS episode
          FROM marked WHERE met)
    GROUP BY city, alert, episode"""


def alert_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of stations within 25 km of each other that have the same alert on the same day."""
    nearby = Neighbourhoods(read_table(spark, data_dir, "stations"))
    return spatial.regions(read_observations(spark, data_dir), nearby)


ALERT_REGIONS_SQL = f"""
    WITH RECURSIVE alerted AS MATERIALIZED (
        SELECT DISTINCT local_date, if(temperature_c > 30, 'heat_stress', 'freezing') AS alert, city
        FROM {sql.OBSERVATIONS} JOIN stations USING (city) WHERE temperature_c > 30 OR temperature_c < 2),
    pairs AS MATERIALIZED {sql.STATION_PAIRS},
    reach AS (
        SELECT *, city AS reached FROM alerted
        UNION
        SELECT reach.local_date, reach.alert, reach.city, neighbour
        FROM reach JOIN pairs ON pairs.city = reached
        JOIN alerted ON alerted.city = neighbour AND alerted.local_date = reach.local_date
                    AND alerted.alert = reach.alert)
    SELECT local_date, alert, city, min(reached) AS region_city, count(*) AS region_size FROM reach GROUP BY ALL"""


def daily_eggs_with_weather(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each hen's daily egg count joined with that day's weather, and quarantine invalid entries."""
    output_dir = resolve_work_folder(spark, work_dir, "eggs")
    with cached(
        eggs.get_latest_entries(read_table(spark, data_dir, "egg_counts"))
    ) as entries:
        replace_table(
            output_dir / "invalid_entries", entries.filter("reason IS NOT NULL")
        )
        hen_days = eggs.with_weather(
            entries.filter("reason IS NULL"), read_daily_weather(spark, data_dir)
        )
        return replace_table(output_dir / "hen_days", hen_days)


DAILY_EGGS_WITH_WEATHER_SQL = f"""
    SELECT hen_id, lay_date, hens.city, eggs, coalesce(observations, 0) AS observations,
           avg_temp, min_temp, max_temp, avg_humidity, avg_pressure
    FROM {sql.HEN_DAYS} hens
    LEFT JOIN ({DAILY_WEATHER_SQL}) weather ON weather.city = hens.city AND local_date = lay_date"""


def flock_lay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coop's daily and rolling 7-day lay rate, joined with daily weather, for production charts."""
    return eggs.compute_flock_trend(
        read_hen_days(spark, data_dir), read_daily_weather(spark, data_dir)
    )


FLOCK_LAY_TREND_SQL = f"""
    SELECT city, lay_date, count(*) AS hens, sum(eggs)::BIGINT AS eggs, avg(today.eggs) AS lay_rate,
           (SELECT avg(eggs) FROM {sql.HEN_DAYS} week
            WHERE week.city = today.city AND week.lay_date BETWEEN today.lay_date - 6 AND today.lay_date)
               AS trailing_lay_rate,
           min(avg_temp) AS avg_temp, min(avg_humidity) AS avg_humidity, min(avg_pressure) AS avg_pressure
    FROM ({DAILY_EGGS_WITH_WEATHER_SQL}) today GROUP BY city, lay_date"""


def egg_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate lay rates with temperature, humidity and pressure at lags of zero to three days."""
    return eggs.compute_weather_correlation(
        read_hen_days(spark, data_dir), read_daily_weather(spark, data_dir)
    )


EGG_WEATHER_CORRELATION_SQL = f"""
    WITH rates AS (SELECT city, lay_date, avg(eggs) AS lay_rate FROM {sql.HEN_DAYS} GROUP BY ALL),
    means AS (
        SELECT city, local_date, measure, avg(amount) AS mean
        FROM {sql.OBSERVATIONS} UNPIVOT (amount FOR measure IN (temperature_c, humidity_pct, pressure_hpa))
        GROUP BY ALL),
    wanted AS (
        SELECT measure, unnest([0, 1, 2, 3]) AS lag_days
        FROM (SELECT unnest(['temperature_c', 'humidity_pct', 'pressure_hpa']) AS measure))
    SELECT measure, lag_days, count(mean) AS pairs, {sql.finite_or_null("corr(lay_rate, mean)")} AS correlation
    FROM wanted LEFT JOIN (SELECT *, lay_date - local_date AS lag_days FROM rates JOIN means USING (city))
    USING (measure, lag_days) GROUP BY ALL"""


def lay_rate_by_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lay rates by the previous day's temperature status, to evaluate the comfort thresholds."""
    return eggs.compute_lay_rates_by_status(
        read_hen_days(spark, data_dir), read_daily_weather(spark, data_dir)
    )


LAY_RATE_BY_COMFORT_SQL = f"""
    SELECT coalesce({sql.status("min_temp", "max_temp")}, 'unknown') AS status, count(*) AS hen_days,
           count(DISTINCT hen_id) AS hens, sum(eggs)::BIGINT AS eggs, avg(laid.eggs) AS lay_rate
    FROM {sql.HEN_DAYS} laid
    LEFT JOIN ({DAILY_WEATHER_SQL}) weather ON weather.city = laid.city AND local_date = lay_date - 1
    GROUP BY 1"""
