"""Data quality checks for stored readings and health checks for stations."""

from pyspark.sql import DataFrame, SparkSession

from roostcast.functions.clock import utc_date
from roostcast.operators import quality, spatial
from roostcast.operators.nearby import Neighbourhoods
from roostcast.operators.observations import deduplicate_readings
from roostcast.plans import shared_sql as sql
from roostcast.plans.inputs import read_observations
from roostcast.sources.folders import resolve_work_folder
from roostcast.sources.inputs import read_table
from roostcast.sources.tables import replace_day_partitions


def dedup_observations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings by city and observation time, flag revisions and write the observations table."""
    observations = deduplicate_readings(read_table(spark, data_dir, "stored_readings"))
    return replace_day_partitions(
        resolve_work_folder(spark, work_dir, "observations"),
        observations,
        utc_date("observed_at"),
        gathered=True,
    )


DEDUP_OBSERVATIONS_SQL = f"""
    SELECT city, observed_at, id, {sql.MEASURE_LIST}, polls, revised
    FROM {sql.READINGS}
    JOIN (SELECT max(id) AS id, count(*) AS polls, count(DISTINCT ({sql.MEASURE_LIST})) > 1 AS revised
          FROM stored_readings GROUP BY city, observed_at) USING (id)"""


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stations as fresh, stale or silent (no readings), and flag cities missing from the stations table."""
    return quality.classify_freshness(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "stored_readings"),
    )


STATION_FRESHNESS_SQL = f"""
    SELECT city, count(id) AS readings, max(observed_at) AS last_observed_at,
           ((SELECT epoch_us(max(observed_at)) FROM stored_readings) - epoch_us(max(observed_at))) / 6e7
               AS minutes_behind,
           CASE WHEN count(lat) = 0 THEN 'unlisted' WHEN count(id) = 0 THEN 'silent'
                WHEN max(observed_at) + INTERVAL 1 HOUR < (SELECT max(observed_at) FROM {sql.READINGS})
                THEN 'stale' ELSE 'fresh' END AS status
    FROM stations FULL JOIN {sql.READINGS} USING (city) GROUP BY city"""


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's outages: consecutive 15-minute intervals with no stored reading."""
    return quality.find_outages(read_table(spark, data_dir, "stored_readings"))


OBSERVATION_GAPS_SQL = f"""
    SELECT city, slot + INTERVAL 15 MINUTE AS gap_start, lead(slot) OVER by_time AS gap_end,
           date_diff('minute', slot, lead(slot) OVER by_time) // 15 - 1 AS missing_slots
    FROM (SELECT DISTINCT city, time_bucket(INTERVAL 15 MINUTE, observed_at) AS slot FROM {sql.READINGS})
    WINDOW by_time AS (PARTITION BY city ORDER BY slot) QUALIFY missing_slots > 0"""


def measure_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, non-finite and physically impossible values by city and measure."""
    return quality.profile_measures(read_table(spark, data_dir, "stored_readings"))


MEASURE_QUALITY_PROFILE_SQL = f"""
    SELECT city, measure, count(*) - count(amount) AS null_values,
           count(*) FILTER (NOT isfinite(amount)) AS non_finite, count(*) FILTER (NOT possible) AS impossible,
           count(*) FILTER (possible) AS good,
           min(amount) FILTER (possible) AS min_good, max(amount) FILTER (possible) AS max_good
    FROM (SELECT *, CASE WHEN NOT isfinite(amount) THEN NULL WHEN measure = 'temperature_c' THEN amount >= -273.15
                         WHEN measure LIKE '%_pct' THEN amount BETWEEN 0 AND 100
                         WHEN measure = 'pressure_hpa' THEN amount > 0 ELSE amount >= 0 END AS possible
          FROM stored_readings UNPIVOT INCLUDE NULLS (amount FOR measure IN ({sql.MEASURE_LIST})))
    GROUP BY ALL"""


def stuck_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of eight or more consecutive observations in which a station's values did not change."""
    return quality.detect_flatlines(read_observations(spark, data_dir))


STUCK_FEED_RUNS_SQL = f"""
    SELECT city, min(observed_at) AS run_start, max(observed_at) AS run_end, count(*) AS observations, temperature_c
    FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY observed_at) - row_number() OVER (
              PARTITION BY city, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa ORDER BY observed_at) AS run
          FROM {sql.TEMPERATURES})
    GROUP BY city, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa, run HAVING count(*) >= 8"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature spikes, relative to the previous and next observations, that could raise false alerts."""
    return quality.detect_spikes(read_observations(spark, data_dir))


TEMPERATURE_SPIKES_SQL = f"""
    SELECT city, observed_at, temperature_c,
           lag(temperature_c) OVER by_time AS previous_c, lead(temperature_c) OVER by_time AS next_c
    FROM {sql.TEMPERATURES} WINDOW by_time AS (PARTITION BY city ORDER BY observed_at)
    QUALIFY lag(observed_at) OVER by_time >= observed_at - INTERVAL 30 MINUTE
        AND lead(observed_at) OVER by_time <= observed_at + INTERVAL 30 MINUTE
        AND (temperature_c - previous_c > 5 AND temperature_c - next_c > 5
             OR previous_c - temperature_c > 5 AND next_c - temperature_c > 5)"""


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than 5 degrees from the median of stations within 25 km at the same timestamp."""
    neighbourhoods = Neighbourhoods(read_table(spark, data_dir, "stations"))
    return spatial.disagreeing_temperatures(
        read_observations(spark, data_dir), neighbourhoods
    )


NEIGHBOUR_CHECK_SQL = f"""
    WITH temperatures AS MATERIALIZED {sql.TEMPERATURES}, pairs AS MATERIALIZED {sql.STATION_PAIRS}
    SELECT own.city, own.observed_at, own.temperature_c, count(*) AS neighbours,
           list_sort(list(other.temperature_c))[(count(*) + 1) // 2] AS neighbour_median_c
    FROM temperatures own JOIN pairs USING (city)
    JOIN temperatures other ON other.city = neighbour AND other.observed_at = own.observed_at
    GROUP BY 1, 2, 3 HAVING neighbours >= 3 AND abs(own.temperature_c - neighbour_median_c) > 5"""
