"""Data quality checks for stations and sensors: freshness, outages, out-of-range values, flatlines and spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostcast.functions.clock import (
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    elapsed_time,
    to_micros,
    time_bucket_index,
)
from roostcast.functions.measures import finite_or_null, valid_measure_or_null
from roostcast.operators.observations import (
    OBSERVATION_KEY,
    filter_complete_observations,
)
from roostcast.operators.runs import instant_span_columns, find_runs
from roostcast.operators.series import city_day_window, with_day_overlap
from roostcast.schemas import MEASURES

# Precipitation and cloud cover often stay constant for hours, so they cannot indicate a stuck feed.
FLATLINE_MEASURES = ("temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_hpa")


def classify_freshness(
    stations: DataFrame, readings: DataFrame, stale_after: timedelta = HOUR
) -> DataFrame:
    """Classify each city as 'fresh', 'stale', 'silent' or 'unlisted', relative to the latest reading overall."""
    city_stats = readings.groupBy("city").agg(
        F.count("*").alias("readings"), F.max("observed_at").alias("last_observed_at")
    )
    max_observed_at = readings.select(F.max("observed_at")).scalar()
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("readings").isNull(), "silent")
        .when(F.col("minutes_behind") > stale_after / MINUTE, "stale")
        .otherwise("fresh")
    )
    return (
        city_stats.withColumn(
            "minutes_behind", elapsed_time("last_observed_at", max_observed_at, MINUTE)
        )
        .join(stations.select("city", F.lit(True).alias("listed")), "city", "full")
        .withColumn("status", status)
        .fillna({"readings": 0})
        .drop("listed")
    )


def find_outages(
    readings: DataFrame, slot_duration: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Find each city's gaps: consecutive empty time slots between two slots that have readings.

    Slots are packed into bitmaps, 64 per row, before any shuffle or sort.
    """
    slot_bitmaps = (
        readings.select(
            "city", time_bucket_index("observed_at", slot_duration).alias("slot")
        )
        .groupBy("city", F.expr("slot - pmod(slot, 64)").alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, int(pmod(slot, 64))))").alias("bits"))
        .selectExpr(
            "*",
            "filter(sequence(block, block + 63), slot -> getbit(bits, int(slot - block)) = 1) AS filled",
        )
    )
    previous_filled_slot = F.lag(F.array_max("filled")).over(
        Window.partitionBy("city").orderBy("block")
    )
    return (
        slot_bitmaps.withColumn(
            "previous", F.concat(F.array(previous_filled_slot), "filled")
        )
        .selectExpr("city", "inline(arrays_zip(previous, filled))")
        .filter("filled - previous > 1")
        .selectExpr(
            "city",
            f"timestamp_micros((previous + 1) * {to_micros(slot_duration)}) AS gap_start",
            f"timestamp_micros(filled * {to_micros(slot_duration)}) AS gap_end",
            "filled - previous - 1 AS missing_slots",
        )
    )


def profile_measures(readings: DataFrame) -> DataFrame:
    """Count null, non-finite, out-of-range and valid values per city and measure, with the min and max valid value."""
    profiles = []
    for name in MEASURES:
        non_null_count = F.count(name)
        finite_count = F.count(finite_or_null(name))
        valid_value = valid_measure_or_null(name)
        profile = F.struct(
            (F.count("*") - non_null_count).alias("null_values"),
            (non_null_count - finite_count).alias("non_finite"),
            (finite_count - F.count(valid_value)).alias("impossible"),
            F.count(valid_value).alias("good"),
            F.min(valid_value).alias("min_good"),
            F.max(valid_value).alias("max_good"),
        )
        profiles.append(profile.alias(name))
    city_profiles = readings.groupBy("city").agg(*profiles)
    return city_profiles.unpivot("city", list(MEASURES), "measure", "profile").select(
        "city", "measure", "profile.*"
    )


def detect_flatlines(observations: DataFrame, min_observations: int = 8) -> DataFrame:
    """Find runs of at least ``min_observations`` consecutive observations with identical values for each city."""
    spans = observations.filter("temperature_c IS NOT NULL").select(
        "city",
        *instant_span_columns("observed_at"),
        *FLATLINE_MEASURES,
        F.lit(1).alias("observations"),
    )
    meets_min_length = F.col("observations") >= min_observations
    runs = find_runs(
        spans,
        ["city"],
        {"observations": F.sum},
        same=FLATLINE_MEASURES,
        keep=meets_min_length,
    )
    return runs.selectExpr(
        "city",
        "started_at AS run_start",
        "ended_at AS run_end",
        "observations",
        "temperature_c",
    )


def detect_spikes(
    observations: DataFrame, threshold: float = 5, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find temperatures more than ``threshold`` above or below both adjacent observations, each within ``max_gap``."""
    window_spec = city_day_window()
    temperature = F.col("temperature_c")
    previous_delta = temperature - F.col("previous_c")
    next_delta = temperature - F.col("next_c")
    return (
        with_day_overlap(
            filter_complete_observations(observations, "temperature_c"),
            before=max_gap,
            after=max_gap,
        )
        .withColumns(
            {
                "previous_c": F.lag(temperature).over(window_spec),
                "next_c": F.lead(temperature).over(window_spec),
                "previous_at": F.lag("observed_at").over(window_spec),
                "next_at": F.lead("observed_at").over(window_spec),
            }
        )
        .filter("own")
        .filter(elapsed_time("previous_at", "observed_at", max_gap) <= 1)
        .filter(elapsed_time("observed_at", "next_at", max_gap) <= 1)
        .filter(
            (F.least(previous_delta, next_delta) > threshold)
            | (F.greatest(previous_delta, next_delta) < -threshold)
        )
        .select(*OBSERVATION_KEY, temperature, "previous_c", "next_c")
    )
