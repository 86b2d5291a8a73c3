"""Time-series operators on each city's observations.

Windows over observations are partitioned by city and day rather than city alone, so a long or dense series is
spread across many tasks. Timestamps have one-second resolution, which caps a city at 86,400 observations a day
regardless of polling rate. Data needed from adjacent days is replicated or carried forward as one summary row.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roostcast.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    to_micros,
    time_bucket_index,
    micros_since_midnight,
)
from roostcast.operators.observations import (
    OBSERVATION_KEY,
    filter_complete_observations,
)
from roostcast.operators.running import SUM

ZERO_DURATION = timedelta(0)

# Smoothing uses time blocks short enough to keep weights relative to the block start small. Anything older
# than LOOKBACK_BLOCKS has a weight below 2^-1100, which underflows to exactly 0 as a double.
HALF_LIVES_PER_BLOCK = 24
LOOKBACK_BLOCKS = 47


def with_day_overlap(
    observations: DataFrame,
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Add ``day`` and replicate each observation into other days whose lookback or lookahead includes it.

    ``own`` is false for replicated rows. ``city_day_window()`` then covers every observation within the
    ``before`` lookback and ``after`` lookahead of each original row.
    """
    days = F.sequence(
        time_bucket_index("observed_at", DAY, -after),
        time_bucket_index("observed_at", DAY, before),
    )
    exploded = observations.withColumn("day", F.explode(days))
    return exploded.withColumn(
        "own", F.col("day") == time_bucket_index("observed_at", DAY)
    )


def city_day_window() -> WindowSpec:
    """Return a window over ``with_day_overlap`` output, partitioned by city and day, ordered by epoch microseconds."""
    return Window.partitionBy("city", "day").orderBy(F.unix_micros("observed_at"))


def value_at(measure: str, offset: timedelta) -> Column:
    """Return the measure at exactly ``offset`` from the current row. The offset must be within the day overlap."""
    return F.max(measure).over(
        city_day_window().rangeBetween(to_micros(offset), to_micros(offset))
    )


def with_trailing_day_stats(
    observations: DataFrame, pressure_lag: timedelta = 3 * HOUR
) -> DataFrame:
    """Compute rolling 24-hour temperature and rain statistics, and the pressure change, for each observation.

    The 24 hours are split into today up to the current row and yesterday after the same time of day. Both are
    running aggregates, so the cost is linear, whereas a sliding frame would re-aggregate a full day per row.
    """
    is_original = F.col("own")
    today_window = city_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    yesterday_window = (
        Window.partitionBy("city", "day")
        .orderBy(micros_since_midnight("observed_at").desc(), is_original.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_specs = {
        "observations": (F.count, "observed_at", SUM.of_two),
        "temperatures": (F.count, "temperature_c", SUM.of_two),
        "degrees": (F.sum, "temperature_c", SUM.of_two),
        "lowest": (F.min, "temperature_c", F.least),
        "highest": (F.max, "temperature_c", F.greatest),
        "rain": (F.sum, "precipitation_mm", SUM.of_two),
    }
    rolling_stats = {
        name: merge_fn(
            agg_fn(F.when(~is_original, F.col(column))).over(yesterday_window),
            agg_fn(F.when(is_original, F.col(column))).over(today_window),
        )
        for name, (agg_fn, column, merge_fn) in agg_specs.items()
    }
    return (
        with_day_overlap(observations, before=DAY)
        .withColumns(
            {
                **rolling_stats,
                "earlier_pressure": value_at("pressure_hpa", -pressure_lag),
            }
        )
        .filter(is_original)
        .selectExpr(
            *OBSERVATION_KEY,
            "observations AS observations_24h",
            "try_divide(degrees, temperatures) AS avg_temp_24h",
            "lowest AS min_temp_24h",
            "highest AS max_temp_24h",
            "rain AS rain_24h",
            "pressure_hpa - earlier_pressure AS pressure_change_3h",
        )
    )


def resample_temperatures(
    observations: DataFrame,
    step: timedelta = QUARTER_HOUR,
    max_gap: timedelta = 2 * HOUR,
) -> DataFrame:
    """Resample temperatures to a regular grid, linearly interpolating only across gaps of at most ``max_gap``."""
    segments = (
        with_day_overlap(
            filter_complete_observations(observations, "temperature_c"), after=max_gap
        )
        .withColumns(
            {
                "start": F.unix_micros("observed_at"),
                "stop": F.unix_micros(F.lead("observed_at").over(city_day_window())),
                "next_c": F.lead("temperature_c").over(city_day_window()),
            }
        )
        .filter("own")
        # Each row covers the slots up to the next observation, or only its own timestamp if the gap exceeds max_gap.
        .selectExpr(
            "*",
            f"start + pmod(-start, {to_micros(step)}) AS first_slot",
            f"IF(stop - start <= {to_micros(max_gap)}, stop - 1, start) AS reach",
        )
        .filter("first_slot <= reach")
    )
    slots = segments.selectExpr(
        "*", f"explode(sequence(first_slot, reach, {to_micros(step)})) AS slot"
    )
    interpolation_sql = (
        "temperature_c + (next_c - temperature_c) * ((slot - start) / (stop - start))"
    )
    return slots.selectExpr(
        "city",
        "timestamp_micros(slot) AS slot_at",
        f"IF(slot = start, temperature_c, {interpolation_sql}) AS temperature_c",
        "slot != start AS interpolated",
    )


def smooth_temperatures(
    observations: DataFrame, half_life: timedelta = HOUR
) -> DataFrame:
    """Compute each city's exponential moving average of temperature, decaying by elapsed time rather than rows.

    The recurrence has a closed form: the smoothed value is the temperature minus the sum of all deltas so far,
    each halved for every half-life since the start of its interval. Deltas are summed within time blocks, and
    each block adds the decayed totals of the preceding blocks.
    """
    block_length = half_life * HALF_LIVES_PER_BLOCK
    block_window = Window.partitionBy("city", "block").orderBy("observed_at")
    temperature = F.col("temperature_c")
    weighted_delta = (temperature - F.lag(temperature).over(block_window)) * F.lag(
        "growth"
    ).over(block_window)
    deltas = (
        filter_complete_observations(observations, "temperature_c")
        .withColumn("block", time_bucket_index("observed_at", block_length))
        .filter("block IS NOT NULL")
        .withColumn(
            "into_block", F.pmod(F.unix_micros("observed_at"), to_micros(block_length))
        )
        .withColumn("growth", F.pow(2.0, F.col("into_block") / to_micros(half_life)))
        .withColumn("step", F.coalesce(weighted_delta, F.lit(0.0)))
        .withColumn(
            "steps",
            F.sum("step").over(
                block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )

    block_stats = deltas.groupBy("city", "block").agg(
        F.min_by(temperature, "observed_at").alias("first_c"),
        F.max_by(temperature, "observed_at").alias("last_c"),
        F.max("growth").alias("last_growth"),
        F.sum("step").alias("inner_steps"),
    )
    city_window = Window.partitionBy("city").orderBy("block")

    def decay(value: Column, source_block: Column) -> Column:
        return value * F.pow(
            2.0, (source_block - F.col("block")) * HALF_LIVES_PER_BLOCK
        )

    boundary_delta = (F.col("first_c") - F.lag("last_c").over(city_window)) * F.lag(
        "last_growth"
    ).over(city_window)
    summary = F.struct(
        "block", (F.col("entry_step") + F.col("inner_steps")).alias("steps")
    )
    prior_totals = (
        block_stats.withColumn(
            "entry_step",
            F.coalesce(
                decay(boundary_delta, F.lag("block").over(city_window)), F.lit(0.0)
            ),
        )
        .withColumn(
            "past",
            F.collect_list(summary).over(city_window.rowsBetween(-LOOKBACK_BLOCKS, -1)),
        )
        .select(
            "city",
            "block",
            F.aggregate(
                "past", "entry_step", lambda acc, x: acc + decay(x.steps, x.block)
            ).alias("carried"),
        )
    )
    return deltas.join(prior_totals, ["city", "block"]).selectExpr(
        *OBSERVATION_KEY,
        "temperature_c",
        "temperature_c - (carried + steps) / growth AS smoothed_c",
    )
