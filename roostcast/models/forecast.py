"""Short-range forecasts: the temperature a few hours ahead, and the risk of frost overnight."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostcast.functions.clock import (
    DAY,
    HOUR,
    elapsed_time,
    to_micros,
    micros_since_midnight,
    utc_date,
)
from roostcast.functions.comfort import HEN_COMFORT_THRESHOLDS, Comfort
from roostcast.models.regression import clip, fit_huber, fit_logistic
from roostcast.operators.observations import (
    OBSERVATION_KEY,
    filter_complete_observations,
)
from roostcast.operators.series import city_day_window, value_at, with_day_overlap
from roostcast.sources.folders import materialize

DAILY_HARMONICS = 4
SPIKE_DEGREES = 4
MAX_PLAUSIBLE_DEGREES = 60
TYPICAL_ERROR_DEGREES = 3

EVENING_START = 17 * HOUR
EVENING_END = 18 * HOUR
NIGHT_END = 8 * HOUR
LOOKBACK_NIGHTS = 14


def forecast_temperatures(
    observations: DataFrame, start: datetime, horizon: timedelta = 3 * HOUR
) -> DataFrame:
    """Return the forecast and actual temperature ``horizon`` after each observation from ``start`` onwards.

    A single linear model for all cities predicts the temperature change from the time of day, the city's
    recent changes, and whether the latest change looks like a transient sensor spike. It is trained only
    on changes completed before ``start`` and needs no history for a new city. Temperatures are clipped
    to a plausible range and the loss is robust, so outliers cannot distort the fit.
    """
    temperature, lagged, actual = (
        clip(F.col(name), MAX_PLAUSIBLE_DEGREES)
        for name in ("temperature_c", "earlier_c", "actual_c")
    )
    angle = micros_since_midnight("observed_at") * (2 * math.pi / to_micros(DAY))
    previous_is_recent = (
        elapsed_time(F.lag("observed_at").over(city_day_window()), "observed_at", HOUR)
        <= 1
    )
    delta = F.when(
        previous_is_recent, temperature - F.lag(temperature).over(city_day_window())
    )
    features = {
        **{
            f"{trig_fn.__name__}_{harmonic}": trig_fn(angle * harmonic)
            for harmonic in range(1, DAILY_HARMONICS + 1)
            for trig_fn in (F.sin, F.cos)
        },
        "last_step": F.coalesce("step", F.lit(0.0)),
        "spike": F.when(F.abs("step") > SPIKE_DEGREES, F.col("step")).otherwise(0.0),
        "last_change": F.coalesce(temperature - lagged, F.lit(0.0)),
    }
    history = (
        with_day_overlap(
            filter_complete_observations(observations, "temperature_c"),
            before=max(horizon, HOUR),
            after=horizon,
        )
        .withColumns(
            {
                "step": delta,
                "earlier_c": value_at("temperature_c", -horizon),
                "actual_c": value_at("temperature_c", horizon),
            }
        )
        .filter("own")
        .drop("own", "day")
    )
    features_df = materialize(history, "forecast-cases").withColumns(features)

    train_df = features_df.filter(
        (F.col("observed_at") < start - horizon) & F.col("actual_c").isNotNull()
    )
    model = fit_huber(
        train_df, list(features), actual - temperature, TYPICAL_ERROR_DEGREES
    )
    return (
        features_df.filter(F.col("observed_at") >= start)
        .withColumn("forecast_c", temperature + model.value())
        .select(*OBSERVATION_KEY, "temperature_c", "forecast_c", "actual_c")
    )


def summarise_nights(observations: DataFrame) -> DataFrame:
    """Return the last temperature of the evening hour and the following overnight low per city and date."""
    time_of_day = micros_since_midnight("observed_at")
    in_evening = time_of_day.between(to_micros(EVENING_START), to_micros(EVENING_END))
    after_midnight = time_of_day <= to_micros(NIGHT_END)
    return (
        filter_complete_observations(observations, "temperature_c")
        .filter(after_midnight | (time_of_day >= to_micros(EVENING_START)))
        .groupBy(
            "city",
            F.date_sub(utc_date("observed_at"), after_midnight.cast("int")).alias(
                "local_date"
            ),
        )
        .agg(
            F.max_by("temperature_c", F.when(in_evening, F.col("observed_at"))).alias(
                "evening_c"
            ),
            F.min(F.when(~in_evening, F.col("temperature_c"))).alias("lowest_c"),
        )
        .dropna()
    )


def forecast_frost(
    observations: DataFrame, start: date, thresholds: Comfort = HEN_COMFORT_THRESHOLDS
) -> DataFrame:
    """Return the overnight frost probability and actual outcome for each evening from ``start`` onwards.

    A logistic model uses the evening temperature and the city's trailing averages of overnight drop and
    evening temperature. It is trained only on nights before ``start``.
    """
    lookback_window = (
        Window.partitionBy("city")
        .orderBy("local_date")
        .rowsBetween(-LOOKBACK_NIGHTS, -1)
    )
    avg_drop = F.avg(F.col("evening_c") - F.col("lowest_c")).over(lookback_window)
    features = {
        "evening_c": F.col("evening_c"),
        "has_history": avg_drop.isNotNull().cast("double"),
        "usual_fall": F.coalesce(avg_drop, F.lit(0.0)),
        "above_usual": F.coalesce(
            F.col("evening_c") - F.avg("evening_c").over(lookback_window), F.lit(0.0)
        ),
    }
    froze = F.col("lowest_c") < thresholds.freezing_below
    features_df = materialize(
        summarise_nights(observations).withColumns(features), "frost-cases"
    )

    model = fit_logistic(
        features_df.filter(F.col("local_date") < start), list(features), froze
    )
    return features_df.filter(F.col("local_date") >= start).select(
        "city",
        "local_date",
        "evening_c",
        model.probability().alias("risk"),
        froze.alias("froze"),
    )
