"""Predict whether a hen lays from the previous day's weather and its recent laying history."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostcast.functions.comfort import HEN_COMFORT_THRESHOLDS, Comfort
from roostcast.models.regression import fit_logistic
from roostcast.operators.eggs import HEN_DAY_KEY, lag_weather
from roostcast.sources.folders import materialize

LOOKBACK_DAYS = 28
MILD_HUMIDITY_PCT = 70


@dataclass(frozen=True)
class LayingForecast:
    """Forecast results: ``chances`` has one row per predicted hen-day, and ``effects`` one per model feature."""

    chances: DataFrame
    effects: DataFrame


def build_weather_features(
    thresholds: Comfort = HEN_COMFORT_THRESHOLDS,
) -> dict[str, Column]:
    """Build daily comfort-threshold exceedance features. Heat and cold are separate because both reduce laying."""

    def clip_at_zero(value: Column) -> Column:
        return F.greatest(value, F.lit(0.0))

    return {
        "heat_stress_degrees": clip_at_zero(
            F.col("max_temp") - thresholds.heat_stress_above
        ),
        "warm_degrees": clip_at_zero(
            F.least("max_temp", F.lit(thresholds.heat_stress_above))
            - thresholds.warm_above
        ),
        "cold_degrees": clip_at_zero(
            thresholds.cold_below
            - F.greatest("min_temp", F.lit(thresholds.freezing_below))
        ),
        "freezing_degrees": clip_at_zero(thresholds.freezing_below - F.col("min_temp")),
        "damp_points": clip_at_zero(F.col("avg_humidity") - MILD_HUMIDITY_PCT),
    }


def forecast_laying(
    hen_days: DataFrame,
    weather: DataFrame,
    start: date,
    thresholds: Comfort = HEN_COMFORT_THRESHOLDS,
) -> LayingForecast:
    """Fit a logistic model to the hen-days before ``start`` and predict those from ``start`` onwards.

    In ``effects``, ``odds_ratio`` is the factor by which a one-unit increase in a feature changes the odds of laying.
    """
    features = build_weather_features(thresholds)
    laid = F.col("eggs") > 0
    lookback_window = (
        Window.partitionBy("hen_id").orderBy("lay_date").rowsBetween(-LOOKBACK_DAYS, -1)
    )
    hen_log_odds = F.log(
        (F.count_if(laid).over(lookback_window) + 2)
        / (F.count_if(~laid).over(lookback_window) + 2)
    )
    lagged_weather = lag_weather(weather.filter("avg_temp IS NOT NULL"), 1).withColumns(
        features
    )
    features_df = materialize(
        hen_days.withColumn("hen_log_odds", hen_log_odds)
        .join(lagged_weather, ["city", "lay_date"])
        .select(*hen_days.columns, "hen_log_odds", *features),
        "laying-cases",
    )

    model = fit_logistic(
        features_df.filter(F.col("lay_date") < start), [*features, "hen_log_odds"], laid
    )
    predictions = features_df.filter(F.col("lay_date") >= start).select(
        *HEN_DAY_KEY,
        "city",
        model.probability().alias("lay_chance"),
        laid.alias("laid")
    )
    weights = F.create_map(
        *(F.lit(part) for entry in model.weights.items() for part in entry)
    )
    effects = (
        hen_days.sparkSession.tvf.explode(weights)
        .toDF("input", "weight")
        .withColumn("odds_ratio", F.exp("weight"))
    )
    return LayingForecast(predictions, effects)
