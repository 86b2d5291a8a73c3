"""Validate manually entered egg counts and relate them to the weather (``observations.aggregate_daily_weather``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostcast.functions.comfort import HEN_COMFORT_THRESHOLDS, Comfort
from roostcast.operators.latest import get_max_row_per_group

HEN_DAY_KEY = ("hen_id", "lay_date")
DAILY_WEATHER_COLUMNS = (
    "observations",
    "avg_temp",
    "min_temp",
    "max_temp",
    "avg_humidity",
    "avg_pressure",
)
DAILY_MEANS = {
    "temperature_c": "avg_temp",
    "humidity_pct": "avg_humidity",
    "pressure_hpa": "avg_pressure",
}


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per hen and day, with a rejection ``reason`` if it is invalid.

    An invalid correction still supersedes the previous entry.
    """
    return get_max_row_per_group(entries, HEN_DAY_KEY, ["entry_id"]).selectExpr(
        "*",
        """CASE WHEN city IS NULL THEN 'no_city'
                WHEN eggs IS NULL THEN 'no_count'
                WHEN eggs < 0 THEN 'negative_count' END AS reason""",
    )


def get_valid_hen_days(entries: DataFrame) -> DataFrame:
    """Return one row per hen and day whose latest entry is valid."""
    latest_entries = get_latest_entries(
        entries.select("entry_id", *HEN_DAY_KEY, "city", "eggs")
    )
    return latest_entries.filter("reason IS NULL").select(*HEN_DAY_KEY, "city", "eggs")


def lag_weather(weather: DataFrame, lag_days: int) -> DataFrame:
    """Replace the weather's ``local_date`` with a ``lay_date`` join key ``lag_days`` later."""
    return weather.withColumn("lay_date", F.date_add("local_date", lag_days)).drop(
        "local_date"
    )


def with_weather(hen_days: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join hen-days to same-day weather. Unmatched rows get nulls and 0 observations."""
    joined = hen_days.join(lag_weather(weather, 0), ["city", "lay_date"], "left")
    return joined.select(*HEN_DAY_KEY, "city", "eggs", *DAILY_WEATHER_COLUMNS).fillna(
        {"observations": 0}
    )


def compute_flock_trend(
    hen_days: DataFrame, weather: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Return each coop's daily egg count, lay rate and weather, plus its rate over the trailing calendar days."""
    daily_totals = hen_days.groupBy("city", "lay_date").agg(
        F.count("*").alias("hens"), F.sum("eggs").alias("eggs")
    )
    trailing_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("lay_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    weather_means = lag_weather(weather, 0).select(
        "city", "lay_date", *DAILY_MEANS.values()
    )
    return daily_totals.withColumns(
        {
            "lay_rate": F.col("eggs") / F.col("hens"),
            "trailing_lay_rate": F.sum("eggs").over(trailing_window)
            / F.sum("hens").over(trailing_window),
        }
    ).join(weather_means, ["city", "lay_date"], "left")


def compute_weather_correlation(
    hen_days: DataFrame, weather: DataFrame, max_lag_days: int = 3
) -> DataFrame:
    """Compute the Pearson correlation between daily city lay rates and each daily weather mean, per lag."""
    lay_rates = hen_days.groupBy("city", "lay_date").agg(
        F.avg("eggs").alias("lay_rate")
    )
    pairs = (
        lay_rates.selectExpr("*", f"explode(sequence(0, {max_lag_days})) AS lag_days")
        .withColumn("local_date", F.date_sub("lay_date", "lag_days"))
        .join(weather, ["city", "local_date"])
    )
    # Add a null placeholder row per lag so that lags without data still appear in the result.
    all_lags = hen_days.sparkSession.range(
        0, max_lag_days + 1, numPartitions=1
    ).selectExpr("int(id) AS lag_days")
    return (
        pairs.unionByName(all_lags, allowMissingColumns=True)
        .groupBy("lag_days")
        .agg(
            *(
                _correlation(mean_col).alias(measure)
                for measure, mean_col in DAILY_MEANS.items()
            )
        )
        .unpivot("lag_days", list(DAILY_MEANS), "measure", "result")
        .select("measure", "lag_days", "result.*")
    )


def compute_lay_rates_by_status(
    hen_days: DataFrame,
    weather: DataFrame,
    thresholds: Comfort = HEN_COMFORT_THRESHOLDS,
) -> DataFrame:
    """Compute lay rates grouped by the previous day's temperature status."""
    status = thresholds.range_status(F.col("min_temp"), F.col("max_temp"))
    statuses = lag_weather(weather, 1).select(
        "city", "lay_date", status.alias("status")
    )
    return (
        hen_days.join(statuses, ["city", "lay_date"], "left")
        .fillna({"status": "unknown"})
        .groupBy("status")
        .agg(
            F.count("*").alias("hen_days"),
            F.count_distinct("hen_id").alias("hens"),
            F.sum("eggs").alias("eggs"),
        )
        .withColumn("lay_rate", F.col("eggs") / F.col("hen_days"))
    )


def _correlation(mean_col: str) -> Column:
    weather = F.col(mean_col)
    rate = F.when(F.col(mean_col).isNotNull(), F.col("lay_rate"))
    pearson = F.try_divide(
        F.covar_pop(weather, rate), F.stddev_pop(weather) * F.stddev_pop(rate)
    )
    return F.struct(
        F.count(weather).alias("pairs"),
        F.when(_has_variance(weather) & _has_variance(rate), pearson).alias(
            "correlation"
        ),
    )


def _has_variance(mean: Column) -> Column:
    """Check whether the means differ by more than the floating-point error from averaging equal values."""
    return F.max(mean) - F.min(mean) > F.max(F.abs(mean)) * 1e-12
