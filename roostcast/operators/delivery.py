"""Topic delivery metrics: observation age at publication and message lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    local_to_utc,
)
from roostcast.operators.messages import decode_readings, with_observation_time
from roostcast.operators.percentiles import compute_exact_percentiles
from roostcast.operators.running import MAX, with_running_totals
from roostcast.schemas import STATION_ZONE

LATENESS_THRESHOLDS = {
    "late": 0 * SECOND,
    "over_5_minutes": 5 * MINUTE,
    "over_1_hour": HOUR,
    "over_24_hours": DAY,
}
AGE_PERCENTILES = {
    "min_seconds": 0,
    "median_seconds": 50,
    "p95_seconds": 95,
    "max_seconds": 100,
}


def summarise_observation_ages(
    messages: DataFrame, time_zone: str = STATION_ZONE
) -> DataFrame:
    """Compute observation age percentiles per publication hour, after converting local timestamps to UTC."""
    ages = with_observation_time(decode_readings(messages, ["observed_at"])).select(
        floor_time("record_ts", HOUR).alias("hour_start"),
        (
            F.unix_micros("record_ts")
            - F.unix_micros(local_to_utc("observed_at", time_zone))
        ).alias("age"),
    )
    return compute_exact_percentiles(
        ages, ["hour_start"], "age", AGE_PERCENTILES, bucket_width=to_micros(SECOND)
    ).select(
        "hour_start",
        F.col("value_count").alias("messages"),
        *((F.col(name) / to_micros(SECOND)).alias(name) for name in AGE_PERCENTILES),
    )


def profile_lateness(messages: DataFrame) -> DataFrame:
    """Summarise message lateness per topic partition, relative to the running maximum timestamp in offset order."""
    keys = ["topic", "partition_no"]
    timestamps = messages.select(*keys, "msg_offset", "record_ts")
    lateness = F.unix_micros("running_record_ts") - F.unix_micros("record_ts")
    return (
        with_running_totals(timestamps, keys, ["msg_offset"], {"record_ts": MAX})
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(lateness > to_micros(limit)).alias(name)
                for name, limit in LATENESS_THRESHOLDS.items()
            ),
            (F.max(lateness) / to_micros(SECOND)).alias("max_late_seconds"),
        )
    )
