"""The tables behind a live dashboard: current conditions, recent readings and windows, and counters.

"Latest" is defined by arrival order, even if the last message carries an older observation.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostcast.functions import wire
from roostcast.functions.comfort import HEN_COMFORT_THRESHOLDS, Comfort
from roostcast.functions.labels import WINDOW_HEADINGS
from roostcast.operators.changelog import get_final_updates
from roostcast.operators.latest import get_max_row_per_group, get_latest_messages
from roostcast.operators.messages import (
    decode_updates,
    filter_by_topic,
    decode_readings_with_value_city,
    with_observation_time,
)
from roostcast.operators.reports import with_alerts
from roostcast.operators.windows import WINDOW_KEY
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    ARRIVAL_ORDER,
    MAIN_MEASURES_DDL,
    MAIN_MEASURES,
    MEASURES_DDL,
    MEASURES,
    POSITION_KEY,
    POSITION_DDL,
    RAW_TOPIC,
    TOPICS,
    WINDOW_VALUES_DDL,
    WINDOW_VALUES,
)
from roostcast.sources.folders import Folder
from roostcast.sources.tables import VersionedTable
from roostcast.streaming.job import StreamJob

READING_BUFFER_SIZE = 500
UPDATE_BUFFER_SIZE = 100


class CurrentConditions(StreamJob):
    """Maintains the latest reading per city, with the coop's temperature status and humidity alert."""

    output_mode = "update"

    def __init__(self, folder: Folder, comfort: Comfort = HEN_COMFORT_THRESHOLDS):
        super().__init__(folder)
        self.comfort = comfort
        self.table = VersionedTable(
            folder / "conditions",
            f"{POSITION_DDL}, city STRING, {MEASURES_DDL}, observed_at STRING, "
            "status STRING, severity STRING, humidity_alert BOOLEAN",
            combine=_get_latest_per_city,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return with_alerts(
            _get_latest_per_city(
                decode_readings_with_value_city(messages).drop("record_ts")
            ),
            self.comfort,
        )

    def write(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.table.read().drop(*POSITION_KEY)


class _Buffer(StreamJob):
    """Buffers the latest ``size`` messages per city in a table, evicting the oldest by arrival order.

    Unlike a per-key stateful function, this trims a high-volume city's rows before the shuffle.
    """

    def __init__(self, folder: Folder, schema: str, size: int):
        super().__init__(folder)
        self.size = size
        self.buffer = VersionedTable(
            folder / "buffer", f"{POSITION_DDL}, city STRING, {schema}"
        )

    def write(self, batch: DataFrame, label: str) -> None:
        self.buffer.replace(
            get_latest_messages(batch.unionByName(self.buffer.read()), self.size), label
        )


class RecentReadings(_Buffer):
    """Buffers the latest readings per city for the trend charts."""

    def __init__(self, folder: Folder, size: int = READING_BUFFER_SIZE):
        super().__init__(folder, f"observed_at TIMESTAMP, {MAIN_MEASURES_DDL}", size)

    def transform(self, messages: DataFrame) -> DataFrame:
        return with_observation_time(
            decode_readings_with_value_city(messages, ["observed_at", *MAIN_MEASURES])
        ).drop("record_ts")

    def result(self) -> DataFrame:
        return _build_trend_series(self.buffer.read())


class RecentWindows(_Buffer):
    """Buffers the latest window updates per city for the table of averages."""

    topics = (AGGREGATE_TOPIC,)

    def __init__(self, folder: Folder, size: int = UPDATE_BUFFER_SIZE):
        super().__init__(folder, f"window_start TIMESTAMP, {WINDOW_VALUES_DDL}", size)

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode_updates(messages, for_display=True).drop("window_end")

    def result(self) -> DataFrame:
        return _build_window_report(self.buffer.read())

    def for_display(self) -> DataFrame:
        """Return the result sorted newest window first, with display headings that include units."""
        return (
            self.result()
            .orderBy(F.desc("window_start"), "city")
            .withColumnsRenamed(WINDOW_HEADINGS)
        )


class BufferCounts(StreamJob):
    """Counts buffered readings and window updates per city, using one subscription to both topics."""

    topics = TOPICS
    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        max_readings: int = READING_BUFFER_SIZE,
        max_updates: int = UPDATE_BUFFER_SIZE,
    ):
        super().__init__(folder)
        self.readings_kept = max_readings
        self.updates_kept = max_updates
        self.table = VersionedTable(
            folder / "counts",
            "city STRING, raw_readings BIGINT, aggregate_updates BIGINT",
            combine=lambda df: get_max_row_per_group(
                df, ["city"], ["raw_readings", "aggregate_updates"]
            ),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        is_raw = F.col("topic") == RAW_TOPIC
        return (
            messages.selectExpr("*", wire.reading_body(wire.VALUE_TEXT, ["city"]))
            .filter("body IS NOT NULL")
            .withColumn(
                "city",
                F.when(is_raw, F.col("body.city")).otherwise(
                    wire.decode_windowed_key_city()
                ),
            )
            .filter("city IS NOT NULL")
            .groupBy("city")
            .agg(
                F.least(F.count_if(is_raw), F.lit(self.readings_kept)).alias(
                    "raw_readings"
                ),
                F.least(F.count_if(~is_raw), F.lit(self.updates_kept)).alias(
                    "aggregate_updates"
                ),
            )
        )

    def write(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.table.read()


class DashboardViews(NamedTuple):
    """All dashboard views, computed from a single snapshot of the buffers."""

    conditions: DataFrame
    trend_series: DataFrame
    window_report: DataFrame
    counters: DataFrame


class Dashboard(StreamJob):
    """Builds all four views from one subscription and one buffer table, so they are always consistent."""

    topics = TOPICS

    def __init__(
        self,
        folder: Folder,
        comfort: Comfort = HEN_COMFORT_THRESHOLDS,
        max_readings: int = READING_BUFFER_SIZE,
        max_updates: int = UPDATE_BUFFER_SIZE,
    ):
        super().__init__(folder)
        self.comfort = comfort
        self.sizes = {RAW_TOPIC: max_readings, AGGREGATE_TOPIC: max_updates}
        self.buffers = VersionedTable(
            folder / "buffers",
            f"topic STRING, {POSITION_DDL}, city STRING, {MEASURES_DDL}, observed_at STRING, "
            f"window_start TIMESTAMP, {WINDOW_VALUES_DDL}",
        )

    def write(self, batch: DataFrame, label: str) -> None:
        buffered = self.buffers.read()

        def build_topic_buffer(topic: str, new_rows: DataFrame) -> DataFrame:
            combined = filter_by_topic(buffered, topic).unionByName(
                new_rows, allowMissingColumns=True
            )
            return get_latest_messages(
                combined.select(*buffered.columns), self.sizes[topic]
            ).withColumn("topic", F.lit(topic))

        readings = build_topic_buffer(RAW_TOPIC, decode_readings_with_value_city(batch))
        self.buffers.replace(
            readings.union(
                build_topic_buffer(
                    AGGREGATE_TOPIC, decode_updates(batch, for_display=True)
                )
            ),
            label,
        )

    def views(self) -> DashboardViews:
        buffered = self.buffers.read()
        readings = filter_by_topic(buffered, RAW_TOPIC).select(
            *POSITION_KEY, "city", *MEASURES, "observed_at"
        )
        is_raw = F.col("topic") == RAW_TOPIC
        counts = F.count_if(is_raw).alias("raw_readings"), F.count_if(~is_raw).alias(
            "aggregate_updates"
        )
        return DashboardViews(
            with_alerts(_get_latest_per_city(readings), self.comfort).drop(
                *POSITION_KEY
            ),
            _build_trend_series(with_observation_time(readings)),
            _build_window_report(filter_by_topic(buffered, AGGREGATE_TOPIC)),
            buffered.groupBy("city").agg(*counts),
        )

    def result(self) -> DataFrame:
        """Return an overview of each city's counters with its latest temperature and humidity."""
        views = self.views()
        latest = views.conditions.select(
            "city", "temperature_c", "humidity_pct", "observed_at"
        )
        return views.counters.join(latest, "city", "left")


def _build_trend_series(readings: DataFrame) -> DataFrame:
    """Unpivot to one row per reading and metric, for cities with at least two readings to plot."""
    return (
        readings.withColumn("held", F.count("*").over(Window.partitionBy("city")))
        .filter("held > 1")
        .unpivot(
            ["city", *POSITION_KEY, "observed_at"],
            list(MAIN_MEASURES),
            "metric",
            "metric_value",
        )
        .select("city", *POSITION_KEY, "metric", "observed_at", "metric_value")
    )


def _build_window_report(updates: DataFrame) -> DataFrame:
    """Return the final result of each window among the buffered updates."""
    return get_final_updates(
        updates.filter("window_start IS NOT NULL"), ARRIVAL_ORDER
    ).select(*WINDOW_KEY, *WINDOW_VALUES)


def _get_latest_per_city(readings: DataFrame) -> DataFrame:
    return get_max_row_per_group(readings, ["city"], ARRIVAL_ORDER)
