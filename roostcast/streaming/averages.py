"""Windowed averages per city, kept up to date as readings arrive."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import HOUR, QUARTER_HOUR, utc_date
from roostcast.operators.changelog import get_final_updates
from roostcast.operators.latest import get_max_row_per_group
from roostcast.operators.messages import (
    decode_updates,
    encode_updates,
    decode_readings_with_key_city,
)
from roostcast.operators.windows import (
    TOTALS_DDL,
    WINDOW_KEY,
    WINDOW_SIZE,
    to_window_contributions,
    compute_running_averages,
    summed_totals,
    compute_window_averages,
)
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    ARRIVAL_ORDER,
    POSITION_DDL,
    UPDATE_FIELDS,
    WINDOW,
)
from roostcast.sources.folders import Folder, cached
from roostcast.sources.tables import AppendTable, VersionedTable
from roostcast.sources.topics import MessageLog
from roostcast.streaming.job import StreamJob, with_optional_watermark

Subscriber = Callable[[DataFrame, str], None]


class WindowPublisher(StreamJob):
    """Averages the raw topic over windows of message time and publishes the windows updated by each batch.

    By default, a reading updates its window no matter how late it arrives, so window state is kept indefinitely.
    With ``grace``, a watermark evicts older windows from the state store and drops their late readings.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        target: MessageLog,
        size: timedelta = WINDOW_SIZE,
        grace: timedelta | None = None,
    ):
        super().__init__(folder)
        self.target = target
        self.size = size
        self.grace = grace

    def transform(self, messages: DataFrame) -> DataFrame:
        readings = with_optional_watermark(
            decode_readings_with_key_city(messages), "record_ts", self.grace
        )
        return compute_window_averages(readings, size=self.size)

    def write(self, batch: DataFrame, label: str) -> None:
        self.target.publish(AGGREGATE_TOPIC, encode_updates(batch), label)

    def result(self) -> DataFrame:
        """Read the final result of each window from the aggregate topic."""
        # This job always writes the full key, so a key containing only a window means an empty city name.
        updates = decode_updates(
            self.target.read([AGGREGATE_TOPIC]), min_city_bytes=0, any_year=True
        )
        return get_final_updates(updates, ARRIVAL_ORDER).select("city", *UPDATE_FIELDS)


class MovingAverages(StreamJob):
    """Maintains a table of sliding-window averages, which stay populated for stations that poll infrequently.

    ``grace`` bounds the state as it does for ``WindowPublisher``.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        size: timedelta = HOUR,
        slide: timedelta = QUARTER_HOUR,
        grace: timedelta | None = None,
    ):
        super().__init__(folder)
        self.size = size
        self.slide = slide
        self.grace = grace
        self.table = VersionedTable(
            folder / "windows",
            f"{WINDOW}, day DATE",
            partition_by="day",
            combine=lambda df: get_max_row_per_group(
                df, ["day", *WINDOW_KEY], ["reading_count"]
            ),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        readings = with_optional_watermark(
            decode_readings_with_key_city(messages), "record_ts", self.grace
        )
        return compute_window_averages(readings, size=self.size, slide=self.slide)

    def write(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch.withColumn("day", utc_date("window_start")), label)

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


class UpdateFeed(StreamJob):
    """Emits a window's running averages after each reading, regardless of batch boundaries.

    Each batch of updates is appended to the feed table and then passed to the subscribers with its label.
    Delivery is at-least-once; subscribers can deduplicate by label.
    """

    needs_arrival_order = True

    def __init__(
        self,
        folder: Folder,
        subscribers: Sequence[Subscriber] = (),
        size: timedelta = WINDOW_SIZE,
    ):
        super().__init__(folder)
        self.subscribers, self.size = subscribers, size
        self.feed = AppendTable(folder / "feed", f"{POSITION_DDL}, {WINDOW}")
        self.totals = VersionedTable(
            folder / "totals",
            f"city STRING, window_start TIMESTAMP, {TOTALS_DDL}, day DATE",
            partition_by="day",
            combine=lambda df: df.groupBy("day", *WINDOW_KEY).agg(*summed_totals()),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode_readings_with_key_city(messages)

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(batch) as readings:
            deltas = to_window_contributions(readings, self.size).withColumn(
                "day", utc_date("window_start")
            )
            days = [row.day for row in deltas.select("day").distinct().collect()]
            previous_totals = (
                self.totals.read()
                .filter(F.col("day").isin(days))
                .join(deltas, list(WINDOW_KEY), "semi")
            )
            self.feed.append(
                compute_running_averages(readings, self.size, previous_totals), label
            )
            for subscriber in self.subscribers:
                subscriber(self.feed.read(label), label)
            self.totals.upsert(self.totals.combine(deltas), label)

    def result(self) -> DataFrame:
        return self.feed.read()
