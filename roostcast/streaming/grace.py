"""Windowed averages with bounded state and a record of every reading dropped as late."""

from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import DAY, floor_time, to_micros
from roostcast.operators.messages import decode_readings_with_key_city
from roostcast.operators.running import MAX, with_running_totals
from roostcast.operators.windows import (
    TOTALS_DDL,
    WINDOW_KEY,
    WINDOW_SIZE,
    to_window_contributions,
    summed_totals,
    window_from_totals,
)
from roostcast.schemas import MAIN_MEASURES_DDL, POSITION_KEY, POSITION_DDL
from roostcast.sources.folders import Folder, cached
from roostcast.sources.tables import AppendTable, VersionedTable
from roostcast.streaming.job import StreamJob

# A window's partial aggregate for one topic partition.
PARTIAL_WINDOW_SCHEMA = (
    f"partition_no INT, city STRING, window_start TIMESTAMP, {TOTALS_DDL}"
)
DROPPED_READING_SCHEMA = (
    f"{POSITION_DDL}, record_ts TIMESTAMP, city STRING, {MAIN_MEASURES_DDL}"
)


class GraceWindows(StreamJob):
    """Closes a window once its topic partition has seen a reading ``grace`` or more past the window's end.

    Spark's watermark is unsuitable: it is global across partitions, advances only between batches, and
    silently drops late rows. This job tracks stream time (the maximum event time seen) per partition,
    updates it on every reading, and writes readings for closed windows to ``dropped``. Every
    ``eviction_interval`` batches, starting with the first of a run, closed windows are evicted from state
    to an append-only table; other batches only upsert their own rows.
    """

    needs_arrival_order = True

    def __init__(
        self,
        folder: Folder,
        size: timedelta = WINDOW_SIZE,
        grace: timedelta = DAY,
        eviction_interval: int = 30,
    ):
        super().__init__(folder)
        self.size = size
        self.grace = grace
        self.release_every = eviction_interval
        self.clocks = VersionedTable(
            folder / "clocks",
            "partition_no INT, before_batch TIMESTAMP, clock TIMESTAMP",
        )
        self.open = VersionedTable(
            folder / "open", PARTIAL_WINDOW_SCHEMA, combine=_merge_partial_totals
        )
        self.closed = AppendTable(folder / "closed", PARTIAL_WINDOW_SCHEMA)
        self.dropped = AppendTable(folder / "dropped", DROPPED_READING_SCHEMA)
        self._batches = count()

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode_readings_with_key_city(messages)

    def write(self, batch: DataFrame, label: str) -> None:
        if label in self.open.labels():
            return
        with cached(batch) as readings:
            stream_times = self._advance_clocks(readings, label)
            self.dropped.append(
                readings.join(
                    self._too_late(readings, stream_times), list(POSITION_KEY), "semi"
                ),
                label,
            )
            accepted = readings.join(
                self.dropped.read(label), list(POSITION_KEY), "anti"
            )
            contributions = to_window_contributions(
                accepted, self.size, keep=["partition_no"]
            )
            if next(self._batches) % self.release_every:
                self.open.upsert(_merge_partial_totals(contributions), label)
            else:
                self._release(
                    _merge_partial_totals(contributions.unionByName(self.open.read())),
                    stream_times,
                    label,
                )

    def result(self) -> DataFrame:
        """Return all open and closed windows, each with its count of dropped late readings."""
        late_readings = self.dropped.read().select(
            "city",
            floor_time("record_ts", self.size).alias("window_start"),
            F.lit(True).alias("dropped"),
        )
        return (
            self.closed.read()
            .unionByName(self.open.read())
            .unionByName(late_readings, allowMissingColumns=True)
            .groupBy(*WINDOW_KEY)
            .agg(*summed_totals(), F.count("dropped").alias("dropped_count"))
            .select(*window_from_totals(self.size), "dropped_count")
        )

    def _advance_clocks(self, readings: DataFrame, label: str) -> DataFrame:
        """Save and return each partition's stream time before and after the batch. A replay needs both."""
        previous = self.clocks.read().withColumn("before_batch", F.col("clock"))
        event_times = readings.selectExpr(
            "partition_no", "record_ts AS clock"
        ).unionByName(previous, allowMissingColumns=True)
        max_exprs = (F.max(name).alias(name) for name in ("before_batch", "clock"))
        self.clocks.replace(event_times.groupBy("partition_no").agg(*max_exprs), label)
        return self.clocks.read()

    def _too_late(self, readings: DataFrame, stream_times: DataFrame) -> DataFrame:
        previous = stream_times.selectExpr("partition_no", "before_batch AS record_ts")
        event_times = readings.select(*POSITION_KEY, "record_ts")
        running_max_df = with_running_totals(
            event_times, ["partition_no"], ["msg_offset"], {"record_ts": MAX}, previous
        )
        return running_max_df.filter(
            self._closed_at("running_record_ts", floor_time("record_ts", self.size))
        )

    def _release(self, shares: DataFrame, stream_times: DataFrame, label: str) -> None:
        is_closed = self._closed_at("clock", F.col("window_start"))
        with cached(shares.join(stream_times, "partition_no")) as windows:
            self.closed.append(windows.filter(is_closed).select(*shares.columns), label)
            self.open.replace(windows.filter(~is_closed).select(*shares.columns), label)

    def _closed_at(self, stream_time_col: str, window_start: Column) -> Column:
        return F.unix_micros(stream_time_col) - F.unix_micros(
            window_start
        ) >= to_micros(self.size + self.grace)


def _merge_partial_totals(shares: DataFrame) -> DataFrame:
    return shares.groupBy("partition_no", *WINDOW_KEY).agg(*summed_totals())
