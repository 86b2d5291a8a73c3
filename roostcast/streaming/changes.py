"""Streaming jobs that deduplicate observations and detect changes in coop status.

Both use arrival order across all topic partitions, since a city's readings can span several partitions.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import to_micros, utc_date
from roostcast.functions.comfort import HEN_COMFORT_THRESHOLDS, Comfort
from roostcast.operators.latest import get_max_row_per_group, least_first
from roostcast.operators.messages import (
    decode_readings_with_value_city,
    with_observation_time,
)
from roostcast.operators.observations import OBSERVATION_KEY
from roostcast.operators.running import with_previous
from roostcast.schemas import (
    ARRIVAL_ORDER,
    MEASURES_DDL,
    MEASURES,
    POSITION_KEY,
    POSITION_DDL,
)
from roostcast.sources.folders import Folder, cached
from roostcast.sources.tables import AppendTable, VersionedTable
from roostcast.streaming.job import StreamJob

MAX_IDLE_BATCHES = 6


class _ArrivalOrderedJob(StreamJob):
    """Appends changes detected in readings to ``output``, allowing for partitions that advance at different rates.

    A reading is buffered until every known partition has reached its offset, for at most ``patience``
    batches. This bounds both the buffer size and the delay that a lagging partition can cause.
    Set ``patience`` to 0 for a source that advances all partitions together.
    """

    needs_arrival_order = True

    def __init__(
        self, folder: Folder, reading_schema: str, output: AppendTable, patience: int
    ):
        super().__init__(folder)
        self.output, self.patience = output, patience
        self.reached = VersionedTable(folder / "reached", POSITION_DDL)
        self.queue = VersionedTable(
            folder / "queue", f"{reading_schema}, waited INT, due BOOLEAN"
        )

    @abstractmethod
    def news(self, readings: DataFrame) -> DataFrame:
        """Return the output rows for readings that come after all those reflected in the saved state."""

    @abstractmethod
    def remember(self, output_df: DataFrame, label: str) -> None:
        """Persist the state that later readings are compared against."""

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(batch) as readings:
            self.output.append(
                self.news(self._due(readings, label) if self.patience else readings),
                label,
            )
        # Update the state last, so a replay that still has to write the output sees the previous state.
        self.remember(self.output.read(label), label)

    def result(self) -> DataFrame:
        """Return the output plus provisional rows for buffered readings, assuming no earlier reading arrives."""
        output_df = self.output.read()
        return (
            output_df.unionByName(self.news(self._queued(due=False)))
            if self.patience
            else output_df
        )

    def _due(self, readings: DataFrame, label: str) -> DataFrame:
        offsets = readings.select(*POSITION_KEY).union(self.reached.read())
        self.reached.replace(
            offsets.groupBy("partition_no").agg(
                F.max("msg_offset").alias("msg_offset")
            ),
            label,
        )
        offset_watermark = self.reached.read().agg(F.min("msg_offset")).first()[0]
        buffered = (
            self.queue.read()
            .filter("NOT due")
            .withColumn("waited", F.col("waited") + 1)
            .drop("due")
        )
        due = (F.col("msg_offset") <= F.lit(offset_watermark)) | (
            F.col("waited") >= self.patience
        )
        self.queue.replace(
            buffered.unionByName(readings.withColumn("waited", F.lit(0))).withColumn(
                "due", due
            ),
            label,
        )
        return self._queued(due=True)

    def _queued(self, due: bool) -> DataFrame:
        return self.queue.read().filter(F.col("due") == due).drop("waited", "due")


class NewObservations(_ArrivalOrderedJob):
    """Deduplicates observations, appending the first reading of each and dropping later ones, including revisions.

    Seen keys are stored in a state table by day, and each batch reads only the days it contains. With ``grace``,
    observations that lag the latest one by more than that period are evicted from state and no longer emitted.
    """

    def __init__(
        self,
        folder: Folder,
        grace: timedelta | None = None,
        patience: int = MAX_IDLE_BATCHES,
    ):
        schema = f"city STRING, observed_at TIMESTAMP, {POSITION_DDL}, {MEASURES_DDL}"
        super().__init__(
            folder, schema, AppendTable(folder / "observations", schema), patience
        )
        self.grace = grace
        self.seen = VersionedTable(
            folder / "seen",
            "city STRING, observed_at TIMESTAMP, day DATE",
            partition_by=None if grace else "day",
            combine=lambda df: df,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        readings = with_observation_time(decode_readings_with_value_city(messages))
        return readings.filter("observed_at IS NOT NULL").select(
            *OBSERVATION_KEY, *POSITION_KEY, *MEASURES
        )

    def news(self, readings: DataFrame) -> DataFrame:
        seen_keys = self.seen.read()
        days = [
            day
            for (day,) in readings.select(utc_date("observed_at")).distinct().collect()
        ]
        deduped_df = get_max_row_per_group(
            self._within_grace(readings, seen_keys),
            OBSERVATION_KEY,
            [*map(least_first, ARRIVAL_ORDER)],
        )
        return deduped_df.join(
            seen_keys.filter(F.col("day").isin(days)), list(OBSERVATION_KEY), "anti"
        )

    def remember(self, output_df: DataFrame, label: str) -> None:
        new_keys = output_df.select(
            *OBSERVATION_KEY, utc_date("observed_at").alias("day")
        )
        if self.grace:
            all_keys = new_keys.union(self.seen.read())
            self.seen.replace(self._within_grace(all_keys, all_keys), label)
        else:
            self.seen.upsert(new_keys, label)

    def _within_grace(self, df: DataFrame, seen_keys: DataFrame) -> DataFrame:
        max_ts = (
            seen_keys.agg(F.max(F.unix_micros("observed_at"))).first()[0]
            if self.grace
            else None
        )
        return (
            df
            if max_ts is None
            else df.filter(
                F.unix_micros("observed_at") >= max_ts - to_micros(self.grace)
            )
        )


class StatusChanges(_ArrivalOrderedJob):
    """Appends an alert for a city's first reading and for every later reading that changes its status."""

    def __init__(
        self,
        folder: Folder,
        thresholds: Comfort = HEN_COMFORT_THRESHOLDS,
        patience: int = MAX_IDLE_BATCHES,
    ):
        reading_schema = (
            f"{POSITION_DDL}, city STRING, record_ts TIMESTAMP, temperature_c DOUBLE"
        )
        alerts = AppendTable(
            folder / "alerts",
            f"{reading_schema}, previous_status STRING, status STRING",
        )
        super().__init__(folder, reading_schema, alerts, patience)
        self.comfort = thresholds
        # The later batch takes precedence, even over a reading from a partition with higher offsets.
        self.statuses = VersionedTable(
            folder / "statuses",
            f"{POSITION_DDL}, city STRING, status STRING, turn INT",
            combine=lambda df: get_max_row_per_group(
                df, ["city"], ["turn", *ARRIVAL_ORDER]
            ),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode_readings_with_value_city(messages, ["temperature_c"]).filter(
            "temperature_c IS NOT NULL"
        )

    def news(self, readings: DataFrame) -> DataFrame:
        status_df = readings.withColumn(
            "status", self.comfort.status(F.col("temperature_c"))
        )
        lagged_df = with_previous(
            status_df, ["city"], ARRIVAL_ORDER, "status", earlier=self.statuses.read()
        )
        return lagged_df.filter("NOT status <=> previous_status")

    def remember(self, output_df: DataFrame, label: str) -> None:
        """Upsert each city's latest status change as its current status."""
        changes = output_df.select(
            *POSITION_KEY,
            "city",
            "status",
            F.lit(self.statuses.last_number()).alias("turn"),
        )
        self.statuses.upsert(self.statuses.combine(changes), label)
