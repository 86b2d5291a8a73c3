"""Tables with one current row per key, seeded from the store and upserted from a topic.

A batch writes only its own rows. Each row includes the columns used to resolve conflicts on its key, so
the result is independent of batch boundaries and replays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import utc_date
from roostcast.operators import validation
from roostcast.operators.changelog import get_final_updates
from roostcast.operators.latest import get_max_row_per_group, least_first
from roostcast.operators.messages import decode_updates
from roostcast.operators.observations import OBSERVATION_KEY, deduplicate_readings
from roostcast.operators.windows import WINDOW_KEY
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    ARRIVAL_ORDER,
    MEASURES_DDL,
    MEASURES,
    POSITION_KEY,
    POSITION_DDL,
    WINDOW_VALUES_DDL,
    WINDOW_VALUES,
)
from roostcast.sources.folders import Folder, cached
from roostcast.sources.tables import Quarantine, VersionedTable
from roostcast.streaming.job import StreamJob


class _UpsertJob(StreamJob):
    """Maintains a table keyed by city and time, keeping the row that ranks highest by ``precedence``.

    Rows seeded from the store have a null partition and offset.
    """

    def __init__(
        self, folder: Folder, time: str, values_ddl: str, precedence: list[str | Column]
    ):
        super().__init__(folder)
        self.time = time
        self.table = VersionedTable(
            folder / "table",
            f"city STRING, {time} TIMESTAMP, {values_ddl}, {POSITION_DDL}, was_stored BOOLEAN, day DATE",
            partition_by="day",
            combine=lambda df: get_max_row_per_group(
                df, ["city", time, "day"], precedence, was_stored=F.max("was_stored")
            ),
        )

    def result(self) -> DataFrame:
        """Return the table with a ``merge_action`` column: 'kept' from the store, 'updated' or 'inserted'."""
        action_sql = "CASE WHEN msg_offset IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END"
        return (
            self.table.read()
            .withColumn("merge_action", F.expr(action_sql))
            .drop(*POSITION_KEY, "was_stored", "day")
        )

    def _start_from(self, stored_df: DataFrame, gathered: bool = False) -> None:
        seed_df = stored_df.withColumns(
            {"was_stored": F.lit(True), "day": utc_date(self.time)}
        )
        self.table.replace(seed_df, gathered=gathered)

    def _merge(self, df: DataFrame, label: str) -> None:
        changes = df.withColumns(
            {"was_stored": F.lit(False), "day": utc_date(self.time)}
        )
        self.table.upsert(self.table.combine(changes), label)


class FinalWindows(_UpsertJob):
    """Keeps the update with the highest reading count per city and window, breaking ties by earliest arrival."""

    topics = (AGGREGATE_TOPIC,)

    def __init__(self, folder: Folder):
        precedence = [
            "reading_count",
            F.col("msg_offset").isNull(),
            *map(least_first, ARRIVAL_ORDER),
        ]
        super().__init__(folder, "window_start", WINDOW_VALUES_DDL, precedence)

    def seed(self, stored_updates: DataFrame) -> None:
        """Seed the table from the store's final window results, unless it already exists."""
        if not self.table.labels():
            final_updates = get_final_updates(
                stored_updates.select("id", *WINDOW_KEY, *WINDOW_VALUES)
            )
            self._start_from(final_updates.drop("id", "updates"))

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            decode_updates(messages)
            .filter("window_start IS NOT NULL")
            .drop("window_end")
        )

    def write(self, batch: DataFrame, label: str) -> None:
        self._merge(batch, label)


class CurrentObservations(_UpsertJob):
    """Keeps one row per city and observation time. The last reading to arrive overwrites all measures."""

    def __init__(self, folder: Folder):
        super().__init__(folder, "observed_at", MEASURES_DDL, list(ARRIVAL_ORDER))
        self.rejects = Quarantine(
            folder / "rejects", validation.REJECTED_MESSAGE_SCHEMA
        )

    def seed(self, stored_readings: DataFrame) -> None:
        """Seed the table from the store's deduplicated readings, unless it already exists."""
        if not self.table.labels():
            self._start_from(
                deduplicate_readings(stored_readings).select(
                    *OBSERVATION_KEY, *MEASURES
                ),
                gathered=True,
            )

    def transform(self, messages: DataFrame) -> DataFrame:
        return validation.project_for_caching(
            validation.check_observations(messages), *OBSERVATION_KEY, *MEASURES
        )

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(batch) as checked:
            self.rejects.append(validation.filter_rejected(checked), label)
            self._merge(
                validation.filter_accepted(checked).select(
                    *OBSERVATION_KEY, *MEASURES, *POSITION_KEY
                ),
                label,
            )
