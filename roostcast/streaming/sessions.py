"""Sessionize messages by inactivity gap to show when each station's producer was running."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import MINUTE, time_bucket_index, utc_date
from roostcast.operators.messages import decode_message_keys
from roostcast.operators.runs import instant_span_columns, find_runs
from roostcast.sources.folders import Folder
from roostcast.sources.tables import VersionedTable
from roostcast.streaming.job import StreamJob


class PollSessions(StreamJob):
    """Stores one activity span per city and ``max_gap``-sized time bucket, and merges the spans into sessions.

    Messages in the same bucket always share a session, so they aggregate to one row regardless of when they
    arrive. Spark's session windows would either drop late messages or re-emit every session in each batch,
    and they shuffle all of a high-volume city's rows to a single task.
    """

    def __init__(self, folder: Folder, max_gap: timedelta = 30 * MINUTE):
        super().__init__(folder)
        self.max_gap = max_gap
        self.spans = VersionedTable(
            folder / "spans",
            "city STRING, started_at TIMESTAMP, ended_at TIMESTAMP, messages BIGINT, day DATE",
            partition_by="day",
            combine=self._one_per_slot,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode_message_keys(messages)

    def write(self, batch: DataFrame, label: str) -> None:
        day = utc_date("record_ts").alias("day")
        spans = batch.select(
            day, "city", *instant_span_columns("record_ts"), F.lit(1).alias("messages")
        )
        self.spans.upsert(self._one_per_slot(spans), label)

    def result(self) -> DataFrame:
        sessions = find_runs(
            self.spans.read().drop("day"),
            ["city"],
            {"messages": F.sum},
            max_gap=self.max_gap,
        )
        return sessions.withColumnsRenamed(
            {"started_at": "session_start", "ended_at": "session_end"}
        )

    def _one_per_slot(self, spans: DataFrame) -> DataFrame:
        return (
            spans.groupBy(
                "day",
                "city",
                time_bucket_index("started_at", self.max_gap).alias("slot"),
            )
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("messages").alias("messages"),
            )
            .drop("slot")
        )
