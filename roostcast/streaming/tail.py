"""A consumer that starts each topic from a timestamp instead of the earliest offset."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.operators.messages import filter_by_topic
from roostcast.schemas import MESSAGE_SCHEMA
from roostcast.sources.folders import Folder
from roostcast.sources.tables import AppendTable, VersionedTable, empty_dataframe
from roostcast.streaming.job import StreamJob

TOPIC_PARTITION_KEY = ["topic", "partition_no"]


class Tail(StreamJob):
    """Consumes each topic partition from its first message at or after the topic's start time.

    All subsequent messages are delivered, including late ones with older timestamps. A partition's start
    offset is saved once found, so it still applies after a restart even if the start time has changed.
    """

    needs_arrival_order = True

    def __init__(self, folder: Folder, start_times: Mapping[str, datetime]):
        super().__init__(folder)
        self.join_at = start_times
        self.topics = tuple(start_times)
        self.delivered = {
            topic: AppendTable(folder / "delivered" / topic, MESSAGE_SCHEMA)
            for topic in start_times
        }
        self.starts = VersionedTable(
            folder / "starts",
            "topic STRING, partition_no INT, start_offset BIGINT, joined_at TIMESTAMP",
        )

    def write(self, batch: DataFrame, label: str) -> None:
        start_time_map = F.create_map(
            *(F.lit(part) for entry in self.join_at.items() for part in entry)
        )
        candidates = (
            batch.withColumn("joined_at", start_time_map[F.col("topic")])
            .filter("record_ts >= joined_at")
            .selectExpr(*TOPIC_PARTITION_KEY, "msg_offset AS start_offset", "joined_at")
        )
        start_offsets = (
            candidates.unionByName(self.starts.read())
            .groupBy(*TOPIC_PARTITION_KEY)
            .agg(
                F.min("start_offset").alias("start_offset"),
                F.min_by("joined_at", "start_offset").alias("joined_at"),
            )
        )
        self.starts.replace(start_offsets, label)
        consumed = (
            batch.join(self.starts.read(), TOPIC_PARTITION_KEY)
            .filter("msg_offset >= start_offset")
            .select(*batch.columns)
        )
        for topic, table in self.delivered.items():
            table.append(filter_by_topic(consumed, topic), label)

    def result(self) -> DataFrame:
        """Return each started partition's offset range, message count and count of messages predating its start time."""
        messages = empty_dataframe(self.folder.spark, MESSAGE_SCHEMA)
        for table in self.delivered.values():
            messages = messages.unionByName(table.read())
        return (
            messages.join(self.starts.read(), TOPIC_PARTITION_KEY)
            .groupBy(*TOPIC_PARTITION_KEY, "start_offset")
            .agg(
                F.max("msg_offset").alias("last_offset"),
                F.count("*").alias("messages"),
                F.expr("count_if(record_ts < joined_at)").alias("older_messages"),
            )
        )
