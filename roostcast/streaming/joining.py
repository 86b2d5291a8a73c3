"""Kafka-style starting offsets for a file-based log: consume from the latest offset or from a timestamp."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roostcast.sources.topics import MessageSource
from roostcast.streaming.job import REFRESH_INTERVAL, StreamJob
from roostcast.streaming.tail import TOPIC_PARTITION_KEY

SKIPPED_OFFSETS_SCHEMA = "topic STRING, partition_no INT, last_skipped BIGINT"


@dataclass(frozen=True)
class StartingOffsetsJob:
    """Starts a job from the position given by ``at``: 'earliest', 'latest' or a timestamp.

    The skipped offsets are saved on the first start and take precedence over ``at`` on a restart.
    """

    job: StreamJob
    at: str | datetime = "earliest"

    def start(
        self, source: MessageSource, every: timedelta | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        offsets_dir = self.job.folder / "skipped"
        if self.at != "earliest" and not (self.job.folder / "checkpoint").exists():
            start_condition = (
                F.lit(False) if self.at == "latest" else F.col("record_ts") >= self.at
            )
            offsets_dir.write_once(
                find_last_skipped_offsets(
                    source.read(self.job.topics), start_condition
                ).write.parquet
            )
        if offsets_dir.exists():
            source = _OffsetFilteredSource(
                source,
                offsets_dir.spark.read.schema(SKIPPED_OFFSETS_SCHEMA).parquet(
                    offsets_dir.path
                ),
            )
        return self.job.start(source, every)


def find_last_skipped_offsets(
    messages: DataFrame, start_condition: Column
) -> DataFrame:
    """Return the offset just before each topic partition's first match, or its last offset if nothing matches."""
    start_offset = F.min(F.when(start_condition, F.col("msg_offset")))
    return messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.coalesce(start_offset - 1, F.max("msg_offset")).alias("last_skipped")
    )


def drop_skipped_messages(messages: DataFrame, skipped_offsets: DataFrame) -> DataFrame:
    joined = messages.join(skipped_offsets, TOPIC_PARTITION_KEY, "left")
    return joined.filter("last_skipped IS NULL OR msg_offset > last_skipped").select(
        *messages.columns
    )


@dataclass(frozen=True)
class _OffsetFilteredSource:
    log: MessageSource
    skipped: DataFrame

    def stream(self, topics: Sequence[str], in_order: bool = True) -> DataFrame:
        return drop_skipped_messages(self.log.stream(topics, in_order), self.skipped)
