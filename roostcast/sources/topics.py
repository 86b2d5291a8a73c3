"""Message logs backed by Kafka, or by folders of Parquet files when no broker is available.

All of them return messages in ``schemas.MESSAGE_SCHEMA``, so jobs can consume them interchangeably.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from roostcast.functions.clock import to_micros
from roostcast.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from roostcast.sources.folders import Folder
from roostcast.sources.inputs import repartition_small_source, table_path

SEGMENT_DIGITS = 10
# Process a backlog in batches of about this size, so each fits in memory and progress is checkpointed.
BATCH_MESSAGES_PER_CORE = 2_000_000
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024


class MessageSource(Protocol):
    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read all messages currently in the topics."""

    def stream(self, topics: Sequence[str], in_order: bool = True) -> DataFrame:
        """Subscribe to the topics as one stream. ``in_order`` preserves per-partition offset order across batches."""


class MessageLog(MessageSource, Protocol):
    def publish(
        self, topic: str, messages: DataFrame, label: str, order: Sequence[str] = ()
    ) -> None:
        """Publish rows of ``msg_key``, ``msg_value`` and ``record_ts``, blocking until all are delivered.

        Messages with the same key are ordered by the ``order`` columns, if given.
        """


@dataclass(frozen=True)
class KafkaLog:
    """Topics on a Kafka cluster, with at-least-once publishing. Requires Spark's Kafka connector.

    ``start`` is the starting position for a consumer without a checkpoint: 'earliest', 'latest' or a timestamp.
    """

    spark: SparkSession
    servers: str
    api_key: str | None = None
    api_secret: str | None = field(default=None, repr=False)
    start: str | datetime = "earliest"

    def connection_options(self) -> dict[str, str]:
        """Return the broker connection options, with SASL authentication only if both key and secret are set."""
        options = {"kafka.bootstrap.servers": self.servers}
        if self.api_key and self.api_secret:
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={_quote(self.api_key)} password={_quote(self.api_secret)};"
            )
        return options

    def read_options(self, topics: Sequence[str]) -> dict[str, str]:
        # minPartitions splits the offset range of a hot topic partition across several tasks.
        num_tasks = self.spark.sparkContext.defaultParallelism
        return {
            **self.connection_options(),
            "subscribe": ",".join(topics),
            "minPartitions": str(num_tasks),
        }

    def stream_options(self, topics: Sequence[str]) -> dict[str, str]:
        options = self.read_options(topics)
        if isinstance(self.start, datetime):
            options["startingTimestamp"] = str(to_micros(self.start) // 1000)
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = self.start
        options["maxOffsetsPerTrigger"] = str(
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return options

    def read(self, topics: Sequence[str]) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").load(**self.read_options(topics))
        )

    def stream(self, topics: Sequence[str], in_order: bool = True) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").load(**self.stream_options(topics))
        )

    def publish(
        self, topic: str, messages: DataFrame, label: str, order: Sequence[str] = ()
    ) -> None:
        writer = to_kafka_records(messages, order).write.format("kafka").mode("append")
        writer.save(topic=topic, **self.connection_options())


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS record_ts",
    )


def to_kafka_records(messages: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Convert messages to rows for the Kafka sink, which sets its own timestamp.

    Kafka preserves order only within a single producer task.
    """
    if order:
        messages = messages.repartition("msg_key").sortWithinPartitions(*order)
    return messages.selectExpr("msg_key AS key", "msg_value AS value")


@dataclass(frozen=True)
class FolderLog:
    """Topics stored as folders, with one segment per published batch. Supports one publisher per topic at a time.

    Publishing is exactly-once: segments appear atomically, and labels that were already published are skipped.
    """

    folder: Folder
    partitions: int = 24

    def read(self, topics: Sequence[str]) -> DataFrame:
        return self.folder.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self._pattern(topics), recursiveFileLookup=True
        )

    def stream(self, topics: Sequence[str], in_order: bool = True) -> DataFrame:
        return _file_stream(self.folder.spark, in_order).parquet(
            self._pattern(topics), recursiveFileLookup=True
        )

    def publish(
        self, topic: str, messages: DataFrame, label: str, order: Sequence[str] = ()
    ) -> None:
        topic_dir = self.folder / topic
        if existing_segments := topic_dir.glob(
            f"segment-{'?' * SEGMENT_DIGITS}-{label}"
        ):
            existing_segments[0].finish_rename()
            return
        segment_number, base_offset = self._end(topic_dir)
        segment_df = _with_sequence_numbers(messages, order).select(
            F.lit(topic).alias("topic"),
            F.pmod(F.hash("msg_key"), self.partitions).alias("partition_no"),
            (F.col("place") + base_offset).alias("msg_offset"),
            "msg_key",
            "msg_value",
            "record_ts",
        )
        (topic_dir / f"segment-{segment_number:0{SEGMENT_DIGITS}d}-{label}").write_once(
            segment_df.write.parquet
        )

    def _end(self, topic_dir: Folder) -> tuple[int, int]:
        """Return the next segment's number and base offset."""
        next_number = 0
        for segment in topic_dir.glob_backwards("segment-*"):
            next_number = max(next_number, int(segment.name.split("-")[1]) + 1)
            max_offset = (
                self.folder.spark.read.schema(MESSAGE_SCHEMA)
                .parquet(segment.path)
                .agg(F.max("msg_offset"))
                .first()[0]
            )
            if max_offset is not None:
                return next_number, max_offset + 1
        return next_number, 0

    def _pattern(self, topics: Sequence[str]) -> str:
        names = ",".join((self.folder / topic).create().name for topic in topics)
        return (self.folder / f"{{{names}}}").path


@dataclass(frozen=True)
class ArchivedLog:
    """A read-only dump of a log, with all topics in a single Parquet file or folder."""

    table: Folder
    max_files_per_batch: int | None = None

    def read(self, topics: Sequence[str]) -> DataFrame:
        return self._subscribe(self._everything(), topics)

    def stream(self, topics: Sequence[str], in_order: bool = True) -> DataFrame:
        reader = _file_stream(self.table.spark, in_order, self.max_files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return self._subscribe(
            reader.parquet((self.table.parent / f"{{{self.table.name}}}").path), topics
        )

    def _everything(self) -> DataFrame:
        return self.table.spark.read.schema(MESSAGE_SCHEMA).parquet(self.table.path)

    def _subscribe(self, messages: DataFrame, topics: Sequence[str]) -> DataFrame:
        return repartition_small_source(
            messages.filter(F.col("topic").isin(*topics)), self.table, *ARRIVAL_ORDER
        )


def archived_log(spark: SparkSession, data_dir: str) -> ArchivedLog:
    """Return the archived log backed by the ``topic_messages`` input table."""
    return ArchivedLog(Folder(spark, table_path(data_dir, "topic_messages")))


def _file_stream(
    spark: SparkSession, in_order: bool, max_files: int | None = None
) -> DataStreamReader:
    """Build a file stream reader.

    Files are not discovered in offset order, so ``in_order`` reads all new files as a single batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if in_order:
        return reader
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def _with_sequence_numbers(messages: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, a unique sequence number that increases with ``order``.

    The sequence has gaps so that each task can number its rows independently.
    """
    task_id = F.spark_partition_id().cast("long")
    row_index = F.monotonically_increasing_id() % (1 << 33)
    if not order:
        # Interleaving requires an upper bound on the task count. A stateful batch has exactly this many tasks.
        num_tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return messages.coalesce(num_tasks).withColumn(
            "place", row_index * num_tasks + task_id
        )
    sorted_df = messages.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn("place", task_id * messages.count() + row_index)


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
