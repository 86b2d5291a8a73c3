"""Shared base for streaming jobs: one folder for the checkpoint and outputs, and replayable micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roostcast.functions.clock import format_interval
from roostcast.schemas import RAW_TOPIC
from roostcast.session import JSON_OPTIONS, temporary_defaults
from roostcast.sources.folders import Folder, cached
from roostcast.sources.topics import MessageSource

REFRESH_INTERVAL = timedelta(seconds=10)


class StreamJob(ABC):
    """A streaming query over one or more topics that resumes from the checkpoint in its folder.

    After a restart, Spark may replay the last batch to ``write`` with the same rows and label. The label is
    an idempotency key: sinks skip labels they have already written, so no data is lost or duplicated.
    """

    topics: Sequence[str] = (RAW_TOPIC,)
    output_mode = "append"
    # Whether the result depends on batches being processed in message arrival order.
    needs_arrival_order = False

    def __init__(self, folder: Folder):
        self.folder = folder

    def transform(self, messages: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return messages

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the output of ``transform``."""

    def start(
        self, source: MessageSource, every: timedelta | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If None, process the available messages and stop."""
        stream = self.transform(
            source.stream(self.topics, in_order=self.needs_arrival_order)
        )
        return start_batches(
            stream, self.write, self.folder / "checkpoint", every, self.output_mode
        )

    def catch_up(self, source: MessageSource) -> Self:
        """Process all available messages, then stop."""
        self.start(source, every=None).awaitTermination()
        return self


def with_optional_watermark(
    df: DataFrame, event_time_col: str, grace: timedelta | None
) -> DataFrame:
    """Add a watermark with delay ``grace`` so Spark can evict state and drop late rows. None disables it."""
    return (
        df
        if grace is None
        else df.withWatermark(event_time_col, format_interval(grace))
    )


def start_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: Folder,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` with a unique label."""
    # Batch IDs reset with a new checkpoint, so labels also include a writer ID stored in the checkpoint.
    existing_markers = checkpoint.glob("writer-*")
    writer_marker = (
        existing_markers[0]
        if existing_markers
        else (checkpoint / f"writer-{uuid4().hex[:12]}").create()
    )
    may_replay_state = bool(existing_markers) and output_mode != "append"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_replay_state
        label = f"{writer_marker.name.removeprefix('writer-')}-{batch_id:010d}"
        if may_replay_state:
            # Spark commits state only when a batch is computed, so force evaluation even if the sinks skip it.
            with cached(batch):
                batch.count()
                write_batch(batch, label)
            may_replay_state = False
        else:
            write_batch(batch, label)

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    with temporary_defaults(stream.sparkSession, _stream_defaults(stream.sparkSession)):
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return overridable streaming defaults, with one state store partition per core instead of Spark's 200."""
    return {
        **JSON_OPTIONS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
