"""Backlog processing for file-based logs in bounded offset ranges, for jobs that require arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostcast.schemas import MESSAGE_SCHEMA
from roostcast.sources import topics as logs
from roostcast.streaming.job import StreamJob


def messages_per_range(spark: SparkSession) -> int:
    return logs.BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism


def write_ranges(messages: DataFrame, num_ranges: int, path: str) -> None:
    """Write up to ``num_ranges`` similarly sized ``step=<number>`` partitions, whose names sort in offset order."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    upper_bounds = (
        quantiles
        and messages.agg(
            F.percentile_approx("msg_offset", quantiles, 100 * num_ranges)
        ).first()[0]
    )
    bounds_below = F.filter(
        F.lit(upper_bounds or []).cast("array<long>"),
        lambda bound: bound < F.col("msg_offset"),
    )
    messages.withColumn(
        "step", F.lpad(F.size(bounds_below), 10, "0")
    ).write.partitionBy("step").parquet(path)


class OffsetRangeJob(StreamJob):
    """Runs a ``job`` that requires arrival order on a file-based log, which delivers all new files in one batch.

    An oversized batch is split into offset ranges that are passed to the job one at a time, each with its own
    label. Completed ranges are recorded in the checkpoint, so a restart replays at most one.
    """

    needs_arrival_order = True

    def __init__(self, job: StreamJob):
        super().__init__(job.folder)
        self.job, self.topics = job, job.topics
        self._notes = job.folder / "checkpoint" / "ranges"

    def write(self, batch: DataFrame, label: str) -> None:
        num_ranges = -(-batch.count() // self._range_size())
        if num_ranges <= 1:
            self._deliver(batch, label)
        elif not (self._notes / label).exists():
            self._work_off(batch, num_ranges, label)

    def _work_off(self, backlog: DataFrame, num_ranges: int, label: str) -> None:
        staging_dir = self.folder / "backlog" / label
        newly_written = staging_dir.write_once(
            lambda path: write_ranges(backlog, num_ranges, path)
        )
        for index, range_dir in enumerate(staging_dir.glob("step=*")):
            marker = self._notes / f"{label}-{index:010d}"
            if not marker.exists():
                self._deliver(
                    backlog.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(
                        range_dir.path
                    ),
                    marker.name,
                )
                marker.create()
        (self._notes / label).create()
        if newly_written:
            staging_dir.remove()

    def _deliver(self, messages: DataFrame, label: str) -> None:
        self.job.write(self.job.transform(messages), label)

    def _range_size(self) -> int:
        """Return the number of messages per range.

        The first batch persists this value, so a batch replayed on a resized cluster keeps its labels.
        """
        markers = self._notes.glob("size-*") or [
            (self._notes / f"size-{messages_per_range(self.folder.spark)}").create()
        ]
        return int(markers[0].name.removeprefix("size-"))


def with_bounded_batches(job: StreamJob) -> StreamJob:
    """Wrap a job that requires arrival order to bound its batches on a file-based log.

    Other jobs are returned unchanged, since Spark already bounds their batches.
    """
    return OffsetRangeJob(job) if job.needs_arrival_order else job
