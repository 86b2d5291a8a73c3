"""Replay an archive to streaming jobs in bounded offset ranges, oldest first."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.schemas import MESSAGE_SCHEMA
from roostcast.sources.folders import Folder
from roostcast.sources.topics import MessageSource
from roostcast.streaming.backlog import messages_per_range, write_ranges
from roostcast.streaming.job import start_batches


@dataclass(frozen=True)
class ArchiveReplay:
    """Stages an archive's new messages by offset range in ``folder``, since archive files are unordered.

    Each iteration then releases one range and yields a source of all ranges released so far for jobs to
    catch up on. No batch is larger than a range, and an interrupted run resumes from the range it had reached.
    """

    archive: MessageSource
    folder: Folder
    topics: Sequence[str]
    min_steps: int = 1

    def __iter__(self) -> Iterator[Self]:
        for staged_dir, target_dir in self._waiting():
            if target_dir.exists():
                staged_dir.move_missing_into(target_dir)
        if self._released.glob("*"):
            yield self
        new_messages = self.archive.stream(self.topics, in_order=True)
        start_batches(
            new_messages, self._lay_out, self.folder / "checkpoint", every=None
        ).awaitTermination()
        for staged_dir, target_dir in self._waiting():
            if not target_dir.exists():
                staged_dir.move_to(target_dir)
                yield self

    def stream(self, topics: Sequence[str], in_order: bool = True) -> DataFrame:
        released = self.folder.spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            self._released.path, recursiveFileLookup=True
        )
        return released.filter(F.col("topic").isin(*topics))

    @property
    def _released(self) -> Folder:
        return (self.folder / "released").create()

    def _waiting(self) -> Iterator[tuple[Folder, Folder]]:
        """Yield each staged range's directory and its release destination, oldest first."""
        for staged_dir in self.folder.glob("waiting/batch=*/step=*"):
            yield staged_dir, self._released / f"{staged_dir.parent.name}-{staged_dir.name}".replace(
                "=", "-"
            )

    def _lay_out(self, messages: DataFrame, label: str) -> None:
        def stage_ranges(path: str) -> None:
            num_ranges = -(-messages.count() // messages_per_range(self.folder.spark))
            write_ranges(messages, max(self.min_steps, num_ranges), path)

        (self.folder / "waiting" / f"batch={label}").write_once(stage_ranges)
