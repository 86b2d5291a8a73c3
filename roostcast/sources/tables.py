"""Output tables with idempotent writes.

Every write carries a label, such as the name of a micro-batch. A table skips labels that it has
already committed, so a job can safely replay its last batch after a crash.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from roostcast.sources.folders import Folder

logger = logging.getLogger(__name__)

# Each task commits its own files. An object store committer configured by the deployment takes precedence.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT none.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS none) LIMIT 0"
    )


@dataclass(frozen=True)
class PartitionedFiles:
    """An append-only table partitioned by ``keys``, written directly by Spark tasks. Supports one writer at a time.

    No folder is renamed and only tasks touch data files, so this suits object stores. Readers may see
    a partially written batch, but never duplicate rows.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]
    format: str = "parquet"
    compression: str | None = None

    def add(self, df: DataFrame, prefix: str = "part") -> None:
        """Append rows to the table, in files whose names begin with ``prefix``."""
        writer = df.write.options(**TASK_COMMIT_OPTIONS).option(
            "mapreduce.output.basename", prefix
        )
        if self.compression:
            writer = writer.option("compression", self.compression)
        writer.save(self.folder.path, self.format, "append", list(self.keys))

    def append(
        self,
        df: DataFrame,
        label: str,
        prepare: Callable[[DataFrame, DataFrame | None], DataFrame],
    ) -> None:
        """Append a batch idempotently.

        ``prepare`` takes the batch and any rows written by an interrupted attempt, and returns the rows left to write.
        """
        label_hash = sha256(label.encode()).hexdigest()[:20]
        start_marker = self.folder / "_batches" / label_hash
        existing_df = None
        if (start_marker / "done").exists():
            return
        if start_marker.exists():
            partitions = df.select(*self.keys).distinct().collect()
            patterns = [
                "/".join(f"{key}={partition[key]}" for key in self.keys)
                for partition in partitions
            ]
            existing_df = self.read(patterns, pathGlobFilter=f"part-{label_hash}-*")
        start_marker.create()
        self.add(prepare(df, existing_df), f"part-{label_hash}")
        (start_marker / "done").create()

    def read(
        self, patterns: Sequence[str] | None = None, **options: str
    ) -> DataFrame | None:
        """Read the matching partitions (all by default) without listing the others. Return None if none match."""
        patterns = [f"{self.keys[0]}=*"] if patterns is None else patterns
        paths = [
            folder.path for pattern in patterns for folder in self.folder.glob(pattern)
        ]
        reader = self.folder.spark.read.options(basePath=self.folder.path, **options)
        return reader.load(paths, self.format, self.schema) if paths else None


class AppendTable:
    """An append-only table with one folder per write, readable by any Parquet reader."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder.create()
        self.schema = schema

    def append(self, df: DataFrame, label: str) -> bool:
        """Append the rows unless ``label`` is already committed. Return whether they were written."""
        return self._batch(label).write_once(df.write.parquet)

    def labels(self) -> list[str]:
        return [
            batch.name.removeprefix("batch=") for batch in self.folder.glob("batch=*")
        ]

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose ``keys`` are not yet in the table."""
        return df.join(self.read(), list(keys), "anti") if self.labels() else df

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole table, or only the rows written under ``label``."""
        source = self.folder if label is None else self._batch(label)
        return self.folder.spark.read.schema(self.schema).parquet(
            source.path, recursiveFileLookup=True
        )

    def _batch(self, label: str) -> Folder:
        return self.folder / f"batch={label}"


class Quarantine(AppendTable):
    """A table of rejected rows, each with a ``reason``. Each write logs its row counts by reason."""

    def append(
        self, df: DataFrame, label: str, counts: dict[str, int] | None = None
    ) -> bool:
        """Append rejected rows. Pass precomputed ``counts`` by reason to avoid reading the rows back."""
        written = super().append(df, label)
        if written and counts is None:
            counts = dict(self.read(label).groupBy("reason").count().collect())
        if written and counts:
            logger.warning("Set aside in %s: %s", self.folder.path, counts)
        return written


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @classmethod
    def of(cls, folder: Folder) -> "_Version":
        number, kind, label = folder.name.removeprefix("version=").split("-", 2)
        return cls(int(number), kind, label)

    @property
    def name(self) -> str:
        return f"version={self.number:010d}-{self.kind}-{self.label}"


class VersionedTable:
    """A merge-on-read table. Each write adds a version folder, so a failed write cannot corrupt existing data.

    ``replace`` overwrites whole partitions. ``upsert`` writes only the changed rows, so its cost scales with
    the batch rather than the table. Readers merge those rows using ``combine``, a schema-preserving reduction
    that must not depend on how its input was split. After ``max_upserts`` upserts, the affected partitions
    are compacted. Supports one writer at a time.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_by: str | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_upserts: int = 32,
    ):
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self.combine = combine
        self.max_upserts = max_upserts
        self._written: set[_Version] = set()

    def labels(self) -> list[str]:
        """Return the labels of the stored versions, oldest first. Only the table's writer may call this."""
        return [version.label for version in self._committed()]

    def last_number(self) -> int:
        """Return the latest version number, which increases with every write. Only the table's writer may call this."""
        return max((version.number for version in self._committed()), default=0)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        partitions: Sequence[date] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        The listed ``partitions`` are overwritten even if ``df`` has no rows for them, which empties them. Set
        ``gathered`` to skip the shuffle when the rows are already clustered by partition.
        """
        versions, label = self._committed(), label or uuid4().hex
        if all(version.label != label for version in versions):
            self._commit(df, "full", label, versions, partitions, gathered)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert changed rows, which must already be reduced with ``combine``."""
        versions = self._committed()
        if any(version.label == label for version in versions):
            return
        versions.append(self._commit(df, "changes", label, versions))
        recent_upserts = [
            version
            for version in versions[-self.max_upserts :]
            if version.kind == "changes"
        ]
        if len(recent_upserts) == self.max_upserts and (uncompacted := self._live()[1]):
            self._commit(self.combine(self._scan(uncompacted)), "full", label, versions)

    def read(self) -> DataFrame:
        compacted, uncompacted = self._live()
        if not uncompacted:
            return self._scan(compacted)
        merged_df = self.combine(self._scan(uncompacted))
        return self._scan(compacted).unionByName(merged_df) if compacted else merged_df

    def superseded(self) -> list[Folder]:
        """Return the version folders that new readers no longer need, for a retention job to expire."""
        return [
            self.folder / version.name for version in self._superseded(self._versions())
        ]

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        history: list[_Version],
        partitions: Sequence[date] = (),
        gathered: bool = False,
    ) -> _Version:
        # Expire only versions superseded before this write. Active readers may still need the ones it supersedes.
        expired = (
            self._written.intersection(self._superseded(history))
            if self._written and kind == "full"
            else ()
        )
        version = _Version(history[-1].number + 1 if history else 1, kind, label)
        writer = df.write
        if self.partition_by:
            output_df = (
                df.hint("rebalance", self.partition_by)
                if kind == "full" and not gathered
                else df
            )
            writer = output_df.write.partitionBy(self.partition_by)

        def write_version(path: str) -> None:
            writer.parquet(path)
            for partition in partitions:
                (
                    Folder(self.folder.spark, path) / f"{self.partition_by}={partition}"
                ).create()

        (self.folder / version.name).write_once(write_version)
        self._written.add(version)
        for expired_version in expired:
            (self.folder / expired_version.name).remove()
            self._written.remove(expired_version)
        return version

    def _committed(self) -> list[_Version]:
        versions = self._versions()
        if versions and versions[-1] not in self._written:
            (self.folder / versions[-1].name).finish_rename()
        return versions

    def _versions(self) -> list[_Version]:
        return [_Version.of(folder) for folder in self.folder.glob("version=*")]

    def _live(self) -> tuple[list[Folder], list[Folder]]:
        """Return the active folders, split into those that hold a complete partition and those that need merging."""
        folders_by_partition = defaultdict(list)
        for folder in self.folder.glob(
            f"version=*/{self.partition_by}=*" if self.partition_by else "version=*"
        ):
            history = folders_by_partition[folder.name if self.partition_by else None]
            if self._version_of(folder).kind == "full":
                history.clear()
            history.append(folder)
        compacted, uncompacted = [], []
        for history in folders_by_partition.values():
            (compacted if len(history) == 1 else uncompacted).extend(history)
        return compacted, uncompacted

    def _superseded(self, versions: list[_Version]) -> list[_Version]:
        active_versions = {
            self._version_of(folder) for folders in self._live() for folder in folders
        }
        return [version for version in versions[:-1] if version not in active_versions]

    def _version_of(self, folder: Folder) -> _Version:
        return _Version.of(folder.parent if self.partition_by else folder)

    def _scan(self, folders: list[Folder]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).drop("version")


def replace_table(folder: Folder, df: DataFrame) -> DataFrame:
    """Overwrite a table with ``df`` and return its new contents."""
    table = VersionedTable(folder, df.schema.toDDL())
    table.replace(df)
    return table.read()


def replace_day_partitions(
    folder: Folder, df: DataFrame, day: Column, gathered: bool = False
) -> DataFrame:
    """Overwrite the ``day`` partitions present in ``df`` and return the whole table."""
    dated_df = df.withColumn("day", day)
    table = VersionedTable(folder, dated_df.schema.toDDL(), partition_by="day")
    table.replace(dated_df, gathered=gathered)
    return table.read().drop("day")


def export_csv(df: DataFrame, output_dir: Folder, name: str) -> Folder:
    """Write ``df`` as CSV with a header to a new folder under ``output_dir``, preserving row order."""
    target = output_dir / f"{name}-{uuid4().hex}"
    target.write_once(
        df.write.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timeZone="UTC",
        ).csv
    )
    return target
