"""Folder operations on any Hadoop-compatible file system, including the atomic write used by output tables."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roostcast.session import is_local_mode, temporary_defaults

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Lets adaptive query execution coalesce cached partitions instead of keeping one per shuffle partition.
CACHE_OPTIONS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


@dataclass(frozen=True)
class Folder:
    """A path together with the session whose Hadoop configuration resolves it."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0] or ".")

    def qualified(self) -> str:
        """Return the absolute path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def version(self) -> str:
        """Return a fingerprint of this file or folder that changes when data is added."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return f"{fs.getFileStatus(path).getModificationTime()}-{summary.getFileCount()}-{summary.getLength()}"

    def create(self) -> "Folder":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def glob(self, pattern: str) -> list["Folder"]:
        """Return the entries under this folder that match ``pattern``, sorted by path."""
        return sorted(self.glob_backwards(pattern), key=lambda entry: entry.path)

    def glob_backwards(self, pattern: str) -> Iterator["Folder"]:
        """Lazily yield matches in reverse order. Much faster than ``glob`` when only the last entries are needed."""
        fs, path = (self / pattern)._resolve()
        for status in reversed(fs.globStatus(path) or ()):
            yield Folder(self.spark, status.getPath().toString())

    def move_to(self, target: "Folder") -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def write_once(self, write_fn: Callable[[str], None]) -> bool:
        """Run ``write_fn`` on a hidden staging folder, then rename it to this path. No-op if already written.

        Renames are not atomic on object stores, which move files one by one. A marker is kept during the
        rename so that a retry completes an interrupted rename instead of treating it as committed.
        """
        self.finish_rename()
        if self.exists():
            return False
        staging = self.parent / f"_staging-{uuid4().hex}"
        write_fn(staging.path)
        marker = (self._rename_notes / staging.name).create()
        staging.move_to(self)
        marker.parent.remove()
        return True

    def finish_rename(self) -> None:
        """Complete a ``write_once`` that failed mid-rename. Only the folder's writer may call this."""
        for marker in self._rename_notes.glob("*"):
            (self.parent / marker.name).move_missing_into(self)

    @property
    def _rename_notes(self) -> "Folder":
        # Spark treats an underscore-prefixed name as hidden only if it contains no equals sign.
        return self.parent / f"_renaming-{self.name.replace('=', '-')}"

    def move_missing_into(self, target: "Folder") -> None:
        """Resume an interrupted move by recursively moving the entries missing from ``target``."""
        target.create()
        for entry in self.glob("[^_.]*"):
            destination = target / entry.name
            if destination.exists():
                entry.move_missing_into(destination)
            else:
                entry.move_to(destination)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    folder = (Folder(spark, shared_dir) / f"{prefix}-{uuid4().hex}").create()
    folder.remove_at_exit()
    return folder


def resolve_work_folder(
    spark: SparkSession, work_dir: str | None, job_name: str
) -> Folder:
    """Return a job's output and checkpoint folder: under ``work_dir`` if set, otherwise a scratch folder."""
    return (
        Folder(spark, work_dir) / job_name
        if work_dir
        else create_scratch_folder(spark, job_name)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` across actions and unpersist on exit. Partitions on a lost executor are recomputed."""
    with temporary_defaults(rows.sparkSession, CACHE_OPTIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. This truncates lineage and survives executor loss."""
    table = create_scratch_folder(rows.sparkSession, prefix) / "rows"
    rows.write.parquet(table.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table.path)
