"""The data lake: message values stored as JSON Lines under ``topics/<topic>/year=/month=/day=/hour=``."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import DAY, EPOCH, HOUR
from roostcast.functions.lake_hours import (
    PARTITION_COLUMNS,
    PARTITION_KEYS,
    partition_hour_sql,
    hour_partition_values,
)
from roostcast.functions.wire import reading_body, update_body
from roostcast.schemas import AGGREGATE_TOPIC, LAKE_LINE_SCHEMA, RAW_TOPIC
from roostcast.session import temporary_defaults
from roostcast.sources.folders import Folder
from roostcast.sources.shards import aggregate_by_folder
from roostcast.sources.tables import PartitionedFiles, empty_dataframe

FILE_SCHEMA = "json_text STRING, " + ", ".join(
    f"{key} STRING" for key in PARTITION_KEYS
)

# A JSON line includes its field names, so it takes about this many times the memory of a typed reading.
LINE_WEIGHT = 4
# Adaptive query execution sizes tasks by compressed bytes. The default 64 MB expands to about 400 MB to sort.
BULK_OPTIONS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

# The catalog name of each topic's table, and the SQL that decodes its lines into the declared columns.
CATALOG_TABLES = {
    RAW_TOPIC: ("weather_raw", reading_body("json_text")),
    AGGREGATE_TOPIC: ("weather_aggregated", update_body("json_text")),
}


@dataclass(frozen=True)
class Lake:
    """A data lake under ``root``. Supports one writer per topic at a time.

    Backfills are written with ``bulk_compression``, since JSON repeats every field name on every line.
    Text readers detect the codec from the file extension, so compressed and plain files can share a partition.
    """

    root: Folder
    bulk_compression: str | None = "gzip"

    def topic_folder(self, topic: str) -> Folder:
        return self.root / "topics" / topic

    def files(self, topic: str) -> PartitionedFiles:
        return PartitionedFiles(
            self.topic_folder(topic), FILE_SCHEMA, PARTITION_KEYS, "text"
        )

    def land(self, topic: str, df: DataFrame, label: str) -> None:
        """Append each ``json_text`` to its ``record_ts`` hour partition, unless ``label`` was already written."""
        self.files(topic).append(
            _to_json_lines(df.withColumns(hour_partition_values("record_ts"))),
            label,
            _find_unwritten_lines,
        )

    def land_missing(self, topic: str, df: DataFrame) -> None:
        """Append the missing occurrences of each ``json_text`` to the partition given by its ``PARTITION_KEYS``.

        Progress is derived from the lines already in the lake, so reruns are idempotent and resume a failed write.
        """
        files = replace(self.files(topic), compression=self.bulk_compression)
        with temporary_defaults(df.sparkSession, BULK_OPTIONS):
            files.add(_find_unwritten_lines(_to_json_lines(df), files.read()))

    def restore(self, topic: str, lines: DataFrame) -> None:
        """Restore the archived lines (``schemas.LAKE_LINE_SCHEMA``) that are missing from a topic's partitions."""
        renames = dict(zip(PARTITION_COLUMNS, PARTITION_KEYS, strict=True))
        self.land_missing(
            topic, lines.filter(F.col("topic") == topic).withColumnsRenamed(renames)
        )

    def lines(self, topic: str) -> DataFrame:
        """Read all lines of a topic as ``schemas.LAKE_LINE_SCHEMA``."""
        return self._read(topic)

    def lines_between(self, topic: str, start: datetime, end: datetime) -> DataFrame:
        """Read the lines of the hourly partitions that start in ``[start, end)``.

        The paths are computed from the range, so the rest of the lake is neither listed nor read.
        """
        return self._read(topic, _hour_patterns(start, end))

    def project(
        self, topic: str, start: datetime, end: datetime, suffix: str = ""
    ) -> str:
        """Create temporary views over a topic's hourly partitions in ``[start, end)``, named as in ``register``.

        The views use glob patterns instead of catalog partitions. Each query lists only those hours, so it
        picks up newly written partitions and treats missing ones as empty.
        """
        name, body_sql = CATALOG_TABLES[topic]
        # Spark fails on a glob that matches nothing, so always include an empty placeholder folder.
        placeholder = (self.root / "empty").create().name
        hour_globs = (
            f"topics/{topic}/{pattern}" for pattern in _hour_patterns(start, end)
        )
        pattern = f"{self.root.qualified()}/{{{','.join([placeholder, *hour_globs])}}}".replace(
            "`", "``"
        )
        path_regex = "/".join(f"{key}=([^/]*)" for key in PARTITION_KEYS) + "/[^/]*$"
        key_exprs = (
            f"regexp_extract(_metadata.file_path, '{path_regex}', {n}) {key}"
            for n, key in enumerate(PARTITION_KEYS, 1)
        )
        lines_sql = (
            f"SELECT value AS json_text, {', '.join(key_exprs)} FROM text.`{pattern}`"
        )
        view = name + suffix
        self.root.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view}_lines AS {lines_sql}"
        )
        self.root.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {_build_typed_view_sql(f'{view}_lines', body_sql)}"
        )
        return view

    def register(self, topic: str, database: str) -> str:
        """Register a topic in the catalog and return its view name. Call again to discover new partitions.

        The external table ``<name>_lines`` holds the raw text and the view ``<name>`` exposes the typed columns.
        Spark's JSON source is avoided because it would lose quoted numbers, read only one spelling of a field name,
        and emit rows for malformed lines. Filters on year, month, day and hour prune partitions in both table and view.
        """
        spark = self.root.spark
        name, body_sql = CATALOG_TABLES[topic]
        view = f"{database}.{name}"
        table = f"{database}.{name}_lines"
        keys = ", ".join(PARTITION_KEYS)
        location = self.topic_folder(topic).create().qualified()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?",
            [(self.root / "catalog").qualified()],
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({FILE_SCHEMA}) USING text PARTITIONED BY ({keys}) LOCATION ?",
            [location],
        )
        registered_location = (
            spark.sql(f"DESCRIBE EXTENDED {table}")
            .filter("col_name = 'Location'")
            .first()
            .data_type
        )
        if Folder(spark, registered_location).qualified() != location:
            raise ValueError(
                f"{table} is already registered for {registered_location}, not for {location}"
            )
        spark.catalog.recoverPartitions(table)
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_build_typed_view_sql(table, body_sql)}"
        )
        return view

    def _read(self, topic: str, patterns: list[str] | None = None) -> DataFrame:
        if not (lines := self.files(topic).read(patterns)):
            return empty_dataframe(self.root.spark, LAKE_LINE_SCHEMA)
        return lines.select(
            "_metadata.file_name",
            F.lit(topic).alias("topic"),
            *(
                F.col(key).alias(column)
                for key, column in zip(PARTITION_KEYS, PARTITION_COLUMNS, strict=True)
            ),
            "json_text",
        )


def _build_typed_view_sql(lines: str, body_sql: str) -> str:
    keys = ", ".join(PARTITION_KEYS)
    return f"""SELECT body.*, {keys}
               FROM (SELECT {body_sql}, {keys} FROM {lines} WHERE {partition_hour_sql(*PARTITION_KEYS)} IS NOT NULL)
               WHERE body IS NOT NULL"""


def _hour_patterns(start: datetime, end: datetime) -> list[str]:
    """Build one glob pattern per day, matching the hourly partitions that start in ``[start, end)``."""
    patterns = []
    for epoch_day in range((start - EPOCH) // DAY, (end - EPOCH) // DAY + 1):
        day = EPOCH + epoch_day * DAY
        if hours := [
            f"{hour:02d}" for hour in range(24) if start <= day + hour * HOUR < end
        ]:
            patterns.append(
                f"year={day:%Y}/month={day:%m}/day={day:%d}/hour={{{','.join(hours)}}}"
            )
    return patterns


def _to_json_lines(df: DataFrame) -> DataFrame:
    # Tabs can safely replace line breaks: in JSON, both are whitespace between tokens and illegal inside a string.
    return df.selectExpr(
        r"replace(replace(json_text, '\r', '\t'), '\n', '\t') AS json_text",
        *PARTITION_KEYS,
    )


def _find_unwritten_lines(lines: DataFrame, landed: DataFrame | None) -> DataFrame:
    # Both branches shuffle once, keeping a small hourly partition together and splitting a large one across tasks.
    if not landed:
        return lines.hint("rebalance", *PARTITION_KEYS)
    signed_df = lines.withColumn("copies", F.lit(1)).unionByName(
        landed.withColumn("copies", F.lit(-1))
    )
    missing_count = F.sum("copies").alias("copies")
    diff_df = aggregate_by_folder(
        signed_df, PARTITION_KEYS, lines.columns, missing_count, weight=LINE_WEIGHT
    )
    return (
        diff_df.filter("copies > 0")
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .select(lines.columns)
    )
