"""Spark session setup for the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without this, a duplicate key inside a field's value would make the whole message fail to parse.
JSON_OPTIONS = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_OPTIONS = {
    **JSON_OPTIONS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike the legacy INT96, this type has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression takes longer than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "roostcast",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session. Memory, shuffle partitions and the state store are configured per deployment."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_OPTIONS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Apply any options not already set on the session, and unset them on exit."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, options[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
