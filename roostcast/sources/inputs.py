"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` as a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roostcast.schemas import TABLE_SCHEMAS
from roostcast.sources.folders import Folder

SMALL_BYTES_PER_CORE = 8 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a combined fingerprint of the tables. A job that has already processed it has no new data to read."""
    return "-".join(
        Folder(spark, table_path(data_dir, name)).version() for name in names
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any extra partition columns."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def repartition_small_source(df: DataFrame, source: Folder, *keys: str) -> DataFrame:
    """Repartition a small source across all cores, since its few file splits would leave cores idle.

    Decoding JSON costs far more than shuffling it, so repartitioning first pays off. A large source is
    already read in parallel and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys)
        if source.size() < cores * SMALL_BYTES_PER_CORE
        else df
    )


def read_for_decoding(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of JSON text for parallel decoding; see ``repartition_small_source``."""
    return repartition_small_source(
        read_table(spark, data_dir, name), Folder(spark, table_path(data_dir, name))
    )
