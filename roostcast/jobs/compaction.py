"""Compaction of the raw lake's small JSON files into a typed Parquet table partitioned by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import utc_date
from roostcast.operators.lake import decode_raw_lines, filter_valid_hour_partitions
from roostcast.operators.messages import filter_by_topic
from roostcast.schemas import RAW_TOPIC, READING_SCHEMA, READING_FIELDS
from roostcast.sources.folders import Folder, cached
from roostcast.sources.tables import VersionedTable


class CompactedLake:
    """The raw lake as typed ``readings`` and quarantined ``rejects``, both partitioned by ``lake_date``."""

    def __init__(self, folder: Folder):
        self.readings = VersionedTable(
            folder / "readings",
            f"{READING_SCHEMA}, lake_date DATE",
            partition_by="lake_date",
        )
        self.rejects = VersionedTable(
            folder / "rejects",
            "dir_hour STRING, file_name STRING, json_text STRING, lake_date DATE",
            partition_by="lake_date",
        )

    def compact(self, lines_df: DataFrame) -> None:
        """Overwrite each date partition present in ``lines_df``, which must contain all lines for those dates."""
        dated_df = _raw_lines_with_lake_date(lines_df)
        partition_dates = [
            row.lake_date for row in dated_df.select("lake_date").distinct().collect()
        ]
        decoded_df = decode_raw_lines(dated_df).withColumn(
            "json_text", F.expr("IF(readable, NULL, json_text)")
        )
        with cached(decoded_df) as cached_df:
            self.readings.replace(
                cached_df.filter("readable").select(*READING_FIELDS, "lake_date"),
                partitions=partition_dates,
            )
            rejected_df = cached_df.filter("NOT readable").select(
                "dir_hour", "file_name", "json_text", "lake_date"
            )
            self.rejects.replace(rejected_df, partitions=partition_dates)

    def account(self, lines_df: DataFrame) -> DataFrame:
        """Return a reconciliation report of lines read, written and rejected for each date in ``lines_df``."""
        source_stats_df = (
            _raw_lines_with_lake_date(lines_df)
            .groupBy("lake_date")
            .agg(
                F.count_distinct("dir_hour", "file_name").alias("source_files"),
                F.count("*").alias("lines_read"),
            )
        )
        rejected_stats_df = (
            self.rejects.read()
            .groupBy("lake_date")
            .agg(F.count("*").alias("lines_rejected"))
        )
        written_stats_df = (
            self.readings.read()
            .groupBy("lake_date")
            .agg(
                F.count("*").alias("rows_written"),
                F.count_distinct("city").alias("cities"),
                F.avg("temperature_c").alias("avg_temperature"),
            )
        )
        report_df = source_stats_df.join(rejected_stats_df, "lake_date", "left").join(
            written_stats_df, "lake_date", "left"
        )
        return report_df.fillna(0, ["lines_rejected", "rows_written", "cities"])


def _raw_lines_with_lake_date(lines_df: DataFrame) -> DataFrame:
    return filter_valid_hour_partitions(
        filter_by_topic(lines_df, RAW_TOPIC)
    ).withColumn("lake_date", utc_date("folder_hour"))
