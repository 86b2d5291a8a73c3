"""Incrementally maintained hourly statistics per city."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.clock import HOUR, floor_time, from_micros, to_micros, utc_date
from roostcast.functions.measures import finite_or_null
from roostcast.operators.windows import (
    TOTALS_DDL,
    contribution_columns,
    mean_from_totals,
    summed_totals,
)
from roostcast.schemas import MAIN_MEASURES
from roostcast.sources.folders import Folder
from roostcast.sources.tables import VersionedTable

ID_LOWER_SENTINEL = -(2**63) - 1


class HourlyStats:
    """Stores sums, counts and min/max values, so late readings update their hour without a full rebuild.

    Each load covers a range of ingestion times, plus a range of ids for readings with a null ``ingested_at``.
    Both high-water marks are stored in the label of the table version that the load writes, so data and
    progress are committed atomically.
    """

    def __init__(self, folder: Folder):
        self.table = VersionedTable(
            folder,
            f"city STRING, hour_start TIMESTAMP, {TOTALS_DDL}, min_temp DOUBLE, max_temp DOUBLE, "
            "first_load TIMESTAMP, last_load TIMESTAMP, day DATE",
            partition_by="day",
            combine=_merge_hourly_stats,
        )

    def loaded_until(self) -> datetime | None:
        """Return the exclusive ingestion-time high-water mark, or None before the first load."""
        return self._progress()[0]

    def refresh(self, readings: DataFrame, until: datetime | None = None) -> None:
        """Merge the readings ingested since the last load and before ``until`` (default: all new readings).

        Readings with a null ``ingested_at`` are tracked by id and picked up by the first load after they
        arrive. With concurrent writers, pass an ``until`` by which all their inserts have committed.
        """
        start, loaded_id = self._progress()
        ingested_at = F.col("ingested_at")
        undated_id = F.when(ingested_at.isNull(), F.col("id"))
        max_micros, max_id = readings.agg(
            F.max(F.unix_micros(ingested_at)), F.max(undated_id)
        ).first()
        end = max(filter(None, [start, until or from_micros((max_micros or 0) + 1)]))
        max_id = loaded_id if max_id is None else max(max_id, loaded_id)
        if (end, max_id) == (start, loaded_id):
            return

        is_new = (
            (ingested_at >= start) & (ingested_at < end) if start else ingested_at < end
        )
        if max_id > loaded_id:
            is_new |= ingested_at.isNull() & F.col("id").between(loaded_id + 1, max_id)
        rows = (
            readings.filter(is_new)
            .withColumns(
                {measure: finite_or_null(measure) for measure in MAIN_MEASURES}
            )
            .select(
                "city",
                floor_time("observed_at", HOUR).alias("hour_start"),
                utc_date("observed_at").alias("day"),
                *contribution_columns(),
                *(
                    F.col("temperature_c").alias(name)
                    for name in ("min_temp", "max_temp")
                ),
                *(F.lit(end).alias(name) for name in ("first_load", "last_load")),
            )
        )
        # The initial load covers the full history, so it is repartitioned by day; incremental loads are small.
        write = self.table.upsert if start else self.table.replace
        write(_merge_hourly_stats(rows), f"{to_micros(end)}_{max_id}")

    def read(self, since: datetime) -> DataFrame:
        """Return the statistics, with each hour's ``merge_action`` from loads past the ingestion time ``since``."""
        merge_action = (
            F.when(F.col("last_load") <= since, "kept")
            .when(F.col("first_load") > since, "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            "city",
            "hour_start",
            "readings",
            mean_from_totals("temperature_c").alias("avg_temp"),
            "min_temp",
            "max_temp",
            mean_from_totals("humidity_pct").alias("avg_humidity"),
            mean_from_totals("wind_speed_kmh").alias("avg_wind"),
            merge_action.alias("merge_action"),
        )

    def _progress(self) -> tuple[datetime | None, int]:
        labels = self.table.labels()
        if not labels:
            return None, ID_LOWER_SENTINEL
        until, max_id = map(int, labels[-1].split("_"))
        return from_micros(until), max_id


def _merge_hourly_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city", "hour_start", "day").agg(
        *summed_totals(),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
