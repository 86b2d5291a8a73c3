"""Recovery jobs that rebuild the lake from the store and repair the store from the lake. Both are safe to retry."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions import wire
from roostcast.functions.clock import utc_date, to_utc_timestamp_ntz
from roostcast.functions.lake_hours import (
    FIRST_YEAR,
    PARTITION_COLUMNS,
    LAST_YEAR,
    hour_partition_values,
)
from roostcast.functions.measures import finite_or_null
from roostcast.operators import validation
from roostcast.operators.lake import (
    filter_valid_hour_partitions,
    decode_lake_readings,
    decode_lake_updates,
)
from roostcast.operators.messages import encode_updates
from roostcast.operators.observations import OBSERVATION_KEY
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    NUMERIC_FIELDS,
    RAW_TOPIC,
    READING_FIELDS,
    STORED_READING_SCHEMA,
)
from roostcast.sources.folders import Folder, materialize
from roostcast.sources.lake import Lake
from roostcast.sources.store import READINGS, Store
from roostcast.sources.tables import AppendTable, VersionedTable

# Repaired rows get negative ids, descending from zero. The loader's ids are positive or below this bound.
MIN_REPAIR_ID = -(2**62)


class LakeRebuild:
    """Writes each stored row to its ingestion-hour lake partition, or to ``set_aside`` if it has no valid one."""

    def __init__(self, folder: Folder, lake: Lake):
        self.lake = lake
        self.set_aside = VersionedTable(
            folder / "set_aside", "topic STRING, id BIGINT, temperature DOUBLE"
        )

    def run(self, readings: DataFrame, updates: DataFrame) -> None:
        """Backfill missing lines, even after a partial run. The lake should contain only lines from these inputs."""
        rows_by_topic = {
            RAW_TOPIC: _encode_stored_readings(readings),
            AGGREGATE_TOPIC: _encode_stored_updates(updates),
        }
        has_partition = F.coalesce(
            F.year(utc_date("ingested_at")).between(FIRST_YEAR, LAST_YEAR), F.lit(False)
        )
        for topic, rows in rows_by_topic.items():
            lines = rows.filter(has_partition).withColumn(
                "json_text", F.col("msg_value").cast("string")
            )
            self.lake.land_missing(
                topic, lines.withColumns(hour_partition_values("ingested_at"))
            )
        quarantined = (
            rows.filter(~has_partition).select(
                F.lit(topic).alias("topic"), "id", "temperature"
            )
            for topic, rows in rows_by_topic.items()
        )
        self.set_aside.replace(reduce(DataFrame.union, quarantined))

    def account(self) -> DataFrame:
        """Return the row count and mean temperature per topic and hour partition, including ``set_aside`` rows."""
        hour = F.format_string("%s-%s-%sT%s", *PARTITION_COLUMNS)
        readings = decode_lake_readings(
            self.lake.lines(RAW_TOPIC), ["temperature_c"]
        ).select("topic", hour, "temperature_c")
        updates = decode_lake_updates(self.lake.lines(AGGREGATE_TOPIC)).select(
            "topic", hour, "avg_temperature"
        )
        quarantined = self.set_aside.read().selectExpr(
            "topic", "'set_aside' AS folder", "temperature"
        )
        aggregates = F.count("*").alias("row_count"), F.avg("temperature").alias(
            "avg_temp"
        )
        return (
            quarantined.union(readings)
            .union(updates)
            .groupBy("topic", "folder")
            .agg(*aggregates)
        )


class StoreRepair:
    """Backfills the store's missing observations from the raw lake and quarantines invalid lines in ``rejects``."""

    def __init__(self, folder: Folder, store: Store):
        self.store = store
        self.planned = AppendTable(folder / "planned", STORED_READING_SCHEMA)
        self.rejects = VersionedTable(
            folder / "rejects", "file_name STRING, json_text STRING, reason STRING"
        )

    def run(self, lines: DataFrame) -> None:
        messages = filter_valid_hour_partitions(lines).withColumn(
            "msg_value", F.col("json_text").cast("binary")
        )
        rejected_text = "IF(reason IS NULL, NULL, json_text) AS json_text"
        validated = validation.check_readings(messages).selectExpr(
            "file_name", rejected_text, "reason", *READING_FIELDS
        )
        validated = materialize(validated, "checked-lines")
        self.rejects.replace(
            validated.filter("reason IS NOT NULL").drop(*READING_FIELDS)
        )

        self._store_planned()
        stored = self.store.read(READINGS)
        min_id = (
            stored.filter(F.col("id") > MIN_REPAIR_ID)
            .agg(F.least(F.min("id"), F.lit(0)))
            .first()[0]
        )
        missing = validation.filter_accepted(validated).join(
            stored, list(OBSERVATION_KEY), "anti"
        )
        new_id = min_id - 1 - F.monotonically_increasing_id()
        self.planned.append(
            missing.select(new_id.alias("id"), *READING_FIELDS), uuid4().hex
        )
        self._store_planned()

    def repaired(self) -> DataFrame:
        """Return the rows in the store that were added by repairs."""
        return self.store.read(READINGS).join(self.planned.read(), "id", "semi")

    def _store_planned(self) -> None:
        """Append the staged rows to the store. Staging lets a retry complete a partially written observation."""
        for label in self.planned.labels():
            rows = self.planned.read(label).withColumn(
                "ingested_at", F.current_timestamp()
            )
            self.store.append(READINGS, rows, label)


def _encode_stored_readings(readings: DataFrame) -> DataFrame:
    numeric_cols = (finite_or_null(name).alias(name) for name in NUMERIC_FIELDS)
    observed_at = F.date_format(
        to_utc_timestamp_ntz("observed_at"), "yyyy-MM-dd'T'HH:mm:ss"
    ).alias("observed_at")
    msg_value = wire.encode_json_value("city", *numeric_cols, observed_at).alias(
        "msg_value"
    )
    return readings.select(
        "id",
        "ingested_at",
        finite_or_null("temperature_c").alias("temperature"),
        msg_value,
    )


def _encode_stored_updates(updates: DataFrame) -> DataFrame:
    with_temperature = updates.withColumn(
        "temperature", finite_or_null("avg_temperature")
    )
    return encode_updates(with_temperature, keep=["id", "ingested_at", "temperature"])
