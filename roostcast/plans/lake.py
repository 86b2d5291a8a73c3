"""Plans for loading, querying, compacting and reconciling the JSON data lake."""

from datetime import UTC, datetime
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from roostcast.functions.lake_hours import PARTITION_COLUMNS
from roostcast.jobs.compaction import CompactedLake
from roostcast.jobs.recovery import LakeRebuild, StoreRepair
from roostcast.operators import reconcile
from roostcast.operators.lake import (
    compute_hourly_coverage,
    filter_valid_hour_partitions,
    decode_lake_readings,
    decode_lake_updates,
    get_latest_readings,
    newest_first,
    with_window_timestamps,
)
from roostcast.operators.observations import OBSERVATION_KEY
from roostcast.plans import shared_sql as sql
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    RAW_TOPIC,
    READING_FIELDS,
    TOPICS,
    UPDATE_FIELDS,
)
from roostcast.sources.folders import Folder, materialize, resolve_work_folder
from roostcast.sources.inputs import read_for_decoding, read_table
from roostcast.sources.lake import Lake
from roostcast.sources.store import READINGS, ParquetStore
from roostcast.sources.tables import export_csv
from roostcast.sources.topics import archived_log
from roostcast.streaming.lake_sink import LakeSink

SCAN_START = datetime(2025, 3, 31, 21, tzinfo=UTC)
SCAN_END = datetime(2025, 4, 1, 4, tzinfo=UTC)
COVERAGE_START = datetime(2025, 3, 31, tzinfo=UTC)
COVERAGE_END = datetime(2025, 4, 3, tzinfo=UTC)

_FOLDER = """
    strftime(record_ts, '%Y') AS dir_year, strftime(record_ts, '%m') AS dir_month,
    strftime(record_ts, '%d') AS dir_day, strftime(record_ts, '%H') AS dir_hour"""


def land_raw_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the raw topic into hourly lake partitions and return the decoded readings."""
    lines = _land_topic(
        resolve_work_folder(spark, work_dir, "raw_lake_sink"), data_dir, RAW_TOPIC
    )
    return decode_lake_readings(lines).select(*PARTITION_COLUMNS, *READING_FIELDS)


LAND_RAW_LAKE_SQL = f"SELECT {_FOLDER}, {sql.READING_LIST} FROM {sql.RAW_MESSAGES} WHERE body IS NOT NULL"


def land_aggregate_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the aggregate topic into hourly lake partitions and return the decoded updates."""
    lines = _land_topic(
        resolve_work_folder(spark, work_dir, "aggregate_lake_sink"),
        data_dir,
        AGGREGATE_TOPIC,
    )
    return decode_lake_updates(lines).select(*PARTITION_COLUMNS, *UPDATE_FIELDS)


LAND_AGGREGATE_LAKE_SQL = f"""
    SELECT {_FOLDER}, {sql.integer(sql.upper_or_lower_field("window_start"))} AS window_start,
           {sql.integer(sql.upper_or_lower_field("window_end"))} AS window_end, {sql.AVERAGE_LIST}, reading_count
    FROM {sql.AGGREGATE_MESSAGES} WHERE body IS NOT NULL"""


def lake_latest_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register the raw lake in the catalog, then export and return its ten latest readings."""
    folder = resolve_work_folder(spark, work_dir, "lake_reports")
    latest = materialize(
        get_latest_readings(_register_lake_table(folder, data_dir, RAW_TOPIC)),
        "latest-readings",
    )
    export_csv(latest, folder / "results", "latest_readings")
    return latest


LAKE_LATEST_READINGS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY observed_at DESC NULLS LAST, city, temperature_c, humidity_pct,
                                        wind_speed_kmh))::INT AS row_no,
           city, temperature_c, humidity_pct, wind_speed_kmh, observed_at
    FROM {sql.RAW_LINES} WHERE body IS NOT NULL QUALIFY row_no <= 10"""


def lake_window_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register the aggregate lake in the catalog, then export and return all updates, latest window first."""
    folder = resolve_work_folder(spark, work_dir, "lake_reports")
    # A sort scans its input twice, so materialize first to decode the JSON only once.
    updates = materialize(
        with_window_timestamps(_register_lake_table(folder, data_dir, AGGREGATE_TOPIC)),
        "lake-updates",
    )
    history = newest_first(updates)
    export_csv(history, folder / "results", "window_history")
    return history


LAKE_WINDOW_HISTORY_SQL = f"""
    SELECT * REPLACE (date_trunc('second', {sql.millis_to_timestamp("window_start")}) AS window_start,
                      date_trunc('second', {sql.millis_to_timestamp("window_end")}) AS window_end)
    FROM {sql.LAKE_UPDATES} ORDER BY 1 DESC NULLS LAST"""


def lake_range_scan(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Read a range of hours from the raw lake using partition pruning."""
    lake = _restore_lake(
        resolve_work_folder(spark, work_dir, "lake_reports"), data_dir, RAW_TOPIC
    )
    lines = filter_valid_hour_partitions(lake.lines_between(RAW_TOPIC, start, end))
    return decode_lake_readings(lines).select("folder_hour", *READING_FIELDS)


LAKE_RANGE_SCAN_SQL = f"""
    SELECT folder_hour, {sql.READING_LIST} FROM {sql.RAW_LINES}
    WHERE body IS NOT NULL AND folder_hour >= '2025-03-31 21:00' AND folder_hour < '2025-04-01 04:00'"""


def lake_hour_coverage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: datetime = COVERAGE_START,
    end: datetime = COVERAGE_END,
) -> DataFrame:
    """Flag each topic's missing or unreadable hours in a time range, using partition projection."""
    folder = resolve_work_folder(spark, work_dir, "lake_reports")
    reports = []
    for topic in TOPICS:
        view = Lake(folder / "lake").project(
            topic, start, end, _sql_name_suffix(folder)
        )
        _restore_lake(folder, data_dir, topic)
        reports.append(
            compute_hourly_coverage(
                spark.table(f"{view}_lines"), start, end
            ).selectExpr(f"'{topic}' AS topic", "*")
        )
    return reduce(DataFrame.union, reports)


LAKE_HOUR_COVERAGE_SQL = f"""
    SELECT topic, folder_hour, count(json_text) AS line_count, line_count - count(body) AS unreadable,
           CASE WHEN line_count = 0 THEN 'missing' WHEN count(body) = 0 THEN 'unreadable' ELSE 'present' END AS status
    FROM (FROM unnest({list(TOPICS)}) topics(topic),
               range(TIMESTAMP '2025-03-31', TIMESTAMP '2025-04-03', INTERVAL 1 HOUR) hours(folder_hour))
    LEFT JOIN {sql.LAKE_LINES} USING (topic, folder_hour) GROUP BY topic, folder_hour"""


def rebuild_lake_from_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild both lake tables from the store, resuming any partial run, and return a row count audit."""
    folder = resolve_work_folder(spark, work_dir, "lake_rebuild")
    rebuild = LakeRebuild(folder, Lake(folder / "lake"))
    rebuild.run(
        read_table(spark, data_dir, "stored_readings"),
        read_table(spark, data_dir, "stored_aggregates"),
    )
    return rebuild.account()


REBUILD_LAKE_FROM_STORE_SQL = f"""
    SELECT topic, if(year(moment) BETWEEN 2024 AND 2030, strftime(moment, '%Y-%m-%dT%H'), 'set_aside') AS folder,
           count(*) AS row_count, avg({sql.finite_or_null("degrees")}) AS avg_temp
    FROM (SELECT 'weather-raw' AS topic, timezone('UTC', ingested_at) AS moment, temperature_c AS degrees
          FROM stored_readings
          UNION ALL SELECT 'weather-aggregated', timezone('UTC', ingested_at), avg_temperature FROM stored_aggregates)
    GROUP BY ALL"""


def repair_store_from_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the store with raw lake observations that the loader missed and return the inserted rows."""
    folder = resolve_work_folder(spark, work_dir, "store_repair")
    store = ParquetStore(folder / "store")
    store.add_missing(READINGS, read_table(spark, data_dir, READINGS.name))
    repair = StoreRepair(folder, store)
    repair.run(read_for_decoding(spark, data_dir, "lake_lines"))
    return repair.repaired().select(*READING_FIELDS)


REPAIR_STORE_FROM_LAKE_SQL = f"""
    SELECT city, latitude, longitude, {sql.MEASURE_LIST}, observed_time AS observed_at
    FROM (SELECT *, {sql.parse_local_time("observed_at")} AS observed_time FROM {sql.RAW_LINES} WHERE body IS NOT NULL) line
    WHERE CASE {sql.READING_REJECTION_CASES} END IS NULL
      AND NOT EXISTS (FROM {sql.READINGS} kept WHERE kept.city = line.city AND kept.observed_at = observed_time)"""


def compact_raw_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the raw lake into a typed Parquet table partitioned by day and return a row count audit."""
    compacted = CompactedLake(resolve_work_folder(spark, work_dir, "compacted_lake"))
    compacted.compact(read_for_decoding(spark, data_dir, "lake_lines"))
    return compacted.account(read_table(spark, data_dir, "lake_lines"))


COMPACT_RAW_LAKE_SQL = f"""
    SELECT folder_hour::DATE AS lake_date, count(DISTINCT (dir_hour, file_name)) AS source_files,
           count(*) AS lines_read, count(*) - count(body) AS lines_rejected, count(body) AS rows_written,
           count(DISTINCT city) AS cities, avg(temperature_c) AS avg_temperature
    FROM {sql.RAW_LINES} GROUP BY ALL"""


def reconcile_lake_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations whose row counts differ between the lake and the store."""
    readings = decode_lake_readings(
        filter_valid_hour_partitions(read_for_decoding(spark, data_dir, "lake_lines")),
        OBSERVATION_KEY,
    )
    return reconcile.compare_lake_with_store(
        readings, read_table(spark, data_dir, "stored_readings")
    )


RECONCILE_LAKE_WITH_STORE_SQL = f"""
    WITH lake AS (
        SELECT city, moment AS observed_at, true AS in_lake
        FROM (SELECT city, {sql.parse_local_time("observed_at")} AS moment FROM {sql.RAW_LINES})
        WHERE city IS NOT NULL AND moment IS NOT NULL)
    SELECT city, observed_at, count(in_lake) AS lake_rows, count(*) - lake_rows AS stored_rows,
           CASE WHEN stored_rows = 0 THEN 'lake_only' WHEN lake_rows = 0 THEN 'store_only'
                ELSE 'count_differs' END AS verdict
    FROM (FROM lake UNION ALL
          SELECT city, observed_at, NULL FROM {sql.READINGS}
          WHERE observed_at BETWEEN (SELECT min(observed_at) FROM lake) AND (SELECT max(observed_at) FROM lake))
    GROUP BY city, observed_at HAVING lake_rows != stored_rows"""


def lake_aggregate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the city missing from aggregate lake records by joining them to stored window updates."""
    updates = decode_lake_updates(
        filter_valid_hour_partitions(read_for_decoding(spark, data_dir, "lake_lines"))
    )
    return reconcile.recover_cities(
        updates, read_table(spark, data_dir, "stored_aggregates")
    )


LAKE_AGGREGATE_CITIES_SQL = f"""
    SELECT line.window_start, line.avg_temperature, line.avg_humidity, line.avg_wind_speed, line.reading_count,
           count(DISTINCT kept.city) AS candidates, CASE WHEN candidates = 1 THEN min(kept.city) END AS city
    FROM (SELECT *, row_number() OVER () AS line_no FROM {sql.LAKE_UPDATES}) line
    LEFT JOIN stored_aggregates kept
        ON epoch_us(kept.window_start) = line.window_start::HUGEINT * 1000 AND kept.city != 'unknown'
        AND kept.avg_temperature IS NOT DISTINCT FROM line.avg_temperature
        AND kept.avg_humidity IS NOT DISTINCT FROM line.avg_humidity
        AND kept.avg_wind_speed IS NOT DISTINCT FROM line.avg_wind_speed
        AND kept.reading_count IS NOT DISTINCT FROM line.reading_count
    GROUP BY line_no, 1, 2, 3, 4, 5"""


def _land_topic(folder: Folder, data_dir: str, topic: str) -> DataFrame:
    sink = LakeSink(folder, Lake(folder / "lake"), topic)
    return sink.catch_up(archived_log(folder.spark, data_dir)).output(topic)


def _restore_lake(folder: Folder, data_dir: str, topic: str) -> Lake:
    lake = Lake(folder / "lake")
    lake.restore(topic, read_table(folder.spark, data_dir, "lake_lines"))
    return lake


def _register_lake_table(folder: Folder, data_dir: str, topic: str) -> DataFrame:
    return folder.spark.table(
        _restore_lake(folder, data_dir, topic).register(
            topic, f"weather{_sql_name_suffix(folder)}"
        )
    )


def _sql_name_suffix(folder: Folder) -> str:
    """Hash the folder path into a SQL identifier suffix so that lakes in the same session do not collide."""
    return f"_{sha256(folder.path.encode()).hexdigest()[:12]}"
