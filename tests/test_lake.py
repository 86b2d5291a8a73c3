import gzip
import json
import re
from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roostcast.functions.lake_hours import hour_partition_values
from roostcast.jobs.compaction import CompactedLake
from roostcast.plans.lake import (
    REBUILD_LAKE_FROM_STORE_SQL,
    lake_window_history,
    rebuild_lake_from_store,
)
from roostcast.schemas import LAKE_LINE_SCHEMA, RAW_TOPIC, READING_FIELDS
from roostcast.session import temporary_defaults
from roostcast.sources.folders import Folder
from roostcast.sources.lake import Lake
from roostcast.sources.tables import PartitionedFiles
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import at, make_dataframe, make_reading, write_tables
from tests.test_execution import executed_plan

VALUE_SCHEMA = "json_text STRING, record_ts TIMESTAMP"
HOURS = ["2024-12-31 22:59", "2024-12-31 23:00", "2025-01-01 00:30", "2025-01-01 01:00"]


@pytest.fixture
def values(spark):
    return make_dataframe(
        spark,
        VALUE_SCHEMA,
        [(json.dumps(make_reading(city=time), indent=2), at(time)) for time in HOURS],
    )


def read_landed_cities(lake: Lake) -> list[str]:
    """Return the sorted cities in the lake by reading its files directly, without Spark."""
    files = Path(lake.topic_folder(RAW_TOPIC).path).glob(
        "year=*/month=*/day=*/hour=*/part-*"
    )
    return sorted(
        json.loads(line)["city"]
        for file in files
        for line in file.read_text().splitlines()
    )


def test_replay_completes_partial_write_idempotently(folder, values, monkeypatch):
    lake = Lake(folder)
    original_add = PartitionedFiles.add

    def fail_after_partial_write(files, df, prefix):
        original_add(files, df.where("year = '2024'").distinct(), prefix)
        raise OSError("lost the file system")

    monkeypatch.setattr(Folder, "move_to", None)
    lake.land(RAW_TOPIC, values, "earlier")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedFiles, "add", fail_after_partial_write)
        lake.land(RAW_TOPIC, values.union(values), "batch")
    assert read_landed_cities(lake) == sorted(HOURS + HOURS[:2])
    for _ in range(2):
        lake.land(RAW_TOPIC, values.union(values), "batch")
        assert read_landed_cities(lake) == sorted(HOURS * 3)


def test_backfill_is_gzipped_and_readable_alongside_uncompressed_files(
    spark, folder, values
):
    lake = Lake(folder)
    lake.land(RAW_TOPIC, values, "batch")
    for _ in range(2):
        lake.land_missing(
            RAW_TOPIC,
            values.union(values)
            .union(values)
            .withColumns(hour_partition_values("record_ts")),
        )
    files = Path(lake.topic_folder(RAW_TOPIC).path).glob(
        "year=*/month=*/day=*/hour=*/part-*.gz"
    )
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert sorted(json.loads(line)["city"] for line in lines) == sorted(HOURS * 2)
    projected_view = lake.project(
        RAW_TOPIC,
        datetime(2024, 12, 31, tzinfo=UTC),
        datetime(2025, 1, 2, tzinfo=UTC),
        "_mixed",
    )
    for view in (projected_view, lake.register(RAW_TOPIC, "mixed")):
        assert_same_rows(
            spark.table(view).select("city"), [(city,) for city in HOURS * 3]
        )


def test_backfill_uses_single_shuffle(folder, values, monkeypatch):
    lake, written_dfs = Lake(folder), []
    lake.land(RAW_TOPIC, values, "batch")
    monkeypatch.setattr(
        PartitionedFiles, "add", lambda files, df: written_dfs.append(df)
    )
    lake.land_missing(
        RAW_TOPIC, values.union(values).withColumns(hour_partition_values("record_ts"))
    )
    assert written_dfs[0].count() == len(HOURS)
    assert len(re.findall(r"\bExchange", executed_plan(written_dfs[0]))) == 1


def test_backfill_splits_skewed_hour_across_tasks_despite_duplicates(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("roostcast.sources.shards.ROWS_PER_SHARD", 100)
    payloads = [json.dumps(make_reading(city=str(min(i, 600)))) for i in range(1000)]
    lake = Lake(folder)
    rows = [(payload, at(HOURS[0])) for payload in payloads]
    lake.land(
        RAW_TOPIC,
        make_dataframe(spark, VALUE_SCHEMA, [*rows[::3], ("{}", at(HOURS[1]))]),
        "batch",
    )
    lake.land_missing(
        RAW_TOPIC,
        make_dataframe(spark, VALUE_SCHEMA, rows).withColumns(
            hour_partition_values("record_ts")
        ),
    )
    assert_same_rows(
        lake.lines(RAW_TOPIC).select("json_text"),
        [(payload,) for payload in [*payloads, "{}"]],
    )
    assert sum(file.endswith(".gz") for file in lake.lines(RAW_TOPIC).inputFiles()) > 8


def test_backfill_uses_smaller_shards_for_raw_lines_than_typed_rows(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("roostcast.sources.shards.ROWS_PER_SHARD", 1000)
    rows = [
        (json.dumps(make_reading(city=str(i))), at(HOURS[min(i % 8, 3)]))
        for i in range(4000)
    ]
    lake, written_dfs = Lake(folder), []
    lake.land(RAW_TOPIC, make_dataframe(spark, VALUE_SCHEMA, rows[:10]), "batch")
    monkeypatch.setattr(
        PartitionedFiles, "add", lambda files, df: written_dfs.append(df)
    )
    lake.land_missing(
        RAW_TOPIC,
        make_dataframe(spark, VALUE_SCHEMA, rows).withColumns(
            hour_partition_values("record_ts")
        ),
    )
    partition_sizes = [
        row["count"]
        for row in written_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3990 and max(partition_sizes) < 350


def test_backfill_uses_small_advisory_partition_size_unless_configured(
    spark, folder, values, monkeypatch
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_sizes = []
    monkeypatch.setattr(
        PartitionedFiles,
        "add",
        lambda files, df: advisory_sizes.append(spark.conf.get(conf_key, None)),
    )
    backfill_df = values.withColumns(hour_partition_values("record_ts"))
    Lake(folder).land_missing(RAW_TOPIC, backfill_df)
    with temporary_defaults(spark, {conf_key: "32m"}):
        Lake(folder).land_missing(RAW_TOPIC, backfill_df)
    assert advisory_sizes == ["8m", "32m"] and spark.conf.get(conf_key, None) is None


def test_rebuild_preserves_duplicate_and_null_rows(spark, tmp_path):
    stored_reading = {
        "id": 1,
        "city": "Ōrere",
        "temperature_c": 4.0,
        "ingested_at": at(HOURS[0]),
    }
    rows = [stored_reading, {"id": 2, "ingested_at": at(HOURS[0])}, {"id": 3}] * 2
    for count in (0, 2, 6):
        data_dir = write_tables(
            tmp_path / f"store-{count}", stored_readings=rows[:count]
        )
        rebuilt_df = rebuild_lake_from_store(spark, data_dir, str(tmp_path))
        assert_matches_sql(rebuilt_df, REBUILD_LAKE_FROM_STORE_SQL, data_dir)


def test_partition_projection_finds_new_hours_without_loading_partitions(
    spark, folder, values
):
    lake = Lake(folder)
    view = lake.project(
        RAW_TOPIC,
        datetime(2024, 12, 31, 23, tzinfo=UTC),
        datetime(2025, 1, 1, 1, tzinfo=UTC),
        "_some",
    )
    assert spark.table(view).isEmpty()
    lake.land(RAW_TOPIC, values, "batch")
    assert_same_rows(
        spark.sql(f"SELECT city, hour FROM {view}"),
        [(HOURS[1], "23"), (HOURS[2], "00")],
    )
    assert len(spark.table(view).inputFiles()) == 2


def test_range_scan_prunes_partitions(folder, values):
    lake = Lake(folder)
    lake.land(RAW_TOPIC, values, "batch")
    lines_df = lake.lines_between(
        RAW_TOPIC,
        datetime(2024, 12, 31, 23, tzinfo=UTC),
        datetime(2025, 1, 1, 1, tzinfo=UTC),
    )
    assert sorted(Path(file).parent.name for file in lines_df.inputFiles()) == [
        "hour=00",
        "hour=23",
    ]
    assert_same_rows(
        lines_df.select("dir_year", "dir_month", "dir_hour"),
        [("2024", "12", "23"), ("2025", "01", "00")],
    )


def test_reregistering_loads_new_partitions(spark, folder, values):
    lake = Lake(folder / "lake")
    lake.land(RAW_TOPIC, values.limit(1), "first")
    view = lake.register(RAW_TOPIC, "registering")
    assert spark.table(view).columns == [
        *READING_FIELDS,
        "year",
        "month",
        "day",
        "hour",
    ]
    lake.land(RAW_TOPIC, values, "second")
    assert spark.table(lake.register(RAW_TOPIC, "registering")).count() == 5
    assert collect_rows(
        spark.sql(f"SELECT city FROM {view} WHERE year = '2025' AND hour = '00'")
    ) == [(HOURS[2],)]
    with pytest.raises(ValueError, match="already registered"):
        Lake(folder / "another").register(RAW_TOPIC, "registering")


def test_csv_export_has_header_and_preserves_sort_order(spark, awkward_dir, tmp_path):
    history_df = lake_window_history(spark, awkward_dir, str(tmp_path))
    exported_pdf = pd.concat(
        map(pd.read_csv, sorted(tmp_path.glob("lake_reports/results/*/*.csv")))
    )
    assert list(exported_pdf.columns) == history_df.columns
    assert len(exported_pdf) == history_df.count()
    assert exported_pdf.window_start.dropna().is_monotonic_decreasing


def test_compacting_repaired_day_overwrites_its_readings_and_rejects(spark, folder):
    def make_lines_df(*payloads_by_day):
        rows = [
            ("a.json", RAW_TOPIC, "2025", "04", day, "00", payload)
            for day, payload in payloads_by_day
        ]
        return make_dataframe(spark, LAKE_LINE_SCHEMA, rows)

    compacted_lake = CompactedLake(folder)
    # The truncated JSON line is synthetic test data.
    compacted_lake.compact(
        make_lines_df(
            ("01", '{"city": "kept"}'),
            ("02", '{"city": "old"}'),
            ("02", '{"city": "cu'),
        )
    )
    assert collect_rows(
        compacted_lake.rejects.read().select("file_name", "json_text")
    ) == [("a.json", '{"city": "cu')]
    compacted_lake.compact(make_lines_df(("02", '{"city": "new"}')))
    assert_same_rows(
        compacted_lake.readings.read().select("city"), [("kept",), ("new",)]
    )
    assert compacted_lake.rejects.read().isEmpty()
