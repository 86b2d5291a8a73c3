"""Tests for output tables: atomic writes, idempotent retries and version retention."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roostcast.jobs.hourly import HourlyStats
from roostcast.plans import reports
from roostcast.schemas import STORED_READING_SCHEMA
from roostcast.sources.folders import Folder, create_scratch_folder
from roostcast.sources.tables import AppendTable, Quarantine, VersionedTable
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import at, make_dataframe

TALLY_SCHEMA = "name STRING, amount BIGINT, day DATE"
MONDAY = date(2025, 4, 7)
TUESDAY = date(2025, 4, 8)


def make_tally_table(folder, **options) -> VersionedTable:
    def sum_amounts(df):
        return df.groupBy("name", "day").agg(F.sum("amount").alias("amount"))

    return VersionedTable(
        folder, TALLY_SCHEMA, partition_by="day", combine=sum_amounts, **options
    )


def read_sorted_rows(table) -> list[tuple]:
    return sorted(collect_rows(table.read().select("name", "amount", "day")))


def test_glob_returns_matches_sorted_by_path(folder):
    names = [f"{parent}/{child}" for parent in "3120" for child in "cab"]
    for name in names:
        (folder / name).create()
    assert [entry.path[-3:] for entry in folder.glob("*/*")] == sorted(names)
    assert (folder / "missing").glob("*") == []


def test_append_is_idempotent_per_label(spark, folder):
    table = AppendTable(folder, TALLY_SCHEMA)
    assert read_sorted_rows(table) == []
    assert [
        table.append(make_dataframe(spark, TALLY_SCHEMA, [("a", 1, MONDAY)]), label)
        for label in "xxy"
    ] == [True, False, True]
    assert read_sorted_rows(table) == [("a", 1, MONDAY)] * 2


def test_failed_write_leaves_tables_unchanged(spark, folder):
    append_table = AppendTable(folder / "appended", TALLY_SCHEMA)
    versioned_table = make_tally_table(folder / "versioned")
    amount_expr = "IF(id < 3, id, raise_error('lost')) AS amount"
    failing_df = spark.range(4).selectExpr(
        "'b' AS name", amount_expr, f"DATE '{MONDAY}' AS day"
    )
    for table, write in (
        (append_table, append_table.append),
        (versioned_table, versioned_table.upsert),
    ):
        write(make_dataframe(spark, TALLY_SCHEMA, [("a", 1, MONDAY)]), "first")
        with pytest.raises(Exception, match="lost"):
            write(failing_df, "second")
        assert read_sorted_rows(table) == [("a", 1, MONDAY)]
        write(make_dataframe(spark, TALLY_SCHEMA, [("b", 2, MONDAY)]), "second")
        assert read_sorted_rows(table) == [("a", 1, MONDAY), ("b", 2, MONDAY)]


def test_retry_recovers_from_partial_rename(spark, folder, monkeypatch):
    def move_one_file_then_fail(source, target):
        source_file = next(Path(source.path).rglob("part-*"))
        target_file = Path(target.path, source_file.relative_to(source.path))
        target_file.parent.mkdir(parents=True)
        source_file.rename(target_file)
        raise OSError("lost the object store")

    rows = [("a", 1, MONDAY), ("b", 2, MONDAY), ("c", 3, TUESDAY)]
    append_table = AppendTable(folder / "appended", TALLY_SCHEMA)
    versioned_table = make_tally_table(folder / "versioned")
    for table, write in (
        (append_table, append_table.append),
        (versioned_table, versioned_table.upsert),
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(Folder, "move_to", move_one_file_then_fail)
            write(
                make_dataframe(spark, TALLY_SCHEMA, rows).repartition(
                    3, "amount", "name"
                ),
                "batch",
            )
        for _ in range(2):
            write(make_dataframe(spark, TALLY_SCHEMA, rows), "batch")
            assert read_sorted_rows(table) == rows


def test_new_reading_without_ingestion_time_is_counted_once(spark, folder):
    rows = [
        {"id": reading_id, "city": "a", "observed_at": at("2025-04-01")}
        for reading_id in range(3)
    ]
    for stored_rows in (rows[:2], rows, rows):
        HourlyStats(folder).refresh(
            make_dataframe(spark, STORED_READING_SCHEMA, stored_rows)
        )
    assert collect_rows(
        HourlyStats(folder).read(since=datetime.now(UTC)).select("readings")
    ) == [(3,)]


def test_replace_overwrites_only_target_partitions(spark, folder):
    table = make_tally_table(folder)
    table.replace(
        make_dataframe(spark, TALLY_SCHEMA, [("a", 1, MONDAY), ("b", 1, TUESDAY)])
    )
    table.replace(make_dataframe(spark, TALLY_SCHEMA, [("c", 1, TUESDAY)]))
    assert read_sorted_rows(table) == [("a", 1, MONDAY), ("c", 1, TUESDAY)]
    table.replace(make_dataframe(spark, TALLY_SCHEMA, []), partitions=[MONDAY])
    assert read_sorted_rows(table) == [("c", 1, TUESDAY)]


def test_upserts_are_compacted_without_rewriting_unchanged_partitions(spark, folder):
    table = make_tally_table(folder, max_upserts=2)
    table.replace(
        make_dataframe(spark, TALLY_SCHEMA, [("a", 1, MONDAY), ("a", 1, TUESDAY)])
    )
    for label in "112233445":
        table.upsert(make_dataframe(spark, TALLY_SCHEMA, [("a", 10, TUESDAY)]), label)
    assert read_sorted_rows(table) == [("a", 1, MONDAY), ("a", 51, TUESDAY)]
    assert len(folder.glob(f"version=*/day={MONDAY}")) == 1
    assert "1" not in table.labels()


def test_first_upsert_is_retained_when_every_write_is_compacted(spark, folder):
    table = VersionedTable(
        folder, TALLY_SCHEMA, combine=lambda df: df.distinct(), max_upserts=1
    )
    table.upsert(make_dataframe(spark, TALLY_SCHEMA, [("a", 1, MONDAY)]), "first")
    assert read_sorted_rows(table) == [("a", 1, MONDAY)]


def test_versions_of_earlier_runs_are_listed_but_never_removed(spark, folder):
    VersionedTable(folder, TALLY_SCHEMA).replace(
        make_dataframe(spark, TALLY_SCHEMA, [("a", 0, MONDAY)]), "earlier"
    )
    table = VersionedTable(folder, TALLY_SCHEMA)
    for amount in range(1, 5):
        table.replace(
            make_dataframe(spark, TALLY_SCHEMA, [("a", amount, MONDAY)]), str(amount)
        )
    assert read_sorted_rows(table) == [("a", 4, MONDAY)]
    assert table.labels() == ["earlier", "3", "4"]
    assert [version.name.rpartition("-")[2] for version in table.superseded()] == [
        "earlier",
        "3",
    ]


def test_quarantine_logs_counts_by_reason(spark, folder, caplog):
    Quarantine(folder, "reason STRING").append(
        make_dataframe(spark, "reason STRING", [("bad_json",)] * 2), "batch"
    )
    assert "{'bad_json': 2}" in caplog.text


def test_scratch_folder_is_created_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, default: {"spark.checkpoint.dir": str(tmp_path)}[name],
    )
    assert Path(create_scratch_folder(spark, "test").path).parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "test")


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    reports.backfill_observation_windows(spark, awkward_dir, str(tmp_path))
    rerun_df = reports.backfill_observation_windows(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, reports.BACKFILL_OBSERVATION_WINDOWS_SQL, awkward_dir)


def test_late_reading_updates_hourly_stats_exactly_once(spark, folder):
    rows = [
        {
            "id": 1,
            "city": "a",
            "temperature_c": 10.0,
            "observed_at": at("2025-04-01 10:15"),
        },
        {
            "id": 2,
            "city": "a",
            "temperature_c": 20.0,
            "observed_at": at("2025-04-01 10:30"),
            "ingested_at": at("2025-04-03"),
        },
    ]
    readings_df = make_dataframe(spark, STORED_READING_SCHEMA, rows)
    cutoff = datetime(2025, 4, 3, tzinfo=UTC)
    for until in (cutoff, cutoff, None, None, cutoff):
        HourlyStats(folder).refresh(readings_df, until)
    assert HourlyStats(folder).loaded_until() == cutoff + timedelta(microseconds=1)
    expected = [
        ("a", at("2025-04-01 10:00"), 2, 15.0, 10.0, 20.0, None, None, "updated")
    ]
    assert_same_rows(HourlyStats(folder).read(since=cutoff), expected)
