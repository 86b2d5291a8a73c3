"""Streaming jobs produce the same results regardless of micro-batch boundaries, restarts and replays."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from roostcast.operators.messages import decode_updates
from roostcast.plans import streams
from roostcast.plans.catalog import get_reference_sql
from roostcast.schemas import AGGREGATE_TOPIC, MESSAGE_SCHEMA, RAW_TOPIC
from roostcast.session import temporary_defaults
from roostcast.settings import Settings
from roostcast.sources.topics import ArchivedLog, FolderLog, archived_log
from roostcast.streaming.averages import UpdateFeed, WindowPublisher
from roostcast.streaming.changes import NewObservations, StatusChanges
from roostcast.streaming.consumers import account, run_concurrently
from roostcast.streaming.dashboard import BufferCounts, RecentReadings, RecentWindows
from roostcast.streaming.grace import GraceWindows
from roostcast.streaming.joining import StartingOffsetsJob
from roostcast.streaming.tail import Tail
from roostcast.streaming.typed import TypedReadings
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import (
    at,
    append_to_log,
    make_dataframe,
    make_raw_message,
    make_reading,
    to_json,
    make_window_update,
    make_update_message,
)


def delete_last_commit(job) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the write, so Spark replays the batch."""
    commits_dir = Path(job.folder.path, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_task_retries_do_not_write_duplicates(spark, awkward_dir, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def stream(topics, in_order):
        return (
            archived_log(spark, awkward_dir)
            .stream(topics, in_order)
            .mapInArrow(fail_on_first_attempt, MESSAGE_SCHEMA)
        )

    jobs = {
        "typed_reading_stream": TypedReadings(folder / "typed"),
        "stream_window_averages": WindowPublisher(
            folder / "averages", FolderLog(folder / "published")
        ),
    }
    run_concurrently(jobs, SimpleNamespace(stream=stream))
    for name, job in jobs.items():
        assert_matches_sql(job.result(), get_reference_sql(name), awkward_dir)


def test_restart_after_single_batch_processes_remaining_input(folder):
    for offset in range(2):
        append_to_log(folder, [make_raw_message(offset, make_reading())])
    log = ArchivedLog(folder / "log", max_files_per_batch=1)
    job = TypedReadings(folder / "job")
    run_concurrently({"job": job}, log, one_batch=True)
    assert job.result().count() == 1
    assert job.catch_up(log).result().count() == 2
    run_concurrently({"job": job}, log, one_batch=True)
    assert job.result().count() == 2


@pytest.mark.parametrize(("make", "batches"), [(TypedReadings, 2), (StatusChanges, 1)])
def test_file_backlog_is_split_into_batches_unless_order_matters(
    folder, monkeypatch, make, batches
):
    monkeypatch.setattr("roostcast.sources.topics.BATCH_BYTES_PER_CORE", 1)
    append_to_log(folder, [make_raw_message(1, make_reading())])
    query = make(folder / "job").start(
        append_to_log(folder, [make_raw_message(0, make_reading())]), every=None
    )
    query.awaitTermination()
    assert query.lastProgress.batchId + 1 == batches


def test_one_failing_consumer_does_not_stop_the_others(folder):
    class FailingConsumer(TypedReadings):
        def write(self, batch, label):
            raise OSError("disk full")

    jobs = {
        "broken": FailingConsumer(folder / "broken"),
        "healthy": TypedReadings(folder / "healthy"),
    }
    with pytest.raises(ExceptionGroup, match="Consumers failed: broken"):
        run_concurrently(
            jobs, append_to_log(folder, [make_raw_message(0, make_reading())])
        )
    assert jobs["healthy"].result().count() == 1


def test_batches_from_new_checkpoint_are_not_treated_as_replays(folder):
    first_job = TypedReadings(folder / "first").catch_up(
        append_to_log(folder, [make_raw_message(0, make_reading())])
    )
    second_job = TypedReadings(folder / "second")
    second_job.table = first_job.table
    second_job.catch_up(append_to_log(folder, [make_raw_message(1, make_reading())]))
    assert (1,) in collect_rows(first_job.result().select("msg_offset"))


def test_buffers_evict_in_arrival_order(folder):
    job = RecentReadings(folder / "job", size=3)
    job.catch_up(
        append_to_log(
            folder, [make_raw_message(offset, make_reading()) for offset in range(4)]
        )
    )
    job.catch_up(
        append_to_log(
            folder,
            [
                make_raw_message(4, make_reading(), "2020-01-01"),
                make_raw_message(5, make_reading(city="Lone")),
            ],
        )
    )
    stored_df = folder.spark.read.parquet(*job.buffer.read().inputFiles())
    assert_same_rows(stored_df.select("msg_offset"), [(2,), (3,), (4,), (5,)])
    assert_same_rows(job.result().select("msg_offset"), [(2,), (3,), (4,)] * 3)


def test_running_buffer_retains_two_versions_of_bounded_size(spark, folder):
    job = RecentReadings(folder, size=3)
    for batch_id in range(6):
        batch_df = make_dataframe(
            spark,
            MESSAGE_SCHEMA,
            [
                make_raw_message(4 * batch_id + offset, make_reading())
                for offset in range(4)
            ],
        )
        job.write(job.transform(batch_df), str(batch_id))
    assert_same_rows(
        spark.read.parquet(job.buffer.folder.path)
        .groupBy("version")
        .count()
        .select("count"),
        [(3,)] * 2,
    )


def test_window_report_shows_latest_window_first(folder):
    window_starts = [
        at("2025-04-05 00:00"),
        at("2025-04-05 00:10"),
        at("2025-04-05 00:05"),
    ]
    log = append_to_log(
        folder,
        [
            make_update_message(offset, make_window_update(start))
            for offset, start in enumerate(window_starts)
        ],
    )
    report_df = RecentWindows(folder / "job", size=2).catch_up(log).for_display()
    assert report_df.columns[1:3] == ["Window Start", "Avg Temp (°C)"]
    assert [row[1] for row in collect_rows(report_df)] == window_starts[1:]


def test_closed_windows_are_evicted_from_state_and_drop_late_readings(folder):
    job = GraceWindows(folder / "job")
    times = [
        "2025-04-01 00:00",
        "2025-04-02 00:04:59",
        "2025-04-01 00:01",
        "2025-04-02 00:05",
    ]
    job.catch_up(
        append_to_log(
            folder,
            [
                make_raw_message(offset, make_reading(), time)
                for offset, time in enumerate(times)
            ],
        )
    )
    job.catch_up(
        append_to_log(folder, [make_raw_message(4, make_reading(), "2025-04-01 00:02")])
    )
    assert_same_rows(
        job.open.read().select("window_start"),
        [(at("2025-04-02 00:00"),), (at("2025-04-02 00:05"),)],
    )
    assert_same_rows(
        job.closed.read().select("window_start", "readings"),
        [(at("2025-04-01 00:00"), 2)],
    )
    assert_same_rows(job.dropped.read().select("msg_offset"), [(4,)])


def test_grace_period_bounds_publisher_state(folder):
    job = WindowPublisher(
        folder / "job", FolderLog(folder / "published"), grace=timedelta(hours=24)
    )
    job.catch_up(
        append_to_log(
            folder,
            [
                make_raw_message(0, make_reading(), "2025-04-01"),
                make_raw_message(1, make_reading(), "2025-04-03"),
            ],
        )
    )
    query = job.start(
        append_to_log(folder, [make_raw_message(2, make_reading(), "2025-04-01")]),
        every=None,
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert_same_rows(
        decode_updates(job.target.read([AGGREGATE_TOPIC])).select("reading_count"),
        [(1,), (1,)],
    )


def test_grace_period_bounds_deduplication_state(folder):
    old_reading, new_reading = (
        make_reading(observed_at=f"2025-04-0{day}T00:00") for day in (1, 3)
    )
    job = NewObservations(folder / "job", grace=timedelta(hours=24))
    job.catch_up(
        append_to_log(
            folder, [make_raw_message(0, old_reading), make_raw_message(1, new_reading)]
        )
    )
    job.catch_up(
        append_to_log(
            folder, [make_raw_message(2, old_reading), make_raw_message(3, new_reading)]
        )
    )
    assert job.seen.read().count() == 1
    assert_same_rows(job.result().select("msg_offset"), [(0,), (1,)])


def test_state_store_defaults_to_rocksdb_unless_overridden(spark, folder):
    with temporary_defaults(spark, Settings(folder.path).session_options()):
        job = BufferCounts(folder / "job").catch_up(
            append_to_log(folder, [make_raw_message(0, make_reading())])
        )
        query = job.start(
            append_to_log(folder, [make_raw_message(1, make_reading())]), every=None
        )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert collect_rows(job.result()) == [("Ōrere", 2, 0)]
    assert (
        Settings.from_environment(
            {"ROOSTCAST_HOME": ".", "ROOSTCAST_STATE_STORE": "heap"}
        ).session_options()
        == {}
    )


def test_pre_epoch_windows_have_correct_counts(folder):
    times = [
        "1969-12-31 23:45",
        "1969-12-31 23:55",
        "1969-12-31 23:59",
        "1970-01-01 00:00",
    ]
    job = WindowPublisher(folder / "job", FolderLog(folder / "published"))
    job.catch_up(
        append_to_log(
            folder,
            [
                make_raw_message(offset, make_reading(), time)
                for offset, time in enumerate(times)
            ],
        )
    )
    expected = [(at(times[0]), 1), (at(times[1]), 2), (at(times[3]), 1)]
    assert_same_rows(job.result().select("window_start", "reading_count"), expected)


@pytest.mark.parametrize(
    ("start", "taken"),
    [("latest", [3, 4]), (datetime(2025, 4, 2, tzinfo=UTC), [1, 2, 3, 4])],
)
def test_file_log_starting_offsets_apply_only_on_first_run(folder, start, taken):
    days = ["2025-04-01", "2025-04-02", "2025-03-01", "2025-03-02", "2025-03-03"]
    messages = [
        make_raw_message(offset, make_reading(), day) for offset, day in enumerate(days)
    ]
    job = TypedReadings(folder / "job")
    for batch, start_position in (
        (messages[:3], start),
        (messages[3:4], "latest"),
        (messages[4:], "earliest"),
    ):
        StartingOffsetsJob(job, start_position).start(
            append_to_log(folder, batch), every=None
        ).awaitTermination()
    assert_same_rows(job.result().select("msg_offset"), [(offset,) for offset in taken])


def test_subscribers_receive_incremental_window_updates(folder):
    received = []

    def subscriber(updates_df, label):
        received.append(sorted(collect_rows(updates_df.select("avg_temperature"))))

    job = UpdateFeed(folder / "job", [subscriber])
    job.catch_up(
        append_to_log(
            folder,
            [
                make_raw_message(offset, make_reading(temperature_c=10 + 10 * offset))
                for offset in (0, 1)
            ],
        )
    )
    job.catch_up(
        append_to_log(folder, [make_raw_message(2, make_reading(temperature_c=30))])
    )
    assert received == [[(10.0,), (15.0,)], [(20.0,)]]


def test_saved_starting_offsets_override_new_start_timestamp(folder):
    log = append_to_log(
        folder,
        [
            make_raw_message(0, None, "2025-04-01"),
            make_raw_message(1, b"\xff", "2025-04-02"),
        ],
    )
    Tail(folder / "job", {RAW_TOPIC: datetime(2025, 4, 2, tzinfo=UTC)}).catch_up(log)
    restarted_job = Tail(folder / "job", {RAW_TOPIC: datetime(2030, 1, 1, tzinfo=UTC)})
    restarted_job.catch_up(
        append_to_log(folder, [make_raw_message(2, b"late", "2025-03-01")])
    )
    delivered_df = restarted_job.delivered[RAW_TOPIC].read()
    assert_same_rows(
        delivered_df.select("msg_offset", "msg_value"), [(1, b"\xff"), (2, b"late")]
    )
