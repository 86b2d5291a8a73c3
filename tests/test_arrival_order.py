"""Test that jobs sensitive to arrival order run in bounded batches and match the single-batch result."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from roostcast.plans.catalog import PLANS, get_reference_sql
from roostcast.schemas import RAW_TOPIC
from roostcast.streaming.averages import UpdateFeed
from roostcast.streaming.backlog import with_bounded_batches
from roostcast.streaming.changes import NewObservations, StatusChanges
from roostcast.streaming.consumers import run_concurrently
from roostcast.streaming.replay import ArchiveReplay
from roostcast.streaming.typed import TypedReadings
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import append_to_log, make_raw_message, make_reading

ORDER_SENSITIVE_PLANS = [
    "stream_windows_with_grace",
    "stream_window_update_feed",
    "stream_new_observations",
    "stream_status_changes",
    "tail_topics_from_time",
]


def test_archive_is_processed_in_multiple_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_and_count_batches(name: str) -> int:
        assert_matches_sql(
            PLANS[name](spark, awkward_dir, str(tmp_path / name)),
            get_reference_sql(name),
            awkward_dir,
        )
        return len(list((tmp_path / name).glob("*/checkpoint/commits/[0-9]*")))

    monkeypatch.setattr("roostcast.sources.topics.BATCH_MESSAGES_PER_CORE", 100)
    with ThreadPoolExecutor(len(ORDER_SENSITIVE_PLANS)) as pool:
        assert min(pool.map(run_and_count_batches, ORDER_SENSITIVE_PLANS)) >= 2


def test_interrupted_replay_resumes_with_bounded_batches(folder):
    log = append_to_log(
        folder,
        [make_raw_message(offset, make_reading()) for offset in (5, 0, 3, 1, 4, 2)],
    )
    replay = ArchiveReplay(log, folder / "replay", [RAW_TOPIC], min_steps=3)
    job = TypedReadings(folder / "job")
    next(iter(replay))
    for replayed_log in replay:
        job.catch_up(replayed_log)
    batches = [
        sorted(collect_rows(job.table.read(label).select("msg_offset")))
        for label in job.table.labels()
    ]
    assert batches == [[(0,), (1,)], [(2,), (3,)], [(4,), (5,)]]


def test_backlog_is_split_into_offset_ranges_and_resumes_after_crash(
    folder, monkeypatch
):
    class CrashingStatusChanges(StatusChanges):
        def remember(self, updates, label):
            if len(self.output.labels()) == 2:
                raise OSError("crash between the output and the state")
            super().remember(updates, label)

    range_size = folder.spark.sparkContext.defaultParallelism
    offsets = range(3 * range_size)
    log = append_to_log(
        folder,
        [
            make_raw_message(n, make_reading(temperature_c=(5, 35)[n // 3 % 2]))
            for n in reversed(offsets)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash between"
    ):
        patch.setattr("roostcast.sources.topics.BATCH_MESSAGES_PER_CORE", 1)
        with_bounded_batches(
            CrashingStatusChanges(folder / "job", patience=0)
        ).catch_up(log)
    job = StatusChanges(folder / "job", patience=0)
    with_bounded_batches(job).catch_up(log)
    with_bounded_batches(job).catch_up(
        append_to_log(folder, [make_raw_message(900, make_reading(temperature_c=0))])
    )

    changes = [(n, ("cold", "heat_stress")[n // 3 % 2]) for n in offsets[::3]]
    assert_same_rows(
        job.result().select("msg_offset", "status"), [*changes, (900, "freezing")]
    )
    assert len(job.output.labels()) == 4


def test_backlog_write_is_idempotent_and_removes_staging_files(folder, monkeypatch):
    monkeypatch.setattr("roostcast.sources.topics.BATCH_MESSAGES_PER_CORE", 1)
    count = 2 * folder.spark.sparkContext.defaultParallelism
    backlog = append_to_log(
        folder, [make_raw_message(offset, make_reading()) for offset in range(count)]
    ).read([RAW_TOPIC])
    job = UpdateFeed(folder / "job")
    for _ in range(2):
        with_bounded_batches(job).write(backlog, "batch")
    assert_same_rows(
        job.result().select("reading_count"), [(n + 1,) for n in range(count)]
    )
    assert not (job.folder / "backlog").glob("*")


def test_partitions_may_advance_unevenly_between_restarts(folder, sample_dir):
    messages = pd.read_parquet(Path(sample_dir, "topic_messages.parquet"))
    progress = messages.groupby(["topic", "partition_no"]).msg_offset.rank(pct=True)
    batch_ids = (
        progress ** messages.partition_no.mod(3).map({0: 0.6, 1: 1, 2: 4}) * 3.999
    ).astype(int)
    jobs = {
        "stream_status_changes": StatusChanges(folder / "statuses"),
        "stream_new_observations": NewObservations(folder / "observations"),
    }
    for _, batch in messages.groupby(batch_ids):
        run_concurrently(jobs, append_to_log(folder, batch.to_dict("records")))
    for name, job in jobs.items():
        assert_matches_sql(job.result(), get_reference_sql(name), sample_dir)


@pytest.mark.parametrize(
    ("patience", "changes"),
    [
        (0, [(0, "cold"), (900, "freezing"), (1, "heat_stress"), (3, "cold")]),
        (2, [(0, "cold"), (1, "heat_stress"), (900, "freezing"), (3, "cold")]),
    ],
)
def test_partition_offset_skew_causes_bounded_delay_and_does_not_block_status_changes(
    folder, patience, changes
):
    job = StatusChanges(folder / "job", patience=patience)
    append_to_log(
        folder, [make_raw_message(900, make_reading(temperature_c=0), partition_no=1)]
    )
    for offset, temperature in enumerate([5, 35, 35, 5]):
        job.catch_up(
            append_to_log(
                folder,
                [make_raw_message(offset, make_reading(temperature_c=temperature))],
            )
        )
    assert_same_rows(job.output.read().select("msg_offset", "status"), changes)
