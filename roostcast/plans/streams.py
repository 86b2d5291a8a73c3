"""Streaming jobs over the topics. Each runs until it has consumed the archived log."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roostcast.plans import shared_sql as sql
from roostcast.plans.topics import WINDOW_AVERAGES_SQL, WINDOW_CHANGELOG_SQL
from roostcast.schemas import AGGREGATE_TOPIC, AVERAGES, RAW_TOPIC
from roostcast.sources.folders import resolve_work_folder
from roostcast.sources.topics import FolderLog, archived_log
from roostcast.streaming.averages import MovingAverages, UpdateFeed, WindowPublisher
from roostcast.streaming.changes import NewObservations, StatusChanges
from roostcast.streaming.grace import GraceWindows
from roostcast.streaming.job import StreamJob
from roostcast.streaming.replay import ArchiveReplay
from roostcast.streaming.sessions import PollSessions
from roostcast.streaming.tail import Tail
from roostcast.streaming.typed import TypedReadings

JOIN_AT = {
    RAW_TOPIC: datetime(2025, 4, 6, tzinfo=UTC),
    AGGREGATE_TOPIC: datetime(2025, 4, 4, 12, tzinfo=UTC),
}


def stream_window_averages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish 5-minute averages per city to the aggregate topic and return the final results."""
    folder = resolve_work_folder(spark, work_dir, "window_averages")
    job = WindowPublisher(folder, FolderLog(folder / "log"))
    return job.catch_up(archived_log(spark, data_dir)).result()


STREAM_WINDOW_AVERAGES_SQL = WINDOW_AVERAGES_SQL


def stream_windows_with_grace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute 5-minute averages with a 24-hour grace period and count the readings dropped as late."""
    job = GraceWindows(resolve_work_folder(spark, work_dir, "grace_windows"))
    return _with_offset_replay(job, data_dir).result()


STREAM_WINDOWS_WITH_GRACE_SQL = f"""
    SELECT city, window_start, window_end,
           {", ".join(f"avg({measure}) FILTER (NOT dropped) AS {name}" for name, measure in AVERAGES.items())},
           count(*) FILTER (NOT dropped) AS reading_count, count(*) FILTER (dropped) AS dropped_count
    FROM (SELECT *, max(record_ts) OVER (PARTITION BY partition_no ORDER BY msg_offset)
                    >= window_end + INTERVAL 24 HOUR AS dropped
          FROM {sql.KEYED_READINGS})
    GROUP BY ALL"""


def stream_moving_hour_averages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute per-city averages over one-hour windows that slide every 15 minutes."""
    job = MovingAverages(resolve_work_folder(spark, work_dir, "moving_averages"))
    return job.catch_up(archived_log(spark, data_dir)).result()


STREAM_MOVING_HOUR_AVERAGES_SQL = f"""
    SELECT city, opens AS window_start, opens + INTERVAL 1 HOUR AS window_end, {sql.WINDOW_AVERAGES},
           count(*) AS reading_count
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, record_ts) - to_minutes(unnest([0, 15, 30, 45])) AS opens
          FROM {sql.KEYED_READINGS})
    GROUP BY city, opens"""


def stream_window_update_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit each window's running averages to subscribers, one update per incoming reading."""
    job = UpdateFeed(resolve_work_folder(spark, work_dir, "update_feed"))
    return _with_offset_replay(job, data_dir).result()


STREAM_WINDOW_UPDATE_FEED_SQL = WINDOW_CHANGELOG_SQL


def typed_reading_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the raw topic into typed rows, taking the city from the key and flagging key/value mismatches."""
    job = TypedReadings(resolve_work_folder(spark, work_dir, "typed_readings"))
    return job.catch_up(archived_log(spark, data_dir)).result()


TYPED_READING_STREAM_SQL = f"""
    SELECT partition_no, msg_offset, record_ts, key_city AS city, latitude, longitude, {sql.MEASURE_LIST},
           observed_at, coalesce(key_city = raw.city, false) AS key_matches
    FROM {sql.RAW_MESSAGES} raw WHERE body IS NOT NULL"""


def stream_new_observations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate observations across repeated polls and resent messages."""
    job = NewObservations(
        resolve_work_folder(spark, work_dir, "new_observations"), patience=0
    )
    return _with_offset_replay(job, data_dir).result()


STREAM_NEW_OBSERVATIONS_SQL = f"""
    SELECT city, observed_time AS observed_at, partition_no, msg_offset, {sql.MEASURE_LIST}
    FROM {sql.READINGS_WITH_CITY} WHERE observed_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, observed_time ORDER BY msg_offset, partition_no) = 1"""


def stream_status_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit a notification only when a city's temperature status changes."""
    job = StatusChanges(
        resolve_work_folder(spark, work_dir, "status_changes"), patience=0
    )
    return _with_offset_replay(job, data_dir).result()


STREAM_STATUS_CHANGES_SQL = f"""
    SELECT partition_no, msg_offset, city, record_ts, temperature_c,
           lag(status) OVER (PARTITION BY city ORDER BY msg_offset, partition_no) AS previous_status, status
    FROM (SELECT *, {sql.status()} AS status FROM {sql.READINGS_WITH_CITY} WHERE temperature_c IS NOT NULL)
    QUALIFY status IS DISTINCT FROM previous_status"""


def stream_poll_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each station's producer activity using a 30-minute inactivity gap."""
    job = PollSessions(resolve_work_folder(spark, work_dir, "poll_sessions"))
    return job.catch_up(archived_log(spark, data_dir)).result()


STREAM_POLL_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT key_city AS city, record_ts,
               record_ts > lag(record_ts) OVER (PARTITION BY key_city ORDER BY record_ts)
                           + INTERVAL 30 MINUTE AS opens
        FROM {sql.MESSAGES} WHERE topic = 'weather-raw' AND key_city IS NOT NULL)
    SELECT city, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS messages
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY record_ts) AS session FROM marked)
    GROUP BY city, session"""


def tail_topics_from_time(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    join_at: Mapping[str, datetime] = JOIN_AT,
) -> DataFrame:
    """Consume both topics from their ``join_at`` timestamps and summarise the messages per partition."""
    job = Tail(resolve_work_folder(spark, work_dir, "tail"), join_at)
    return _with_offset_replay(job, data_dir).result()


TAIL_TOPICS_FROM_TIME_SQL = """
    SELECT topic, partition_no, start_offset, max(msg_offset) AS last_offset, count(*) AS messages,
           count(*) FILTER (record_ts < joined_at) AS older_messages
    FROM (SELECT *, min(msg_offset) FILTER (record_ts >= joined_at)
                    OVER (PARTITION BY topic, partition_no) AS start_offset
          FROM topic_messages
          JOIN (VALUES ('weather-raw', TIMESTAMPTZ '2025-04-06 00:00:00+00'),
                       ('weather-aggregated', TIMESTAMPTZ '2025-04-04 12:00:00+00')) joins(topic, joined_at)
          USING (topic))
    WHERE msg_offset >= start_offset GROUP BY ALL"""


def _with_offset_replay[Job: StreamJob](job: Job, data_dir: str) -> Job:
    """Replay the archive in bounded offset ranges. Partitions advance together, so the job never waits for one."""
    for replayed_log in ArchiveReplay(
        archived_log(job.folder.spark, data_dir), job.folder / "replay", job.topics
    ):
        job.catch_up(replayed_log)
    return job
