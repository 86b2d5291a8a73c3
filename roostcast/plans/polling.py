"""Plans for polling the weather service and running the downstream pipeline."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostcast.jobs.flow import WeatherPipeline
from roostcast.jobs.producer import Producer, make_live_poller
from roostcast.operators import polls
from roostcast.operators.changelog import get_final_updates
from roostcast.operators.messages import decode_readings
from roostcast.plans import shared_sql as sql
from roostcast.schemas import RAW_TOPIC, READING_FIELDS, UPDATE_FIELDS
from roostcast.sources.folders import Folder, resolve_work_folder
from roostcast.sources.inputs import input_version, read_for_decoding, read_table
from roostcast.sources.lake import Lake
from roostcast.sources.service import HttpTransport, WeatherService
from roostcast.sources.store import AGGREGATES, ParquetStore
from roostcast.sources.topics import FolderLog

RECORDED_POLLS = ("api_responses", "stations")


def poll_live_service(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Call the live weather service once for every station, with retries, and record the responses."""
    stations = read_table(spark, data_dir, "stations")
    poll = make_live_poller(
        WeatherService(HttpTransport()),
        stations,
        resolve_work_folder(spark, work_dir, "responses"),
    )
    return poll(uuid4().hex)


def poll_and_publish_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a reading, keyed by city, for every successful recorded poll and return the decoded messages."""
    folder = resolve_work_folder(spark, work_dir, "publishing")
    producer = _build_replay_producer(folder / "producer", data_dir)
    producer.catch_up(
        FolderLog(folder / "log"), input_version(spark, data_dir, *RECORDED_POLLS)
    )
    messages = decode_readings(
        producer.sent.read().withColumn("topic", F.lit(RAW_TOPIC))
    )
    return messages.select(
        "poll_id", F.hex("msg_key").alias("key_hex"), *READING_FIELDS, "record_ts"
    )


POLL_AND_PUBLISH_READINGS_SQL = f"""
    SELECT poll_id, hex(encode(city)) AS key_hex, * EXCLUDE (poll_id) FROM {sql.POLLED_READINGS}"""


def poll_to_stored_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay recorded polls through both topics into the lake and store, and return the final window aggregates."""
    folder = resolve_work_folder(spark, work_dir, "flow")
    store = ParquetStore(folder / "store")
    producer = _build_replay_producer(folder / "jobs" / "producer", data_dir)
    log = FolderLog(folder / "log")
    producer.catch_up(log, input_version(spark, data_dir, *RECORDED_POLLS))
    WeatherPipeline(
        folder / "jobs", producer, log, store, Lake(folder / "lake")
    ).catch_up()
    return get_final_updates(
        store.read(AGGREGATES).select("id", "city", *UPDATE_FIELDS)
    ).drop("id", "updates")


# The loader cannot distinguish an empty station name from a key with no city, so both map to 'unknown'.
POLL_TO_STORED_WINDOWS_SQL = f"""
    SELECT if(city = '', 'unknown', city) AS city, time_bucket(INTERVAL 5 MINUTE, record_ts) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end, {sql.WINDOW_AVERAGES}, count(*) AS reading_count
    FROM {sql.POLLED_READINGS} WHERE length(city) <= 50 GROUP BY city, window_start"""


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's outcome under the retry policy and whether it would have succeeded without retries."""
    return polls.poll_outcomes(read_for_decoding(spark, data_dir, "api_responses"))


POLL_OUTCOMES_SQL = f"""
    SELECT poll_id, attempt AS deciding_attempt, http_status, coalesce(outcome, 'exhausted') AS outcome,
           coalesce(outcome = 'ok' AND attempt = 1, false) AS ok_without_retry
    FROM (SELECT DISTINCT poll_id FROM api_responses) LEFT JOIN {sql.RESOLVED_POLLS} USING (poll_id)"""


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather service calls, retries, failures and latency by hour."""
    return polls.summarize_service_health(read_table(spark, data_dir, "api_responses"))


API_HEALTH_SQL = """
    SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour_start, count(*) AS calls,
           count(DISTINCT poll_id) AS polls, count(*) FILTER (attempt > 1) AS retries,
           count(*) FILTER (http_status IS NULL) AS no_answer,
           count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_errors,
           count(*) FILTER (http_status >= 500) AS server_errors, avg(elapsed_ms) AS avg_ms,
           list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
    FROM (SELECT DISTINCT * FROM api_responses) GROUP BY hour_start"""


def _build_replay_producer(folder: Folder, data_dir: str) -> Producer:
    responses = read_for_decoding(folder.spark, data_dir, "api_responses")
    return Producer(
        folder, read_table(folder.spark, data_dir, "stations"), lambda _: responses
    )
