"""Tests for Kafka options, file-backed topics, the JDBC store and the weather service client. No server is required."""

import math
from datetime import UTC, datetime, timedelta
from io import BytesIO
from threading import Event
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from roostcast.jobs.producer import Producer, make_live_poller
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    MESSAGE_SCHEMA,
    RAW_TOPIC,
    RESPONSE_SCHEMA,
    SERVICE_FIELDS,
    STATION_SCHEMA,
    TOPICS,
)
from roostcast.settings import Settings
from roostcast.sources import service
from roostcast.sources.topics import (
    FolderLog,
    KafkaLog,
    from_kafka_records,
    to_kafka_records,
)
from tests.compare import assert_same_rows, collect_rows
from tests.tables import at, make_dataframe, to_json

# Dummy credentials for testing.
API_KEY = "made-up-key"
API_SECRET = 'made-up"secret'
OUTGOING_MESSAGE_SCHEMA = (
    "place INT, msg_key BINARY, msg_value BINARY, record_ts TIMESTAMP"
)
RESPONSE_BODY = to_json(
    {
        "current": {
            "time": "2025-04-07T15:00",
            **dict.fromkeys(SERVICE_FIELDS.values(), 1),
        }
    }
).decode()


@pytest.mark.parametrize(
    ("key", "secret"), [(None, None), (API_KEY, None), ("", API_SECRET)]
)
def test_kafka_auth_requires_both_key_and_secret(spark, key, secret):
    options = KafkaLog(spark, "broker:9092", key, secret).connection_options()
    assert options == {"kafka.bootstrap.servers": "broker:9092"}


def test_kafka_stream_options(spark):
    log = KafkaLog(spark, "broker:9092", API_KEY, API_SECRET)
    options = log.stream_options(TOPICS)
    assert options["subscribe"] == "weather-raw,weather-aggregated"
    assert options["startingOffsets"] == "earliest"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="made-up-key" password="made-up\\"secret";'
    )
    assert "secret" not in repr(log)
    timestamp_options = KafkaLog(
        spark, "broker:9092", start=datetime(1970, 1, 2, tzinfo=UTC)
    ).stream_options(TOPICS)
    assert timestamp_options["startingTimestamp"] == "86400000"


def test_kafka_records_map_to_messages_and_back(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    rows = [
        (b"k", b"%d" % offset, RAW_TOPIC, 3, offset, at("2025-01-01"))
        for offset in (2, 1)
    ]
    records = make_dataframe(spark, schema, rows)
    messages = from_kafka_records(records)
    assert messages.dtypes == make_dataframe(spark, MESSAGE_SCHEMA, []).dtypes
    assert collect_rows(to_kafka_records(messages, order=["msg_offset"])) == [
        (b"k", b"1"),
        (b"k", b"2"),
    ]


def test_folder_log_assigns_increasing_offsets_across_batches(spark, folder):
    log = FolderLog(folder)

    def publish(positions, label, order=()):
        rows = [
            (position, b"busy", b"%03d" % position, at("2025-01-01"))
            for position in positions
        ]
        log.publish(
            RAW_TOPIC,
            make_dataframe(spark, OUTGOING_MESSAGE_SCHEMA, rows),
            label,
            order,
        )

    publish(reversed(range(50)), "first", ["place"])
    publish([], "empty")
    publish(range(50), "first")
    publish([50] * 20, "unordered")
    offsets, values = zip(
        *sorted(collect_rows(log.read([RAW_TOPIC]).select("msg_offset", "msg_value"))),
        strict=True,
    )
    assert list(map(int, values)) == [*range(50), *[50] * 20]
    assert len(set(offsets)) == 70
    assert log.read([AGGREGATE_TOPIC]).isEmpty()


@pytest.mark.parametrize(
    ("statuses", "pauses"),
    [
        ([200], []),
        ([501], []),
        ([None, 503, 404], [1, 2]),
        ([500, 502, 504, 500], [1, 2, 4]),
    ],
)
def test_retries_transient_errors_with_exponential_backoff(
    monkeypatch, statuses, pauses
):
    sleep_calls = []
    monkeypatch.setattr(
        service, "time", SimpleNamespace(sleep=sleep_calls.append, monotonic=lambda: 0)
    )
    client = service.WeatherService(
        lambda station, attempt: (statuses[attempt - 1], None)
    )
    assert [
        call["http_status"] for call in client.attempts({"poll_id": 1, "city": "a"})
    ] == statuses
    assert sleep_calls == pauses


def test_http_transport_requests_all_measures_and_handles_errors(monkeypatch):
    calls = []
    failures = [HTTPError("", 503, "", {}, BytesIO(b"later")), TimeoutError()]

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        if failures:
            raise failures.pop()
        return addinfourl(BytesIO("°".encode()), {}, url, 200)

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    transport = service.HttpTransport("https://weather.example/v1")
    responses = [
        transport({"lat": -40.5, "lon": 175.0}, attempt) for attempt in (1, 2, 3)
    ]
    assert responses == [(None, None), (503, "later"), (200, "°")]
    current_fields = "temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation,pressure_msl,cloud_cover"
    query = f"latitude=-40.5&longitude=175.0&current={current_fields}&timezone=Pacific/Auckland"
    assert calls[0] == (f"https://weather.example/v1?{query}", 10)


def test_producer_publishes_successful_polls_and_records_failures(spark, folder):
    responses = {
        "flaky": [(503, None), (200, RESPONSE_BODY)],
        "down": [(None, None)] * 4,
        "garbled": [(200, "<html>")],
    }
    client = service.WeatherService(
        lambda station, attempt: responses[station["city"]][attempt - 1],
        backoff_seconds=0,
    )
    stations = make_dataframe(
        spark, STATION_SCHEMA, [(city, -40.0, 175.0) for city in responses]
    )
    log = FolderLog(folder / "log")
    producer = Producer(
        folder / "producer",
        stations,
        make_live_poller(client, stations, folder / "responses"),
    )
    for _ in range(2):
        producer.run(log, "once")
    assert producer.poll("once").count() == 7
    assert collect_rows(log.read([RAW_TOPIC]).select("msg_key")) == [(b"flaky",)]
    failed_polls = producer.failed.read().select("city", "reason")
    assert_same_rows(failed_polls, [("down", "exhausted"), ("garbled", "bad_payload")])


def test_producer_runs_on_schedule(spark, folder):
    labels, third_run_started = [], Event()

    def poll(label):
        labels.append(label)
        if len(labels) == 3:
            third_run_started.set()
            raise InterruptedError("two runs are enough")
        return make_dataframe(
            spark,
            RESPONSE_SCHEMA,
            [(len(labels), 1, "a", at("2025-04-07"), 200, 5, RESPONSE_BODY)],
        )

    log = FolderLog(folder / "log")
    stations = make_dataframe(spark, STATION_SCHEMA, [("a", -40.0, 175.0)])
    query = Producer(folder / "producer", stations, poll).start(
        log, every=timedelta(milliseconds=10)
    )
    assert third_run_started.wait(120)
    query.stop()
    assert log.read([RAW_TOPIC]).count() == 2
