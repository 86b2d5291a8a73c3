"""Producer job that polls the weather service and publishes readings to the raw topic."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roostcast.operators.messages import encode_readings
from roostcast.operators.polls import flatten_polls
from roostcast.schemas import RAW_TOPIC, RESPONSE_SCHEMA
from roostcast.sources.folders import Folder, cached
from roostcast.sources.service import WeatherService
from roostcast.sources.tables import AppendTable, Quarantine
from roostcast.sources.topics import MessageLog
from roostcast.streaming.job import start_batches

POLL_INTERVAL = timedelta(seconds=30)
SENT_MESSAGE_SCHEMA = (
    "poll_id BIGINT, msg_key BINARY, msg_value BINARY, record_ts TIMESTAMP"
)
FAILED_POLL_SCHEMA = (
    "poll_id BIGINT, city STRING, record_ts TIMESTAMP, http_status INT, reason STRING"
)

# Takes a run label and returns that run's API responses, matching ``schemas.RESPONSE_SCHEMA``.
Poller = Callable[[str], DataFrame]


def make_live_poller(
    service: WeatherService, stations: DataFrame, folder: Folder
) -> Poller:
    """Return a poller that calls the service once per label and station and logs every attempt to a table."""
    responses = AppendTable(folder, RESPONSE_SCHEMA)

    def poll(label: str) -> DataFrame:
        responses.append(service.poll(stations, label), label)
        return responses.read(label)

    return poll


class Producer:
    """Publishes one message per successful poll and quarantines failed polls with their failure reason.

    The ``sent`` table acts as an outbox: messages are written to it first and then published from it, so a
    retry with the same label sends identical messages.
    """

    def __init__(self, folder: Folder, stations: DataFrame, poller: Poller):
        self.folder = folder
        self.stations = stations
        self.poll = poller
        self.sent = AppendTable(folder / "sent", SENT_MESSAGE_SCHEMA)
        self.failed = Quarantine(folder / "failed", FAILED_POLL_SCHEMA)

    def run(self, log: MessageLog, label: str) -> None:
        """Poll once, publish the readings, and block until all of them are delivered."""
        with cached(flatten_polls(self.poll(label), self.stations)) as polls:
            self.sent.append(_encode_successful_polls(polls), label)
            self.failed.append(_select_failed_polls(polls), label)
        self._publish(log, label)

    def catch_up(self, log: MessageLog, label: str) -> None:
        """Like ``run``, but incremental, for a growing poll history whose ``label`` changes as polls are added.

        Polls already sent and failures already reported under an earlier label are skipped.
        """
        with cached(
            flatten_polls(
                self.sent.unseen(self.poll(label), ["poll_id"]), self.stations
            )
        ) as polls:
            self.sent.append(_encode_successful_polls(polls), label)
            self.failed.append(
                self.failed.unseen(_select_failed_polls(polls), ["poll_id", "reason"]),
                label,
            )
        for sent_label in self.sent.labels():
            self._publish(log, sent_label)

    def start(
        self, log: MessageLog, every: timedelta = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start a streaming query that calls ``run`` at a fixed interval, completing any interrupted run first."""
        ticks = (
            self.folder.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return start_batches(
            ticks,
            lambda _, label: self.run(log, label),
            self.folder / "checkpoint",
            every,
        )

    def _publish(self, log: MessageLog, label: str) -> None:
        log.publish(
            RAW_TOPIC, self.sent.read(label), label, order=["record_ts", "poll_id"]
        )


def _encode_successful_polls(polls: DataFrame) -> DataFrame:
    return encode_readings(polls.filter("reason IS NULL"), keep=["poll_id"])


def _select_failed_polls(polls: DataFrame) -> DataFrame:
    return polls.filter("reason IS NOT NULL").select(
        "poll_id", "city", "record_ts", "http_status", "reason"
    )
