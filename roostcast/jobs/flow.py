"""The end-to-end pipeline from polling to storage, and replay of stored updates to the aggregate topic."""

from datetime import timedelta

from pyspark.sql import DataFrame

from roostcast.jobs.producer import Producer
from roostcast.operators.messages import encode_updates
from roostcast.schemas import AGGREGATE_TOPIC
from roostcast.sources.folders import Folder
from roostcast.sources.lake import Lake
from roostcast.sources.store import Store
from roostcast.sources.tables import AppendTable
from roostcast.sources.topics import MessageLog
from roostcast.streaming.averages import WindowPublisher
from roostcast.streaming.consumers import run_concurrently, build_storage_consumers


class WeatherPipeline:
    """Runs the producer, the 5-minute averages, both lake sinks and the loader, each tracking its own progress."""

    def __init__(
        self,
        folder: Folder,
        producer: Producer,
        log: MessageLog,
        store: Store,
        lake: Lake,
        grace: timedelta | None = None,
    ):
        self.producer, self.log = producer, log
        self.averages = WindowPublisher(folder / "averages", log, grace=grace)
        self.consumers = build_storage_consumers(folder, store, lake)

    def run_once(self, label: str) -> None:
        """Poll once, then run each downstream stage until it has caught up."""
        self.producer.run(self.log, label)
        self.catch_up()

    def catch_up(self) -> None:
        """Process the topic backlog in each stage downstream of the producer."""
        self.averages.catch_up(self.log)
        run_concurrently(self.consumers, self.log)

    def run_every(self, interval: timedelta) -> None:
        """Run all stages at the given interval until interrupted."""
        run_concurrently(
            {"producer": self.producer, "averages": self.averages, **self.consumers},
            self.log,
            interval,
        )


def republish_updates(
    updates_df: DataFrame, log: MessageLog, outbox: Folder, label: str
) -> DataFrame:
    """Republish stored updates to the aggregate topic, preserving their original order within each window.

    Messages are staged in a table in ``outbox``, so a later call with a new label publishes only newly stored
    updates. Returns all published messages, each with the ``id`` and window bounds of its source update.
    """
    messages_df = encode_updates(updates_df, keep=["id", "window_start", "window_end"])
    outbox_table = AppendTable(outbox, messages_df.schema.toNullable().toDDL())
    outbox_table.append(outbox_table.unseen(messages_df, ["id"]), label)
    for batch_label in outbox_table.labels():
        log.publish(
            AGGREGATE_TOPIC, outbox_table.read(batch_label), batch_label, order=["id"]
        )
    return outbox_table.read()
