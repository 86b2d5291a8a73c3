"""Independent consumers of one message log, started and stopped together."""

import logging
import time
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roostcast.operators.validation import UNREADABLE_CONDITIONS
from roostcast.schemas import AGGREGATE_TOPIC, RAW_TOPIC
from roostcast.sources.folders import Folder
from roostcast.sources.lake import Lake
from roostcast.sources.store import Store
from roostcast.sources.topics import MessageSource
from roostcast.streaming.lake_sink import LakeSink
from roostcast.streaming.loader import Loader

logger = logging.getLogger(__name__)

MONITOR_INTERVAL_SECONDS = 0.1
# A query runs its first batch immediately; this trigger interval is long enough that a second never starts.
SINGLE_BATCH_INTERVAL = timedelta(days=36_500)


class Startable(Protocol):
    def start(
        self, source: MessageSource, every: timedelta | None
    ) -> StreamingQuery: ...


def build_storage_consumers(
    folder: Folder, store: Store, lake: Lake
) -> dict[str, Loader | LakeSink]:
    """Build the loader and both lake sinks, each with its own checkpoint."""
    return {
        "loader": Loader(folder / "loader", store),
        "raw_lake": LakeSink(folder / "raw_lake", lake, RAW_TOPIC),
        "aggregate_lake": LakeSink(folder / "aggregate_lake", lake, AGGREGATE_TOPIC),
    }


def run_concurrently(
    jobs: Mapping[str, Startable],
    source: MessageSource,
    every: timedelta | None = None,
    one_batch: bool = False,
) -> None:
    """Run jobs concurrently: until caught up, on a trigger interval until interrupted, or for ``one_batch`` each.

    If a job fails, the error is logged and the others continue. Failures are raised as an ``ExceptionGroup``
    once all jobs have terminated.
    """
    active_queries: dict[str, StreamingQuery] = {}
    failures: dict[str, Exception] = {}

    def record_failure(name: str, error: Exception) -> None:
        logger.error("Consumer %s failed: %s", name, error)
        failures[name] = error

    try:
        for name, job in jobs.items():
            try:
                active_queries[name] = job.start(
                    source, SINGLE_BATCH_INTERVAL if one_batch else every
                )
            except Exception as error:
                record_failure(name, error)
        while active_queries:
            time.sleep(MONITOR_INTERVAL_SECONDS)
            for name, query in list(active_queries.items()):
                if one_batch and query.lastProgress:
                    query.stop()
                if not query.isActive and (
                    error := active_queries.pop(name).exception()
                ):
                    record_failure(name, error)
    finally:
        for query in active_queries.values():
            query.stop()
    if failures:
        raise ExceptionGroup(
            f"Consumers failed: {', '.join(failures)}", list(failures.values())
        )


def account(consumers: Mapping[str, Loader | LakeSink]) -> DataFrame:
    """Count the total (output plus rejected) and unreadable messages per consumer and topic."""
    counts = []
    for name, consumer in consumers.items():
        for topic in consumer.topics:
            rejected_df = (
                consumer.rejects.read().filter(F.col("topic") == topic).select("reason")
            )
            processed_df = rejected_df.unionByName(
                consumer.output(topic).select(), allowMissingColumns=True
            )
            counts.append(
                processed_df.select(
                    F.lit(name).alias("consumer"),
                    F.lit(topic).alias("topic"),
                    F.count("*").alias("messages"),
                    F.count_if(F.col("reason").isin(*UNREADABLE_CONDITIONS)).alias(
                        "unreadable"
                    ),
                )
            )
    return reduce(DataFrame.unionByName, counts)
