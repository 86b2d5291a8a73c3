"""Load both topics into the store, quarantining messages that the store would reject."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.operators import validation
from roostcast.operators.messages import filter_by_topic
from roostcast.operators.running import SUM, with_running_totals
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    ARRIVAL_ORDER,
    POSITION_KEY,
    RAW_TOPIC,
    READING_FIELDS,
    TOPICS,
    UPDATE_FIELDS,
)
from roostcast.sources.folders import Folder, cached
from roostcast.sources.store import AGGREGATES, READINGS, Store, StoredTable
from roostcast.sources.tables import Quarantine, VersionedTable
from roostcast.streaming.job import StreamJob

# Most IDs encode the partition and offset. The rest come from a counter that starts far below the encoded range.
MAX_ENCODED_PARTITIONS = 4096
FIRST_FALLBACK_ID = -(2**63)


class Route(NamedTuple):
    """A topic's target table, validation function and output columns."""

    table: StoredTable
    check: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]


ROUTES = {
    RAW_TOPIC: Route(READINGS, validation.check_readings, READING_FIELDS),
    AGGREGATE_TOPIC: Route(
        AGGREGATES, validation.check_updates, ("city", *UPDATE_FIELDS)
    ),
}


class Loader(StreamJob):
    """Appends every valid message to its table. Resent messages and superseded updates are kept."""

    def __init__(self, folder: Folder, store: Store, topics: Sequence[str] = TOPICS):
        super().__init__(folder)
        self.store, self.topics = store, topics
        self.rejects = Quarantine(
            folder / "rejects", validation.REJECTED_MESSAGE_SCHEMA
        )
        self.counters = {
            topic: VersionedTable(folder / "ids" / topic, "next_id BIGINT")
            for topic in topics
        }

    def write(self, batch: DataFrame, label: str) -> None:
        # Filters on a micro-batch are not pushed down to the source, so each pass would rescan all topics.
        validate = (
            validation.check_both_topics
            if len(self.topics) > 1
            else ROUTES[self.topics[0]].check
        )
        fields = dict.fromkeys(
            name for topic in self.topics for name in ROUTES[topic].columns
        )
        with cached(
            validation.project_for_caching(validate(batch), *fields)
        ) as checked:
            for topic, reason_counts in _count_exceptions(checked, self.topics).items():
                route, messages, fallback_count = (
                    ROUTES[topic],
                    filter_by_topic(checked, topic),
                    reason_counts.pop(None, 0),
                )
                accepted = validation.filter_accepted(messages).select(
                    *POSITION_KEY, *route.columns
                )
                accepted = _with_ids(
                    accepted, fallback_count, self.counters[topic], label
                )
                self.store.append(
                    route.table,
                    accepted.withColumn("ingested_at", F.current_timestamp()),
                    label,
                )
                self.rejects.append(
                    validation.filter_rejected(messages),
                    f"{label}-{topic}",
                    reason_counts,
                )

    def output(self, topic: str) -> DataFrame:
        return self.store.read(ROUTES[topic].table)


def _can_encode_id() -> Column:
    max_offset = 2**63 // MAX_ENCODED_PARTITIONS - 1
    return F.col("partition_no").between(0, MAX_ENCODED_PARTITIONS - 1) & F.col(
        "msg_offset"
    ).between(0, max_offset)


def _count_exceptions(
    checked: DataFrame, topics: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    """Count rejected messages by topic and reason. The None key counts accepted messages needing a fallback ID."""
    counts = (
        checked.filter(F.col("reason").isNotNull() | ~_can_encode_id())
        .groupBy("topic", "reason")
        .count()
        .collect()
    )
    return {
        topic: {row.reason: row["count"] for row in counts if row.topic == topic}
        for topic in topics
    }


def _with_ids(
    df: DataFrame, count: int, counter: VersionedTable, label: str
) -> DataFrame:
    """Add an ``id`` that is unique across batches and runs, increases in arrival order, and is stable on replay.

    ``count`` is the number of rows whose partition and offset cannot be encoded. These get fallback IDs
    from ``counter``.
    """
    partition = F.col("partition_no")
    offset = F.col("msg_offset")
    can_encode = _can_encode_id()
    encoded_df = df.filter(can_encode).withColumn(
        "id", offset * MAX_ENCODED_PARTITIONS + partition
    )
    fallback_df = df.filter(~can_encode)
    if not count:
        return encoded_df
    counter.replace(
        counter.read().selectExpr(
            f"coalesce(max(next_id), {FIRST_FALLBACK_ID}) + {count} next_id"
        ),
        label,
    )
    first_id = counter.read().first().next_id - count
    numbered_df = with_running_totals(
        fallback_df.withColumns({"all": F.lit(0), "one": F.lit(1)}),
        ["all"],
        ARRIVAL_ORDER,
        {"one": SUM},
    )
    return encoded_df.unionByName(
        numbered_df.select(
            *df.columns, (F.col("running_one") - 1 + first_id).alias("id")
        )
    )
