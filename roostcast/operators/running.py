"""Running aggregates and previous values in arrival order, for groups of any size.

A window over one group runs in one task, and one city or topic partition can hold a third of all rows.
These operators cut each group into chunks of the ordering column, work on the chunks in parallel, and pass
only one summary row per chunk through the per-group step.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_WIDTH = 1 << 18


class AssociativeAggregate(NamedTuple):
    """An associative aggregate: how to take it over rows, and how to join two of its results."""

    over_rows: Callable[[str], Column]
    of_two: Callable[[Column, Column], Column]


SUM = AssociativeAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MAX = AssociativeAggregate(F.max, F.greatest)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, AssociativeAggregate],
    earlier: DataFrame | None = None,
    chunk_width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Add ``running_<column>`` for each column in ``totals``: its total up to and including the row.

    ``order`` is unique within a group and starts with an integer column; keys are never null. ``earlier``
    holds the keys and totals of rows that came before all of these, such as those of previous batches.
    """
    place = [*keys, "chunk"]
    in_chunk = Window.partitionBy(*place).orderBy(*order)
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = _with_chunk(rows, keys, order, chunk_width).withColumns(
        {
            f"running_{name}": total.over_rows(name).over(so_far)
            for name, total in totals.items()
        }
    )

    chunks = (
        local.withColumn("closes_chunk", F.lead(order[0]).over(in_chunk).isNull())
        .filter("closes_chunk")
        .select(*place, *(F.col(f"running_{name}").alias(name) for name in totals))
    )
    if earlier is not None:
        chunks = chunks.unionByName(
            earlier.select(*keys, *totals), allowMissingColumns=True
        )
    before = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = chunks.select(
        *place,
        *(
            total.over_rows(name).over(before).alias(f"carried_{name}")
            for name, total in totals.items()
        ),
    ).dropna("all", subset=[f"carried_{name}" for name in totals])

    return local.join(carried, place, "left").select(
        *rows.columns,
        *(
            total.of_two(F.col(f"carried_{name}"), F.col(f"running_{name}")).alias(
                f"running_{name}"
            )
            for name, total in totals.items()
        ),
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    earlier: DataFrame | None = None,
    chunk_width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Add ``previous_<value>``: the value of the group's previous row, null for its first.

    ``earlier`` holds at most one row per group, with the last value before all of these rows.
    """
    previous = f"previous_{value}"
    in_chunk = Window.partitionBy(*keys, "chunk").orderBy(*order)
    whole_chunk = in_chunk.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local = _with_chunk(rows, keys, order, chunk_width).withColumns(
        {
            previous: F.lag(value).over(in_chunk),
            "opens_chunk": F.lag(order[0]).over(in_chunk).isNull(),
            "closing_value": F.last(value).over(whole_chunk),
        }
    )

    openers = local.filter("opens_chunk")
    if earlier is not None:
        seeds = earlier.select(*keys, F.col(value).alias("closing_value"))
        openers = openers.unionByName(seeds, allowMissingColumns=True)
    openers = openers.withColumn(
        previous,
        F.lag("closing_value").over(Window.partitionBy(*keys).orderBy("chunk")),
    )
    return (
        local.filter("NOT opens_chunk")
        .unionByName(openers.filter("opens_chunk"))
        .select(*rows.columns, previous)
    )


def _with_chunk(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], width: int
) -> DataFrame:
    chunked = rows.withColumn("chunk", F.expr(f"{order[0]} div {width}"))
    # Stating this up front keeps the optimizer from adding it to one of the two readers of these rows,
    # which would stop them from sharing a scan and a shuffle.
    return chunked.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, order[0], "chunk"))
    )
