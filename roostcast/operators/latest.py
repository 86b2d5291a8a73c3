"""Top-N and latest-row selection per group. Rows are reduced before the shuffle to keep hot keys cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostcast.schemas import ARRIVAL_ORDER


def get_max_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the maximum ``order_by`` values in each group. Nulls sort lowest.

    ``aggregates`` are computed over the whole group and added to that row, replacing columns of the same name.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    max_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("best"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    new_columns = [name for name in aggregates if name not in df.columns]
    return max_rows.select(
        *(f"best.{name}" if name in value_columns else name for name in df.columns),
        *new_columns,
    )


def least_first(integer: str) -> Column:
    """Reverse the sort order of an integer column for ``get_max_row_per_group``, without overflow."""
    return F.bitwise_not(integer)


def get_latest_messages(
    messages: DataFrame, count: int, keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Return the latest ``count`` messages in each group, by arrival order.

    For ``count`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task applies the
    per-group limit before the shuffle.
    """
    window_spec = Window.partitionBy(*keys).orderBy(*map(F.desc, ARRIVAL_ORDER))
    return (
        messages.withColumn("age", F.row_number().over(window_spec))
        .filter(F.col("age") <= count)
        .drop("age")
    )


def get_top_n_rows(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows by ``order_by`` with a 1-based ``row_no``. Only those rows go to a single task."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*")
    )
