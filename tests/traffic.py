"""Helpers for measuring a query's shuffle volume."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total shuffle records written by the exchanges in its physical plan."""
    df.toArrow()
    return _count_rows_written(df._jdf.queryExecution().executedPlan().executedPlan())


def _count_rows_written(node) -> int:
    if node.nodeName().endswith("QueryStage"):
        return _count_rows_written(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    node_row_count = metric.get().value() if metric.isDefined() else 0
    return node_row_count + sum(
        _count_rows_written(children.apply(i)) for i in range(children.size())
    )
