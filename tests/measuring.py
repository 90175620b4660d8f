"""Helpers that measure query cost using metrics from the executed plan."""

from pyspark.sql import DataFrame


def shuffled_bytes(df: DataFrame) -> int:
    """Execute the query and return the total in-memory size of its shuffled data."""
    return sum(
        node.metrics().apply("dataSize").value()
        for node in _find_executed_nodes(df, "Exchange")
    )


def groups_per_task(df: DataFrame) -> float:
    """Execute the query and return the highest mean number of groups per task among its hash aggregations."""
    return max(
        node.metrics().apply("numOutputRows").value()
        / node.execute().getNumPartitions()
        for node in _find_executed_nodes(df, "HashAggregate")
    )


def _find_executed_nodes(df: DataFrame, node_name: str) -> list:
    df.collect()
    return [
        node
        for node in _flatten_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == node_name
    ]


def _flatten_plan(node) -> list:
    node_name = node.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return _flatten_plan(node.executedPlan())
    if node_name.endswith("QueryStage"):
        return _flatten_plan(node.plan())
    children = node.children()
    return [
        node,
        *(
            descendant
            for i in range(children.size())
            for descendant in _flatten_plan(children.apply(i))
        ),
    ]
