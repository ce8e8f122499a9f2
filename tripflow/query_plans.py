"""Utilities for inspecting Spark query plans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame

# A JVM plan node: a logical operator, physical operator or expression.
Node = Any


def items(collection: Any) -> Iterator:
    """Iterate over a Scala collection."""
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def walk_plan(plan: Node, parent: Node = None) -> Iterator[tuple[Node, Node]]:
    """Yield ``(node, parent)`` for every operator in a plan and its subqueries."""
    yield plan, parent
    for child in _child_nodes(plan):
        yield from walk_plan(child, plan)
    for subquery in items(plan.subqueries()):
        yield from walk_plan(subquery)


def find_file_scans(df: DataFrame) -> list[Node]:
    """Return the file scan nodes in the DataFrame's own executed plan, possibly with duplicates."""
    operators = (node for node, _ in walk_plan(df._jdf.queryExecution().executedPlan()))
    return [node for node in operators if node.productPrefix() == "FileSourceScanExec"]


def sum_metric(operators: list[Node], name: str) -> int:
    """Sum a metric across the operators that report it, deduplicating by metric ID."""
    metrics = (
        metric for node in operators for metric in items(node.metrics().get(name))
    )
    return sum({metric.id(): metric.value() for metric in metrics}.values())


def _child_nodes(plan: Node) -> Iterable[Node]:
    if plan.nodeName() == "AdaptiveSparkPlan":
        # AQE replaces some operators at runtime and drops others that have run, so walk both plans.
        return plan.inputPlan(), plan.executedPlan()
    return (
        [plan.plan()]
        if plan.nodeName().endswith("QueryStage")
        else items(plan.children())
    )
