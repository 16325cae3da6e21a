"""Helpers for inspecting executed Spark physical plans."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def execute_and_get_plan(df: DataFrame):
    """Execute `df` and return the root of its final physical plan."""
    df.toArrow()
    return df._jdf.queryExecution().executedPlan()


def nodes(root, name: str = "") -> Iterator:
    """Yield plan nodes whose class name contains `name`. Reused exchanges are leaf nodes."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if name in node.getClass().getSimpleName():
            yield node


def get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def columns(node) -> list[str]:
    return re.sub(r"#\d+L?", "", node.output().mkString(" ")).split()


def find_file_scans(root, column: str) -> list:
    """Return the file scan nodes that read `column`."""
    return [scan for scan in nodes(root, "FileSourceScan") if column in columns(scan)]


def get_shuffle_row_counts(root, column: str) -> list[int]:
    """Return the number of rows written by each shuffle whose output includes `column`."""
    shuffles = (
        node for node in nodes(root, "ShuffleExchange") if column in columns(node)
    )
    return [get_metric(shuffle, "shuffleRecordsWritten") for shuffle in shuffles]
