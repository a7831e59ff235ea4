"""Test helpers for inspecting physical plans and scan metrics."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests.comparison import written_frames

# Disable broadcast joins to mimic large tables, and AQE so that plans are final before execution.
STATIC_SHUFFLE_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

# The JVM does not JIT-compile methods above this bytecode size.
MAX_COMPILED_METHOD_BYTES = 8_000


def session_with(session, settings):
    """Apply settings to a session and return it. The session must not be shared between tests."""
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def plan_of(result: DataFrame) -> str:
    return result._sc._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def largest_method_bytes(result: DataFrame) -> int:
    """Return the bytecode size of the largest generated method in a non-adaptive plan."""
    code = result._sc._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "codegen"
    )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


def fact_scans(result: DataFrame) -> list[str]:
    return [
        part for part in plan_of(result).split("\n\n") if "fact_claims.parquet" in part
    ]


def paths_to_scans(result: DataFrame, table: str) -> list[list]:
    """Return the operators from each scan of a catalog table to the root of a non-adaptive plan."""

    def walk(node, ancestors: list) -> Iterator[list]:
        if node.nodeName().strip().endswith(f".{table}"):
            yield [node, *ancestors]
        children = node.children()
        for i in range(children.size()):
            yield from walk(children.apply(i), [node, *ancestors])

    return list(walk(result._jdf.queryExecution().executedPlan(), []))


def is_joined_without_shuffle(result: DataFrame, table: str) -> bool:
    """Return whether the table feeds at least one sort-merge join, always without an exchange."""
    paths = [
        [node.nodeName() for node in path] for path in paths_to_scans(result, table)
    ]
    join_inputs = [" ".join(path).rpartition("SortMergeJoin")[0] for path in paths]
    return any(join_inputs) and not any(
        "Exchange" in operators for operators in join_inputs
    )


def count_scanned_rows(result: DataFrame, table: str) -> list[int]:
    """Execute a non-adaptive plan and return the number of rows read by each scan of the table."""
    result.collect()
    scans = [path[0] for path in paths_to_scans(result, table)]
    return [scan.metrics().apply("numOutputRows").value() for scan in scans]


@contextmanager
def executed_frames() -> Iterator[list[DataFrame]]:
    """Record every DataFrame that is written, collected or counted within the context."""

    def spy_on(action):
        return lambda df: frames.append(df) or action(df)

    actions = {
        name: spy_on(getattr(ClassicDataFrame, name)) for name in ("collect", "count")
    }
    with written_frames() as frames, patch.multiple(ClassicDataFrame, **actions):
        yield frames
