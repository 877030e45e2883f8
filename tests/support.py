"""Helpers for loading tables into Python and comparing Spark results with expected rows."""

import math
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq

from ledgerwash.scratch import checkpoint


class Tables(dict):
    """Lazily load a data folder's tables as lists of dicts, sorted by their first column."""

    def __init__(self, folder):
        super().__init__()
        self.folder = str(folder)

    def __missing__(self, name):
        table = pq.read_table(Path(self.folder, f"{name}.parquet"))
        self[name] = table.sort_by(table.column_names[0]).to_pylist()
        return self[name]


def submit_jobs_concurrently(request, test_function, run_job):
    """Submit the jobs for a parametrized test's selected cases to a thread pool.

    Query planning dominates small jobs, so this is much faster than running them sequentially.
    Use as a fixture body. Yields a dict of result futures keyed by the ``name`` parameter.
    """
    cases = (item for item in request.session.items if item.function is test_function)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda name: checkpoint(run_job(name)), name)
        for name in (case.callspec.params["name"] for case in cases)
    }
    pool.shutdown(cancel_futures=True)


def collect_rows(df):
    """Collect rows as tuples, in no particular order, with timestamps converted to UTC."""
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in df.collect()
    ]


def iter_executed_plan_nodes(df):
    """Execute ``df`` and yield the nodes of its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            yield node
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]


def count_scanned_rows(df):
    """Execute ``df`` and return the number of rows read from Parquet files."""
    scans = (
        node
        for node in iter_executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def recorded_scans(spark):
    """Yield a list that is populated on exit with the columns of each Parquet scan in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return {
            executions.apply(index).executionId() for index in range(executions.size())
        }

    previous_ids = get_execution_ids()
    yield scans
    for execution_id in get_execution_ids() - previous_ids:
        nodes = status_store.planGraph(execution_id).allNodes()
        for node in (nodes.apply(index) for index in range(nodes.size())):
            if node.name().startswith("Scan parquet"):
                scans.append(set(re.findall(r"(\w+)#", node.desc().partition("]")[0])))


def measure_shuffle_sizes(df):
    """Execute ``df`` and return the uncompressed size of each shuffle in bytes."""
    shuffles = (
        node for node in iter_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    return [shuffle.metrics().apply("dataSize").value() for shuffle in shuffles]


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the expected rows (tuples or dicts), in any order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    columns = df.columns
    expected_counts = Counter(
        tuple(row[name] for name in columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    )
    actual_counts = Counter(collect_rows(df))
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    if len(missing) == len(extra):
        mismatches = [
            pair for pair in zip(missing, extra) if not all(map(_is_close, *pair))
        ]
        missing, extra = [pair[0] for pair in mismatches], [
            pair[1] for pair in mismatches
        ]
    assert not missing and not extra, (
        f"{columns}: {len(missing)} rows missing, such as {missing[:3]}; "
        f"{len(extra)} unexpected, such as {extra[:3]}"
    )


def _is_number(value):
    return isinstance(value, (int, float))


def _is_close(left, right):
    if _is_number(left) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def _sort_key(row):
    text_keys = [repr(value) if not _is_number(value) else "" for value in row]
    return text_keys, [round(value, 6) for value in row if _is_number(value)]
