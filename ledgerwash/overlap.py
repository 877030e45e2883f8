"""Run independent steps of a job concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that submit Spark jobs in separate threads, and return their results in order.

    This lets a large scan use the capacity that a sequence of small jobs leaves idle. Steps inherit
    the caller's job group. If a step fails, its exception is raised after the others finish.
    """
    # Wrap each step separately, because each thread needs its own copy of the local properties.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
