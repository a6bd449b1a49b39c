"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run each step in its own thread and return the results in order.

    This lets one step's jobs use executors that are idle between another's passes. Steps inherit
    the caller's job group and tags. If a step fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
