"""Concurrent submission of independent Spark jobs, so small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Input = TypeVar("Input")
Output = TypeVar("Output")

_MAX_CONCURRENT_JOBS = 20


def run_concurrently(
    spark: SparkSession, action: Callable[[Input], Output], inputs: Iterable[Input]
) -> list[Output]:
    """Run ``action`` on each input concurrently in the caller's job group and wait for results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrapping once per call gives each thread its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in inputs
        ]
    return [future.result() for future in futures]
