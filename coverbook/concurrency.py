"""Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def alongside(spark: SparkSession, *steps: Callable[[], Any]) -> Iterator[list[Future]]:
    """Run steps in background threads, in the caller's job group, during a ``with`` block.

    Waits for all steps before propagating an exception, so no writes are left in progress.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently and return their results in submission order."""
    with alongside(spark, *steps) as futures:
        return [future.result() for future in futures]
