"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 6


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield `submit(job, *args)`, which runs a job in the caller's job group. Waits for all jobs on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield lambda job, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item and return the results in order. A failure is raised only after all jobs finish."""
    with job_pool(spark) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]
