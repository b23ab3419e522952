"""Submit independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run ``job`` for each name in a thread pool. All jobs finish before the first failure is raised."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
