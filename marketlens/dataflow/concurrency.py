"""Submit independent Spark jobs concurrently so that short jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_JOBS = 8


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run ``jobs`` concurrently in the caller's job group and return their results in order.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
