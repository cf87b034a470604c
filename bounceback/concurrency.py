"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_ACTIONS_SETTING = "spark.bounceback.parallelActions"
DEFAULT_PARALLEL_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool to improve executor utilization.

    Threads inherit the caller's job group and tags, so cancelling by either stops all actions.
    """
    max_workers = int(
        spark.conf.get(PARALLEL_ACTIONS_SETTING, str(DEFAULT_PARALLEL_ACTIONS))
    )
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run distinct ``actions`` concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
