"""Submit independent Spark actions concurrently so that their small stages can overlap."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 8


def _submit_all(
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable, items: Iterable
) -> dict[Future, Any]:
    # Wrapping once per item gives each thread its own copy of the caller's job group and tags.
    return {
        pool.submit(inheritable_thread_target(spark)(func), item): item
        for item in items
    }


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        return [future.result() for future in _submit_all(pool, spark, func, items)]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Call ``funcs`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda func: func(), funcs)


def map_as_completed(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[tuple[Item, Result]]:
    """Yield ``(item, result)`` pairs as they complete. Errors are raised only after all successful results."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = _submit_all(pool, spark, func, items)
        for future in as_completed(futures):
            if not future.exception():
                yield futures[future], future.result()
    for future in futures:
        future.result()
