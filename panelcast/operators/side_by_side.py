"""Concurrent submission of independent Spark jobs, so small stages don't leave executors idle."""

import logging
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


@dataclass(frozen=True)
class Outcomes(Generic[Item, Result]):
    """Results of successful items and exceptions of failed items."""

    results: dict[Item, Result]
    errors: dict[Item, Exception]

    def all_results(self) -> dict[Item, Result]:
        """Return the results, or raise the first error if any item failed."""
        for error in self.errors.values():
            raise error
        return self.results


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `func` to each distinct item concurrently. Raise the first error once all finish."""
    return _run(spark, func, items).all_results()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run tasks concurrently and return their results in input order."""
    return list(
        map_concurrently(
            spark, lambda index: tasks[index](), range(len(tasks))
        ).values()
    )


def try_map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    log_prefix: str,
) -> Outcomes[Item, Result]:
    """Like `map_concurrently`, but log errors with `log_prefix` and return them without raising."""
    outcomes = _run(spark, func, items)
    for item, error in outcomes.errors.items():
        logger.error("%s %s failed: %s", log_prefix, item, error)
    return outcomes


def _run(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Outcomes[Item, Result]:
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Each thread inherits its own copy of the job group, so cancellation applies to all jobs.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in dict.fromkeys(items)
        }
    errors = {
        item: future.exception()
        for item, future in futures.items()
        if future.exception()
    }
    results = {
        item: future.result() for item, future in futures.items() if item not in errors
    }
    return Outcomes(results, errors)
