"""Plan and submit independent Spark jobs concurrently to keep the cluster utilized."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `func` to each item concurrently and return the results keyed by item.

    A failure does not cancel the other calls. Once all have finished, the first exception in
    input order is raised.
    """
    items = list(items)
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(copy_context().run, inherit_job_group(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(*funcs: Callable[[], Result]) -> list[Result]:
    """Run `funcs` concurrently and return their results in input order."""
    return list(map_concurrently(lambda func: func(), funcs).values())
