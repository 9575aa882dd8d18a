"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
Action = Callable[[], Any]

MAX_CONCURRENT_ACTIONS = 8

# Static options that cannot be changed after the session starts.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # One run generates several hundred classes, many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless set by the cluster or the caller. Neither these nor the startup options affect results.
DEFAULT_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above this size, so cleaning a very wide table is faster with split methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Two streaming queries keep every message id in state, which would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tidyward").config(
        map={**STARTUP_OPTIONS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_OPTIONS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Action], Future]]:
    """Yield a function that submits a Spark action asynchronously, so that the cluster is not left idle.

    Actions start in submission order. Exiting the context waits for all of them and raises the first failure
    in that order.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    futures: list[Future] = []

    def submit(action: Action) -> Future:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        futures.append(future)
        return future

    try:
        yield submit
    finally:
        pool.shutdown()
        for future in futures:
            future.result()


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``action`` on every item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
