"""Helpers for running Spark jobs concurrently and increasing task parallelism."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to a small number of items, one thread per item, and return the results in input order.

    The threads inherit the caller's job group and scheduler pool, so cancelling the caller cancels them too.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrap once per item: wrapping copies the caller's local properties, and each thread needs its own copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition expensive rows, such as whole files, by a unique key into at least one partition per core.

    The partition count is explicit because adaptive query execution would size partitions by bytes alone.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()),
        key,
    )
