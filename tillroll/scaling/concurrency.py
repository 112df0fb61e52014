"""Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in argument order.

    If any fail, raise the error of the first failed action in that order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
