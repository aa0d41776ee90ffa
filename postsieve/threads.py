"""Concurrent submission of independent Spark jobs to make use of otherwise idle cores."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class SparkThreads(ThreadPoolExecutor):
    """A thread pool whose jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession, count: int):
        super().__init__(count)
        self._spark = spark

    def submit(self, func: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(func), *args, **kwargs
        )
