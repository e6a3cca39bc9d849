"""Run independent Spark actions concurrently so stragglers don't leave cores idle."""

from collections.abc import Callable
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(pool: Executor, spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Submit an action with the caller's session, job tags and scratch directory."""
    context = copy_context()

    @inheritable_thread_target(spark)
    def run_in_context() -> Any:
        # Python data sources are looked up in the thread's active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return context.run(action)

    return pool.submit(run_in_context)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
