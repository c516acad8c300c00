"""Spark session setup and helpers for concurrent actions and expression caching."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# These settings only affect performance; job results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes only a few month partitions, so it can keep a file open for each and skip the sort.
    _OPEN_FILES_SETTING: "16",
    # One job generates more classes than the default codegen cache holds, and evicted classes lose their JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "4096",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("costloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let tasks keep one file open per output partition, unless the session already configures this.

    Otherwise Spark sorts each task's rows and spills many times their stored size. There is no equivalent writer
    option. The setting is never reverted, because that would break a write that another thread has just planned.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, RECOMMENDED_SETTINGS[_OPEN_FILES_SETTING])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Returns their results in order. If any fails, the others still finish before the error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def cache_expressions(build: Callable[..., Any]) -> Callable[..., Any]:
    """Cache the large column expressions returned by `build`, since creating each node requires a JVM call."""
    cached = lru_cache(maxsize=8)(lambda context, *args: build(*args))
    return wraps(build)(lambda *args: cached(SparkContext.getOrCreate(), *args))
