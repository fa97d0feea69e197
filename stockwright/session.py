"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs; resource sizing is left to the cluster."""
    builder = SparkSession.builder.appName("stockwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, so small jobs can use task slots a large one leaves idle.

    Results are returned in input order. If a job fails, its error is raised after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
