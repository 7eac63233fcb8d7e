"""Helpers for creating a Spark session, reading its configuration and running concurrent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
COMPACT_BYTES_PER_TASK = 256 * 1024

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, Any]) -> SparkSession:
    """Create a session with the same SQL settings plus ``overrides``, without affecting jobs on ``spark``."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_expansion_partitions(df: DataFrame) -> int:
    """Estimate the partition count for small but compute-heavy rows, such as those exploded into one row per week.

    Based on size alone, Spark would coalesce them into a few tasks. This estimate uses every core and scales
    with the table size, capped at the number of shuffle partitions.
    """
    spark = df.sparkSession
    partitions_by_size = estimate_size_bytes(df) // COMPACT_BYTES_PER_TASK
    return min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run one Spark action per item concurrently in the caller's job group and context, preserving result order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
