"""Spark session setup and utilities."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet keeps no min/max statistics for Spark's default INT96 timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run starts many short-lived streams. Without these, each would recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Session setting: target rows per task for steps that derive their parallelism from a row count.
ROWS_PER_TASK_SETTING = "spark.pitlake.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = "150000"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("pitlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it explicitly.

    Shuffle files would otherwise accumulate until the next JVM garbage collection. Blocks may overlap across threads.
    """
    with _shuffle_cleanup_lock:
        owns_setting = (
            spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Does not trigger a job."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_settings_for_row_count(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Return settings that scale the number of tasks with ``row_count``, keeping task size bounded."""
    num_tasks = 1 + row_count // int(
        spark.conf.get(ROWS_PER_TASK_SETTING, _DEFAULT_ROWS_PER_TASK)
    )
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return {}
    min_partitions = str(max(num_tasks, spark.sparkContext.defaultParallelism))
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": min_partitions,
        "spark.sql.files.minPartitionNum": min_partitions,
    }


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently. Waits for all of them before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive downstream work uses every core.

    A large input already has more splits than cores and is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )
