"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Rows expand to roughly 20x their Parquet size in a hash table or sort buffer.
_STORED_BYTES_PER_TASK = 6 << 20
_BYTES_READ_PER_TASK = 16 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_SETTINGS_LOCK, _SIZING_LOCK = RLock(), RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("restockery").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def estimate_shuffle_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the shuffle partition count from the on-disk input size.

    The result is at least the session's configured count, or the default parallelism if none is set.
    """
    min_partitions = int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, -(-input_bytes // _STORED_BYTES_PER_TASK))


@contextmanager
def bounded_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily cap task size so the task count scales with the input. Stricter session settings are preserved.

    Intended for high-cardinality aggregations, whose tasks Spark sizes by compressed bytes and a fixed
    partition count. These blocks are serialized by a lock, so one must not wait on another.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _SIZING_LOCK:
        overrides = {
            _SHUFFLE_PARTITIONS_KEY: estimate_shuffle_partitions(spark, input_bytes)
        }
        for key in (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        ):
            overrides[key] = min(
                _BYTES_READ_PER_TASK,
                parse_bytes(spark.conf.get(key, str(_BYTES_READ_PER_TASK))),
            )
        original_conf = spark.conf.getAll
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so straggler tasks and commits do not leave the cluster idle.

    Returns the results in input order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
