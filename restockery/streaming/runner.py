"""Helpers for configuring and starting streaming jobs.

Each job is a function from streaming DataFrames to a ``DataStreamWriter``, so it works with any source.
No job sets a watermark, so late data is never dropped. On restart, Spark replays at
most the last micro-batch, which is safe because every job's writes are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from restockery.session import (
    bounded_tasks,
    default_settings,
    estimate_shuffle_partitions,
)
from restockery.storage import materialize, scratch_scope

# Use RocksDB because state outgrows the heap. Changelog checkpointing uploads only each micro-batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Every open state store holds off-heap write buffers, even when no task is using it.
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, such as "1 minute", or ``availableNow`` if omitted.

    The number of state partitions is fixed on the first run: the session's shuffle partition count if
    explicitly set, otherwise one per core.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, _STATE_STORE_CONF | shuffle_conf):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then return."""
    start(spark, writer, checkpoint_dir).awaitTermination()


def run_available_now_with_sized_partitions(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    source_bytes: int,
) -> None:
    """Like ``run_available_now``, for a job whose state grows with its input size, ``source_bytes``.

    That size determines state partitioning on the first run, and the partitioning of the other stages on every run.
    """
    is_large = estimate_shuffle_partitions(
        spark, source_bytes
    ) > estimate_shuffle_partitions(spark, 0)
    with bounded_tasks(spark, source_bytes):
        with default_settings(spark, _UNLOAD_STATE_CONF if is_large else {}):
            query = start(spark, writer, checkpoint_dir)
        query.awaitTermination()


def foreach_update_batch(
    aggregated_df: DataFrame, process_updates: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a job that calls ``process_updates`` with the aggregate rows updated by each micro-batch.

    The rows are materialized first, so the stateful operator runs once however often they are reused, and
    ``process_updates`` can use adaptive query execution, which Spark disables inside a stateful query.
    """
    spark = aggregated_df.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_updates(materialize(batch_df, spark))

    return aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)
