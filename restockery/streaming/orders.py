"""Exactly-once streaming ingestion of order lines into the lake.

Both jobs deduplicate against the target table instead of keeping streaming state, which
would have to hold a second copy of the full history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from restockery.functions.aggregates import total
from restockery.jobs.ingest import land_orders
from restockery.operators.cleaning import filter_dated_orders, filter_store_order_lines
from restockery.schemas import DATE, INT, TEXT, build_schema
from restockery.session import estimate_shuffle_partitions
from restockery.sinks.append_table import AppendTable
from restockery.sources.lake import Lake
from restockery.sources.tables import stream_table
from restockery.storage import scratch_folder, scratch_scope, estimate_source_bytes
from restockery.streaming.runner import run_available_now

_DATED_LINES_SCHEMA = build_schema(
    order_date=DATE,
    store_id=TEXT,
    order_id=TEXT,
    sku_id=TEXT,
    quantity=INT,
    order_timestamp=TEXT,
)


def land_arriving_files(order_files_df: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a job that ingests each micro-batch of order files using the same rules as batch ingestion."""

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            land_orders(lake, batch_df)

    return order_files_df.writeStream.foreachBatch(ingest_batch)


def deduplicated_lines_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of deduplicated order lines."""
    return AppendTable(
        spark, path, _DATED_LINES_SCHEMA, "order_date", ["store_id", "order_timestamp"]
    )


def deduplicate_order_lines(
    orders_df: DataFrame, table: AppendTable
) -> DataStreamWriter:
    """Build a job that appends order lines with a date, store and SKU, deduplicating on all six columns.

    Each micro-batch is range-partitioned in the table's sort order, with a partition count based on its size. This single
    shuffle co-locates duplicates, keeps each task within memory, and limits it to a few dates and so few output files.
    """
    range_columns = list(
        dict.fromkeys([table.day_column, *table.cluster_by, *_DATED_LINES_SCHEMA.names])
    )

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        partitioned_df = batch_df.repartitionByRange(
            estimate_shuffle_partitions(
                batch_df.sparkSession, estimate_source_bytes(batch_df)
            ),
            *range_columns,
        )
        table.append_new(partitioned_df.distinct(), key=_DATED_LINES_SCHEMA.names)

    return filter_store_order_lines(orders_df).writeStream.foreachBatch(append_batch)


def stream_ingest_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream order files into the lake and return the ingested lines. Reuse ``work_dir`` to resume the stream."""
    work_dir = work_dir or scratch_folder(spark, "stream")
    lake = Lake(spark, data_dir, f"{work_dir}/lake")
    run_available_now(
        spark,
        land_arriving_files(stream_table(spark, data_dir, "order_files"), lake),
        f"{work_dir}/checkpoint",
    )
    return filter_dated_orders(lake.landed_orders.read()).select(
        *_DATED_LINES_SCHEMA.names
    )


def stream_dedup_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream order lines into a deduplicated table and return its line count and units per day and store."""
    work_dir = work_dir or scratch_folder(spark, "stream")
    table = deduplicated_lines_table(spark, f"{work_dir}/distinct_lines")
    run_available_now(
        spark,
        deduplicate_order_lines(stream_table(spark, data_dir, "orders_raw"), table),
        f"{work_dir}/checkpoint",
    )
    by_date_and_store = table.read().groupBy("order_date", "store_id")
    return by_date_and_store.agg(
        F.count("*").alias("line_count"), total("quantity").alias("units")
    )
