"""Streaming stock positions, and shortage alerts where demand exceeds free stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from restockery.functions.aggregates import total
from restockery.functions.text import is_non_empty
from restockery.operators.cleaning import filter_dated_orders
from restockery.operators.frames import collect_distinct_dates, union_by_name
from restockery.operators.stock import (
    filter_complete_stock,
    max_stock_aggregates,
    with_free_stock,
)
from restockery.schemas import DATE, INT, LONG, TEXT, build_schema
from restockery.sinks.keyed_table import KeyedTable
from restockery.sources.tables import stream_table, table_path
from restockery.storage import scratch_folder, get_size_bytes
from restockery.streaming.runner import (
    run_available_now,
    run_available_now_with_sized_partitions,
    foreach_update_batch,
)

_SKU_DAY_KEY = ["sku_id", "business_date"]


def current_stock_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest stock snapshot per warehouse and SKU."""
    schema = build_schema(
        warehouse_id=TEXT,
        sku_id=TEXT,
        stock_date=DATE,
        available_stock=INT,
        reserved_stock=INT,
        free_stock=LONG,
    )
    return KeyedTable(spark, path, schema, key=("sku_id", "warehouse_id"))


def positions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the positions table: per SKU and day, a free stock row per warehouse and a null-warehouse demand row."""
    schema = build_schema(
        business_date=DATE, sku_id=TEXT, warehouse_id=TEXT, demand=LONG, free_stock=LONG
    )
    return KeyedTable(
        spark,
        path,
        schema,
        key=(*_SKU_DAY_KEY, "warehouse_id"),
        day_column="business_date",
    )


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of open shortage alerts."""
    schema = build_schema(
        business_date=DATE, sku_id=TEXT, demand=LONG, free_stock=LONG, shortfall=LONG
    )
    return KeyedTable(spark, path, schema, key=_SKU_DAY_KEY, day_column="business_date")


def track_latest_stock(stock_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a job that upserts the latest snapshot per SKU and warehouse. Using max makes arrival order irrelevant."""
    latest_df = (
        filter_complete_stock(stock_df)
        .groupBy("sku_id", "warehouse_id")
        .agg(
            F.max(F.struct("stock_date", "available_stock", "reserved_stock")).alias(
                "latest"
            )
        )
        .select("sku_id", "warehouse_id", "latest.*")
    )
    return foreach_update_batch(with_free_stock(latest_df), table.upsert)


def track_shortages(
    orders_df: DataFrame, stock_df: DataFrame, positions: KeyedTable, alerts: KeyedTable
) -> DataStreamWriter:
    """Build a job that opens, updates and closes alerts for SKUs whose daily demand exceeds the reported free stock.

    A stream-stream join would keep every row of both sides in state indefinitely. Instead, the streams are
    unioned and aggregated into positions, and the SKUs and days with an updated position are re-evaluated.
    """
    lines_df = filter_dated_orders(
        orders_df.filter(is_non_empty("sku_id"))
    ).withColumnRenamed("order_date", "business_date")
    snapshots_df = filter_complete_stock(stock_df).withColumnRenamed(
        "stock_date", "business_date"
    )
    positions_df = (
        union_by_name([lines_df, snapshots_df])
        .groupBy(*_SKU_DAY_KEY, "warehouse_id")
        .agg(total("quantity").alias("demand"), *max_stock_aggregates())
        .transform(with_free_stock)
        .select(*positions.schema.names)
    )

    def upsert_positions_and_alerts(updates_df: DataFrame) -> None:
        positions.upsert(updates_df)
        balances_df = (
            positions.read(collect_distinct_dates(updates_df, "business_date"))
            .groupBy(*_SKU_DAY_KEY)
            .agg(
                F.sum("demand").alias("demand"), F.sum("free_stock").alias("free_stock")
            )
            .join(updates_df.hint("merge"), _SKU_DAY_KEY, "left_semi")
            .filter(F.col("free_stock").isNotNull())
            .withColumn("shortfall", F.col("demand") - F.col("free_stock"))
        )
        alerts.upsert(balances_df, delete_when=F.expr("demand <= 0 OR shortfall <= 0"))

    return foreach_update_batch(positions_df, upsert_positions_and_alerts)


def stream_latest_stock(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream snapshots into the current stock table and return it. Reuse ``work_dir`` to resume the stream."""
    work_dir = work_dir or scratch_folder(spark, "stream")
    table = current_stock_table(spark, f"{work_dir}/current_stock")
    run_available_now(
        spark,
        track_latest_stock(stream_table(spark, data_dir, "stock_raw"), table),
        f"{work_dir}/checkpoint",
    )
    return table.read()


def stream_shortage_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream orders and stock together and return the alerts not closed by later stock updates or product returns."""
    work_dir = work_dir or scratch_folder(spark, "stream")
    positions = positions_table(spark, f"{work_dir}/positions")
    alerts = alerts_table(spark, f"{work_dir}/alerts")
    source_tables = ("orders_raw", "stock_raw")
    orders_df, stock_df = (
        stream_table(spark, data_dir, name) for name in source_tables
    )
    source_bytes = sum(
        get_size_bytes(spark, table_path(data_dir, name)) for name in source_tables
    )
    run_available_now_with_sized_partitions(
        spark,
        track_shortages(orders_df, stock_df, positions, alerts),
        f"{work_dir}/checkpoint",
        source_bytes,
    )
    return alerts.read()
