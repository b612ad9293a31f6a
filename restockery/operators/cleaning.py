"""Cleaned, typed views of the raw tables, with lookup and preview helpers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.text import real_date, real_time
from restockery.operators.frames import on_days, with_valid_date
from restockery.sources.tables import Period, read_table


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return order lines with a valid ``order_date``, parsed as a date."""
    return with_valid_date(orders, "order_date", F.col("order_date"))


def filter_store_order_lines(orders: DataFrame) -> DataFrame:
    """Return order lines with a valid, parsed date and a non-null store and SKU."""
    return filter_dated_orders(
        orders.filter("store_id IS NOT NULL AND sku_id IS NOT NULL")
    )


def filter_dated_stock(stock: DataFrame) -> DataFrame:
    """Return stock rows with a valid ``snapshot_date``, replacing it with the parsed ``stock_date``."""
    return with_valid_date(stock, "stock_date", F.col("snapshot_date")).drop(
        "snapshot_date"
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop order lines with a null date, store or SKU. Malformed dates and timestamps become null; their rows are kept."""
    return orders.filter(
        "order_date IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL"
    ).select(
        "order_id",
        "store_id",
        "sku_id",
        "quantity",
        real_time(F.col("order_timestamp")).alias("order_timestamp"),
        real_date(F.col("order_date")).alias("order_date"),
    )


def clean_stock(stock: DataFrame) -> DataFrame:
    """Drop stock rows with a null date or SKU. Malformed dates become null; their rows are kept."""
    return stock.filter("snapshot_date IS NOT NULL AND sku_id IS NOT NULL").select(
        "warehouse_id",
        "sku_id",
        "available_stock",
        "reserved_stock",
        real_date(F.col("snapshot_date")).alias("stock_date"),
    )


def filter_store_day(orders: DataFrame, day: date, store_id: str) -> DataFrame:
    """Return the raw order lines for one store and day. Both predicates are pushed down to the scan."""
    return on_days(orders, "order_date", [day]).filter(F.col("store_id") == store_id)


def preview_rows(
    df: DataFrame,
    count: int,
    where: Column | str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``count`` rows, sorted by all selected columns (nulls last) so the preview is deterministic."""
    selected = (df if where is None else df.filter(where)).select(
        *(columns or df.columns)
    )
    return selected.orderBy(*map(F.asc_nulls_last, selected.columns)).limit(count)


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw order lines."""
    return clean_orders(read_table(spark, data_dir, "orders_raw"))


def stock_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw stock snapshots."""
    return clean_stock(read_table(spark, data_dir, "stock_raw"))


def orders_slice(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2025, 12, 2),
    store_id: str = "ST0000",
) -> DataFrame:
    """Read the raw order lines for one store and day, without cleaning them."""
    return filter_store_day(read_table(spark, data_dir, "orders_raw"), day, store_id)


def preview_input_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders_raw",
    count: int = 5,
    where: str | None = None,
    day: date | None = date(2025, 12, 2),
    store_id: str | None = "ST0000",
) -> DataFrame:
    """Preview an input table, optionally filtered. ``day`` and ``store_id`` apply only if it has matching columns."""
    df = read_table(spark, data_dir, table, period=day and Period(day, day))
    if store_id is not None and "store_id" in df.columns:
        df = df.filter(F.col("store_id") == store_id)
    return preview_rows(df, count, where)
