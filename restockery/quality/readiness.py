"""Checks that a day's inputs are available before planning runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.operators.frames import with_valid_date
from restockery.sources.tables import read_tables


def daily_volumes(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Return ``order_lines``, ``stock_rows`` and ``stock_checksum`` per valid ``business_date``.

    Order lines are append-only, so their count is enough to detect changes to a day. A corrected stock file
    may have the same row count, so stock also needs a checksum.
    """
    row_hash = F.hash(
        F.to_json(
            F.struct("warehouse_id", "sku_id", "available_stock", "reserved_stock")
        )
    )
    order_lines = orders.selectExpr(
        "order_date AS day", "true AS is_order", "0 AS row_hash"
    )
    counts = order_lines.union(
        stock.select("snapshot_date", F.lit(False), row_hash)
    ).groupBy("day")
    counts = counts.agg(
        F.count_if("is_order").alias("order_lines"),
        F.count_if(~F.col("is_order")).alias("stock_rows"),
        F.sum("row_hash").alias("stock_checksum"),
    )
    return with_valid_date(counts, "business_date", F.col("day")).select(
        "business_date", *counts.columns[1:]
    )


def input_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line and stock row counts for each day in the lake, with master data row counts."""
    orders, stock, products, suppliers, links = read_tables(
        spark,
        data_dir,
        "orders_raw",
        "stock_raw",
        "products",
        "suppliers",
        "product_supplier",
    )
    master_tables = {
        "product_count": products,
        "supplier_count": suppliers,
        "primary_links": links.filter("is_primary"),
    }
    row_counts = {
        name: df.agg(F.count("*")).scalar() for name, df in master_tables.items()
    }
    return daily_volumes(orders, stock).drop("stock_checksum").withColumns(row_counts)
