"""Aggregation of order lines into daily demand.

Most pipelines start here. Partial aggregation runs before the shuffle, so even a best seller that
accounts for a third of all lines produces one row per day per task and does not become a hot key
in downstream joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.aggregates import total
from restockery.functions.text import is_non_empty
from restockery.operators.cleaning import filter_dated_orders
from restockery.sources.tables import Period, read_table


def daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order lines by non-null SKU and valid date. ``demand`` is net of returns and may be zero or negative."""
    return (
        filter_dated_orders(orders)
        .filter("sku_id IS NOT NULL")
        .groupBy("sku_id", "order_date")
        .agg(
            total("quantity").alias("demand"),
            F.count("*").alias("line_count"),
            F.expr("count_if(quantity IS NULL)").alias("lines_without_quantity"),
            F.max("quantity").alias("largest_line"),
        )
    )


def daily_demand(orders: DataFrame) -> DataFrame:
    """Return the rows of ``daily_totals`` with a non-empty SKU and positive demand."""
    return daily_totals(orders).filter(is_non_empty("sku_id") & (F.col("demand") > 0))


def aggregated_demand(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return daily demand per SKU across all stores. ``order_count`` counts order lines, not orders."""
    return (
        daily_totals(read_table(spark, data_dir, "orders_raw", period=period))
        .filter(F.col("demand") > 0)
        .selectExpr(
            "order_date",
            "sku_id",
            "demand AS total_demand",
            "line_count AS order_count",
        )
    )
