"""Deduplication of warehouse stock snapshots and lookup of safety stock levels.

Snapshots contain duplicates and recounts. Deduplication always uses an aggregate rather than a
window, so partial aggregation removes duplicates within each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.text import is_non_empty
from restockery.operators.cleaning import filter_dated_stock
from restockery.operators.frames import skew_join
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sources.tables import Period, read_tables

_INT_MIN = -(2**31)


def filter_complete_stock(stock: DataFrame) -> DataFrame:
    """Return stock rows with a valid date, a non-empty SKU, and non-null warehouse and stock quantities."""
    has_required_fields = "warehouse_id IS NOT NULL AND available_stock IS NOT NULL AND reserved_stock IS NOT NULL"
    return filter_dated_stock(
        stock.filter(is_non_empty("sku_id")).filter(has_required_fields)
    )


def with_free_stock(stock: DataFrame) -> DataFrame:
    """Add ``free_stock``: available minus reserved stock, which is negative when over-reserved."""
    return stock.withColumn(
        "free_stock", F.expr("CAST(available_stock AS BIGINT) - reserved_stock")
    )


def max_stock_aggregates() -> list[Column]:
    """Return aggregate expressions that select the maximum (``available_stock``, ``reserved_stock``) pair.

    The pair is packed into one long with the same sort order, which allows hash aggregation;
    the maximum of a struct would require a sort-based aggregation.
    """
    available = F.col("available_stock").cast("long")
    reserved = F.col("reserved_stock").cast("long")
    packed_max = F.max(F.shiftleft(available, 32) + (reserved - _INT_MIN))
    return [
        F.shiftright(packed_max, 32).alias("available_stock"),
        (packed_max.bitwiseAND(2**32 - 1) + _INT_MIN).alias("reserved_stock"),
    ]


def deduplicate_warehouse_stock(stock: DataFrame) -> DataFrame:
    """Keep the complete row with the highest (available, reserved) per SKU, warehouse and day, and add ``free_stock``."""
    deduplicated = (
        filter_complete_stock(stock)
        .groupBy("sku_id", "warehouse_id", "stock_date")
        .agg(*max_stock_aggregates())
    )
    return with_free_stock(deduplicated)


def select_last_warehouse_row(stock: DataFrame) -> DataFrame:
    """Select the last row per SKU and day, ordered by (warehouse, available, reserved). Nulls are kept and sort first."""
    return (
        filter_dated_stock(stock.filter(is_non_empty("sku_id")))
        .groupBy("sku_id", "stock_date")
        .agg(
            F.max(F.struct("warehouse_id", "available_stock", "reserved_stock")).alias(
                "last"
            ),
            F.count("*").alias("candidate_rows"),
        )
        .select("stock_date", "sku_id", "last.*", "candidate_rows")
    )


def with_safety_stock(
    df: DataFrame, safety_levels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the ``safety_stock`` level for each row's SKU and warehouse, falling back to the policy default."""
    join_keys = ["sku_id", "warehouse_id"]
    max_levels = safety_levels.groupBy(*join_keys).agg(
        F.max("safety_stock_level").alias("safety_stock")
    )
    return skew_join(df, max_levels, join_keys, "left").fillna(
        {"safety_stock": policy.safety_stock}
    )


def stock_snapshot(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return daily stock rows with their safety stock levels, before deduplication across warehouses."""
    stock, safety_levels = read_tables(
        spark, data_dir, "stock_raw", "safety_stock", period=period
    )
    return with_safety_stock(
        filter_dated_stock(stock).filter(F.col("sku_id").isNotNull()), safety_levels
    ).select(
        "stock_date",
        "sku_id",
        "warehouse_id",
        "available_stock",
        "reserved_stock",
        "safety_stock",
    )


def last_row_per_sku(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the warehouse row that the standard plan uses for each SKU and day, with its safety stock level."""
    stock, safety_levels = read_tables(
        spark, data_dir, "stock_raw", "safety_stock", period=period
    )
    return with_safety_stock(select_last_warehouse_row(stock), safety_levels).select(
        "stock_date",
        "sku_id",
        "warehouse_id",
        "available_stock",
        "reserved_stock",
        "safety_stock",
        "candidate_rows",
    )
