"""Allocation of scarce stock to stores using the largest remainder method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.text import is_non_empty
from restockery.operators.cleaning import filter_dated_orders
from restockery.operators.frames import skew_join
from restockery.operators.ranking import with_running_totals
from restockery.operators.stock import deduplicate_warehouse_stock
from restockery.sources.tables import Period, read_tables
from restockery.storage import materialize

_SKU_DAY_KEY = ["sku_id", "order_date"]


def _compute_proportional_shares(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute each store's share of a SKU in short supply, as ``whole_units`` and an exact ``remainder``."""
    requests = (
        filter_dated_orders(
            orders.filter(is_non_empty("sku_id") & F.col("store_id").isNotNull())
        )
        .groupBy(*_SKU_DAY_KEY, "store_id")
        .agg(F.sum("quantity").alias("requested"))
        .filter(F.col("requested") > 0)
    )
    supply = (
        deduplicate_warehouse_stock(stock)
        .groupBy("sku_id", F.col("stock_date").alias("order_date"))
        .agg(F.sum(F.greatest("free_stock", F.lit(0))).alias("supply"))
    )
    shortages = (
        requests.groupBy(*_SKU_DAY_KEY)
        .agg(F.sum("requested").alias("total_requested"))
        .join(supply.hint("merge"), _SKU_DAY_KEY)
        .filter(F.col("total_requested") > F.col("supply"))
    )
    share_numerator = "CAST(supply AS DECIMAL(18)) * requested"
    return skew_join(requests, shortages.hint("shuffle_hash"), _SKU_DAY_KEY).selectExpr(
        *_SKU_DAY_KEY,
        "store_id",
        "requested",
        "supply",
        f"{share_numerator} div total_requested AS whole_units",
        f"CAST({share_numerator} % total_requested AS BIGINT) AS remainder",
    )


def allocate_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate free warehouse stock to stores proportionally, in whole units, where demand exceeds supply.

    Shares are rounded down. Leftover units go to the largest remainders, with ties broken by the lowest
    store id, so allocations sum to the supply. A best seller requested by every store would skew a
    plain window, so remainders are ranked with ``with_running_totals`` instead.
    """
    shares = materialize(_compute_proportional_shares(orders, stock))
    leftover_units = shares.groupBy(*_SKU_DAY_KEY).agg(
        (F.max("supply") - F.sum("whole_units")).alias("spare_units")
    )
    ranked_shares = with_running_totals(
        shares, _SKU_DAY_KEY, [F.desc("remainder"), F.asc("store_id")], place=F.lit(1)
    )
    allocated = F.col("whole_units") + (F.col("place") <= F.col("spare_units")).cast(
        "long"
    )
    return skew_join(ranked_shares, leftover_units, _SKU_DAY_KEY).select(
        "order_date",
        "sku_id",
        "store_id",
        "requested",
        "supply",
        allocated.alias("allocated"),
    )


def store_allocation(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return each store's daily allocation of the SKUs whose demand exceeded free stock."""
    return allocate_stock(
        *read_tables(spark, data_dir, "orders_raw", "stock_raw", period=period)
    )
