"""Warehouse transfers that rebalance stock before purchasing more."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.operators.stock import deduplicate_warehouse_stock, with_safety_stock
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sources.tables import Period, read_tables


def propose_transfers(
    stock: DataFrame, safety_levels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Propose transfers from warehouses above safety stock to those below, largest surplus and deficit first.

    Separate cumulative sums turn a SKU's surpluses and deficits into two series of intervals. Each
    overlap between a surplus interval and a deficit interval becomes a transfer, from the later
    start to the earlier end. This takes one pass over the warehouses and avoids a cross join.
    """
    balance = F.col("free_stock") - F.col("safety_stock")
    imbalances = (
        with_safety_stock(deduplicate_warehouse_stock(stock), safety_levels, policy)
        .filter(balance != 0)
        .select(
            "sku_id",
            "stock_date",
            "warehouse_id",
            (balance > 0).alias("gives"),
            F.abs(balance).alias("units"),
        )
    )
    has_surplus = F.col("gives")
    units = F.col("units")
    sku_day_window = Window.partitionBy("sku_id", "stock_date").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def cumulative_units(condition: Column) -> Column:
        return F.sum(F.when(condition, units)).over(
            sku_day_window.orderBy(units.desc(), "warehouse_id")
        )

    def latest_interval(condition: Column) -> Column:
        return F.last(
            F.when(condition, F.struct("warehouse_id", "end")), ignorenulls=True
        ).over(sku_day_window.orderBy("start"))

    return (
        imbalances.withColumn(
            "end",
            F.when(has_surplus, cumulative_units(has_surplus)).otherwise(
                cumulative_units(~has_surplus)
            ),
        )
        .withColumn("start", F.col("end") - units)
        .withColumns(
            {
                "giver": latest_interval(has_surplus),
                "taker": latest_interval(~has_surplus),
            }
        )
        .filter("giver.end > start AND taker.end > start")
        .selectExpr(
            "stock_date",
            "sku_id",
            "giver.warehouse_id AS from_warehouse",
            "taker.warehouse_id AS to_warehouse",
            "least(giver.end, taker.end) - start AS quantity",
        )
    )


def warehouse_transfers(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the proposed warehouse transfers for every snapshot date."""
    return propose_transfers(
        *read_tables(spark, data_dir, "stock_raw", "safety_stock", period=period)
    )
