"""Rules for selecting the stock that daily demand is netted against.

A rule takes one row per SKU and ``order_date`` and adds ``available_stock``, ``reserved_stock`` and
``safety_stock``. Measures with no stock data are left null, and the plan then falls back to the
policy defaults.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restockery.functions.text import is_non_empty
from restockery.operators.cleaning import filter_dated_stock
from restockery.operators.stock import (
    select_last_warehouse_row,
    deduplicate_warehouse_stock,
    with_safety_stock,
)
from restockery.plans.inputs import PlanningInputs
from restockery.policy import Policy

StockRule = Callable[[DataFrame, PlanningInputs, Policy], DataFrame]


def _join_same_day(demand: DataFrame, stock: DataFrame, how: str = "left") -> DataFrame:
    """Join on SKU and date. Both sides are aggregated on these keys, so a sort-merge join needs no extra shuffle."""
    daily_stock = stock.withColumnRenamed("stock_date", "order_date")
    return demand.join(daily_stock.hint("merge"), ["sku_id", "order_date"], how)


def one_warehouse(
    demand: DataFrame, inputs: PlanningInputs, policy: Policy
) -> DataFrame:
    """Add same-day stock from the last warehouse only, ignoring the others. This is the default rule."""
    return with_safety_stock(
        _join_same_day(demand, select_last_warehouse_row(inputs.stock)),
        inputs.safety_levels,
        policy,
    )


def all_warehouses(
    demand: DataFrame, inputs: PlanningInputs, policy: Policy
) -> DataFrame:
    """Add same-day stock and safety stock summed across warehouses, plus ``warehouse_count``."""
    measures = ("available_stock", "reserved_stock", "safety_stock")
    pooled_stock = (
        with_safety_stock(
            deduplicate_warehouse_stock(inputs.stock), inputs.safety_levels, policy
        )
        .groupBy("sku_id", "stock_date")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.count("*").cast("int").alias("warehouse_count")
        )
    )
    return _join_same_day(demand, pooled_stock).fillna({"warehouse_count": 0})


def last_known(demand: DataFrame, inputs: PlanningInputs, policy: Policy) -> DataFrame:
    """Add the latest complete snapshot on or before each order date, regardless of age, and its ``stock_date``.

    This is an as-of join. Demand and snapshots are full outer joined into at most one row per SKU
    and day, then snapshots are forward-filled. ``inputs`` must include the earlier snapshots.
    """
    snapshots = (
        filter_dated_stock(inputs.stock.filter(is_non_empty("sku_id")))
        .filter("available_stock IS NOT NULL AND reserved_stock IS NOT NULL")
        .groupBy("sku_id", "stock_date")
        .agg(
            F.max(
                F.struct(
                    "stock_date", "warehouse_id", "available_stock", "reserved_stock"
                )
            ).alias("counted")
        )
    )
    history_window = (
        Window.partitionBy("sku_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = (
        _join_same_day(demand, snapshots, "full")
        .withColumn("counted", F.last("counted", ignorenulls=True).over(history_window))
        .filter(F.col("demand").isNotNull())
        .select(*demand.columns, "counted.*")
    )
    return with_safety_stock(forward_filled, inputs.safety_levels, policy)
