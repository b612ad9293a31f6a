"""Planning net of open orders, so that the same shortage is not reordered every day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.ordering import quantity_to_order
from restockery.plans.inputs import PlanningInputs
from restockery.plans.replenishment import build_plan, filter_purchase_lines

_PLACED_ORDERS_TYPE = "array<struct<order_date: date, net_demand: bigint, on_order: bigint, order_quantity: bigint>>"


def _in_transit_quantity(placed_orders: Column, as_of_date: Column) -> Column:
    """Sum the quantities of placed orders that arrive after ``as_of_date``."""
    in_transit = F.filter(
        placed_orders,
        lambda order: F.datediff(as_of_date, order["order_date"])
        < F.col("lead_time_days"),
    )
    return F.aggregate(
        in_transit,
        F.lit(0).cast("long"),
        lambda acc, order: acc + order["order_quantity"],
    )


def _append_next_order(placed_orders: Column, need: Column) -> Column:
    """Append the order for the next day's ``need``, net of the quantity in transit."""

    def build_order(on_order: Column) -> Column:
        quantity = quantity_to_order(
            need["net_demand"] - on_order,
            F.col("pack_size"),
            F.col("min_order_quantity"),
        )
        return need.withField("on_order", on_order).withField(
            "order_quantity", quantity
        )

    return F.concat(
        placed_orders,
        F.transform(
            F.array(_in_transit_quantity(placed_orders, need["order_date"])),
            build_order,
        ),
    )


def net_of_open_orders(plan: DataFrame) -> DataFrame:
    """Recalculate each purchase line net of the quantity ``on_order`` from the SKU's earlier lines.

    Each day's order depends on the previous days' orders, which a window function cannot express.
    SKUs are independent and have at most one line per day, so each SKU's lines are collected
    into an array and folded in date order.
    """
    demand_by_sku = (
        filter_purchase_lines(plan)
        .groupBy(
            "sku_id", "supplier_id", "pack_size", "min_order_quantity", "lead_time_days"
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("order_date", "net_demand"))).alias(
                "needs"
            )
        )
    )
    placed_orders = F.aggregate(
        "needs", F.array().cast(_PLACED_ORDERS_TYPE), _append_next_order
    )
    return demand_by_sku.select(
        "sku_id", "supplier_id", F.inline(placed_orders)
    ).select(
        "order_date",
        "sku_id",
        "supplier_id",
        "net_demand",
        "on_order",
        "order_quantity",
    )


def replenishment_net_of_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan purchase lines in date order, accounting for earlier orders still in transit."""
    return net_of_open_orders(build_plan(PlanningInputs.load(spark, data_dir)))
