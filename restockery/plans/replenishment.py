"""The replenishment plan: order quantity and supplier per SKU and day.

    net demand     = max(0, demand + safety stock - (available - reserved))
    order quantity = net demand rounded up to whole packs, then raised to the minimum order

The date is part of every key, so the same query plan handles a single day or years of history.
``build_plan`` returns one wide row per SKU and day with demand. Order lines, decisions, the audit and
the exceptions are projections of it, and Spark prunes whatever a projection does not use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.ids import stable_uuid
from restockery.functions.ordering import (
    line_value,
    net_requirement,
    quantity_to_order,
    format_calculation,
)
from restockery.functions.text import is_non_empty
from restockery.operators.demand import daily_totals
from restockery.operators.ranking import top_n_per_group
from restockery.operators.sourcing import resolve_ordering_terms
from restockery.operators.stock import with_free_stock
from restockery.plans.inputs import PlanningInputs
from restockery.plans.stock_rules import (
    StockRule,
    all_warehouses,
    last_known,
    one_warehouse,
)
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sources.tables import Period

_NETTING_COLUMNS = (
    "available_stock",
    "reserved_stock",
    "safety_stock",
    "net_demand",
    "order_quantity",
)
ORDER_LINE_COLUMNS = (
    "order_date",
    "sku_id",
    "order_id",
    "supplier_id",
    "supplier_name",
    "product_name",
    "demand",
    *_NETTING_COLUMNS,
    "pack_size",
    "unit_price",
    "total_price",
    "lead_time_days",
)


def _with_fallback_stock(df: DataFrame, policy: Policy) -> DataFrame:
    """Use policy defaults for all stock measures if available or reserved is null, as partial rows are unreliable.

    The audit ignores reservations, so its columns fall back only when available stock is null.
    """
    is_incomplete = "available_stock IS NULL OR reserved_stock IS NULL"

    def value_or_fallback(
        name: str, fallback: int, fallback_condition: str = is_incomplete
    ) -> Column:
        return F.expr(f"CAST(IF({fallback_condition}, {fallback:d}, {name}) AS BIGINT)")

    return df.withColumns(
        {
            "stock_defaulted": F.expr(is_incomplete),
            "available_stock": value_or_fallback(
                "available_stock", policy.fallback_available
            ),
            "reserved_stock": value_or_fallback(
                "reserved_stock", policy.fallback_reserved
            ),
            "safety_stock": value_or_fallback("safety_stock", policy.safety_stock),
            "audit_available": value_or_fallback(
                "available_stock", policy.fallback_available, "available_stock IS NULL"
            ),
            "audit_safety": value_or_fallback(
                "safety_stock", policy.safety_stock, "available_stock IS NULL"
            ),
        }
    )


def plan_demand(
    demand: DataFrame,
    inputs: PlanningInputs,
    policy: Policy = DEFAULT_POLICY,
    stock_rule: StockRule = one_warehouse,
) -> DataFrame:
    """Add stock, ordering terms and order quantity to rows of (``sku_id``, ``order_date``, ``demand``).

    No rows are dropped: ``order_quantity`` is 0 when there is no supplier, no demand or no net demand.
    """
    terms = resolve_ordering_terms(
        inputs.products, inputs.links, inputs.suppliers, policy
    )
    is_orderable = F.expr("supplier_id IS NOT NULL AND demand > 0")
    quantity = quantity_to_order(
        F.col("net_demand"), F.col("pack_size"), F.col("min_order_quantity")
    )
    return (
        stock_rule(demand, inputs, policy)
        .transform(_with_fallback_stock, policy)
        .transform(with_free_stock)
        .withColumn(
            "net_demand",
            net_requirement(
                F.col("demand"), F.col("safety_stock"), F.col("free_stock")
            ),
        )
        .join(terms, "sku_id", "left")
        .withColumn("order_quantity", F.when(is_orderable, quantity).otherwise(0))
        .withColumn(
            "total_price", line_value(F.col("unit_price"), F.col("order_quantity"))
        )
    )


def build_plan(
    inputs: PlanningInputs,
    policy: Policy = DEFAULT_POLICY,
    stock_rule: StockRule = one_warehouse,
) -> DataFrame:
    """Build the plan for every SKU and day with positive total demand."""
    demand = (
        daily_totals(inputs.orders)
        .filter("demand > 0")
        .select("sku_id", "order_date", "demand")
    )
    return plan_demand(demand, inputs, policy, stock_rule)


def filter_sourced(plan: DataFrame) -> DataFrame:
    """Return the plan rows that have a supplier and therefore get a reorder decision."""
    return plan.filter("supplier_id IS NOT NULL")


def filter_purchase_lines(plan: DataFrame) -> DataFrame:
    """Return the plan rows that result in a purchase."""
    return filter_sourced(plan).filter("demand > 0 AND net_demand > 0")


def order_lines(plan: DataFrame) -> DataFrame:
    """Return purchase order lines. IDs are derived from each line's key, so they match across files and tables."""
    order_id = stable_uuid("order_date", "supplier_id", "sku_id")
    return (
        filter_purchase_lines(plan)
        .withColumn("order_id", order_id)
        .select(*ORDER_LINE_COLUMNS)
    )


def audit_rows(plan: DataFrame, top: int | None = None) -> DataFrame:
    """Return audit rows for all SKUs with demand, sourced or not, or only each day's ``top`` SKUs by demand.

    The audit's net demand ignores reservations, so it can be 0 while ``final_order_quantity`` is positive.
    """
    audit = plan.filter(is_non_empty("sku_id")).select(
        F.col("order_date").alias("calculation_date"),
        "sku_id",
        F.col("demand").alias("total_demand"),
        F.col("audit_available").alias("available_stock"),
        net_requirement(
            F.col("demand"), F.col("audit_safety"), F.col("audit_available")
        ).alias("net_demand"),
        F.col("order_quantity").alias("final_order_quantity"),
    )
    if top is None:
        return audit
    sort_order = [F.desc("total_demand"), F.asc("sku_id")]
    return top_n_per_group(
        audit, ["calculation_date"], sort_order, top, "position"
    ).drop("position")


def replenishment_orders(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return priced purchase order lines for every day in the lake."""
    return order_lines(build_plan(PlanningInputs.load(spark, data_dir, period)))


def reorder_decisions(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the operands, calculation and decision per evaluated SKU and day, even if no order is needed."""
    operands = F.col("demand"), F.col("safety_stock"), F.col("free_stock")
    return filter_sourced(
        build_plan(PlanningInputs.load(spark, data_dir, period))
    ).select(
        "order_date",
        "sku_id",
        "demand",
        "free_stock",
        "safety_stock",
        "stock_defaulted",
        "net_demand",
        (F.col("net_demand") > 0).alias("needs_order"),
        format_calculation(*operands).alias("calculation"),
    )


def demand_calculations(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return audit rows for every day in the lake: demand, stock, net demand and final order quantity."""
    return audit_rows(build_plan(PlanningInputs.load(spark, data_dir, period)))


def replenishment_pooled_stock(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Plan purchase lines against stock pooled across all warehouses."""
    plan = build_plan(
        PlanningInputs.load(spark, data_dir, period), stock_rule=all_warehouses
    )
    return filter_purchase_lines(plan).select(
        "order_date",
        "sku_id",
        "supplier_id",
        "demand",
        "warehouse_count",
        *_NETTING_COLUMNS,
        "total_price",
    )


def replenishment_last_known_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan purchase lines using the last valid snapshot when the day's snapshot is missing or invalid."""
    plan = build_plan(PlanningInputs.load(spark, data_dir), stock_rule=last_known)
    return filter_purchase_lines(plan).select(
        "order_date", "sku_id", "supplier_id", "demand", "stock_date", *_NETTING_COLUMNS
    )
