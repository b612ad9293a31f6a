"""Intermediate planning steps, for tracing a SKU from demand to purchase order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.ordering import format_explanation, round_up_to_pack_size
from restockery.functions.text import time_literal
from restockery.plans.inputs import PlanningInputs
from restockery.plans.replenishment import (
    audit_rows,
    build_plan,
    order_lines,
    filter_sourced,
    filter_purchase_lines,
)

_KEY_COLUMNS = ("order_date", "sku_id")


def _load_and_build_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_plan(PlanningInputs.load(spark, data_dir))


def with_packed_quantity(lines: DataFrame) -> DataFrame:
    """Add ``packed_quantity``: net demand rounded up to whole packs, before the supplier's minimum applies."""
    return lines.withColumn(
        "packed_quantity",
        round_up_to_pack_size(F.col("net_demand"), F.col("pack_size")),
    )


def with_calculation_details(lines: DataFrame, calculated_at: datetime) -> DataFrame:
    """Add the calculation timestamp and net demand explanation to order lines."""
    free_stock = F.col("available_stock") - F.col("reserved_stock")
    return lines.withColumns(
        {
            "calculated_at": time_literal(calculated_at),
            "calculation_details": format_explanation(
                F.col("demand"), F.col("safety_stock"), free_stock
            ),
        }
    )


def demand_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step 1: Return sourced demand with the selected supplier and its ordering terms."""
    return filter_sourced(_load_and_build_plan(spark, data_dir)).select(
        *_KEY_COLUMNS,
        "demand",
        "product_name",
        "supplier_id",
        "unit_price",
        "pack_size",
        "min_order_quantity"
    )


def demand_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step 2: Return sourced demand with the matched warehouse and the actual or fallback stock levels."""
    return filter_sourced(_load_and_build_plan(spark, data_dir)).select(
        *_KEY_COLUMNS,
        "demand",
        "warehouse_id",
        "available_stock",
        "reserved_stock",
        "safety_stock",
        "stock_defaulted"
    )


def net_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step 3: Return the shortfall after subtracting free stock from demand plus safety stock."""
    return filter_sourced(_load_and_build_plan(spark, data_dir)).select(
        *_KEY_COLUMNS, "demand", "safety_stock", "free_stock", "net_demand"
    )


def pack_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step 4: Round net demand up to whole packs."""
    return with_packed_quantity(
        filter_purchase_lines(_load_and_build_plan(spark, data_dir))
    ).select(
        *_KEY_COLUMNS,
        "net_demand",
        "pack_size",
        F.expr("packed_quantity div pack_size").alias("packs"),
        "packed_quantity"
    )


def minimum_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step 5: Raise the packed quantity to the supplier's minimum order quantity."""
    raised_to_minimum = F.col("order_quantity") > F.col("packed_quantity")
    return with_packed_quantity(
        filter_purchase_lines(_load_and_build_plan(spark, data_dir))
    ).select(
        *_KEY_COLUMNS,
        "packed_quantity",
        "min_order_quantity",
        "order_quantity",
        raised_to_minimum.alias("raised_to_minimum")
    )


def priced_order_lines(
    spark: SparkSession, data_dir: str, run_at: datetime = datetime(2025, 12, 3, 1)
) -> DataFrame:
    """Step 6: Return full supplier order lines with ID, price and lead time, timestamped with ``run_at``."""
    return with_calculation_details(
        order_lines(_load_and_build_plan(spark, data_dir)), run_at
    ).drop("calculation_details")


def calculation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step 7: Return the calculation details sent to the supplier with each line."""
    return with_calculation_details(
        order_lines(_load_and_build_plan(spark, data_dir)), datetime.now()
    ).select(*_KEY_COLUMNS, "calculation_details.*")


def demand_with_order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step 8: Return all demand, sourced or not, with its final order quantity (0 if not ordered)."""
    return audit_rows(_load_and_build_plan(spark, data_dir)).select(
        F.col("calculation_date").alias("order_date"),
        "sku_id",
        "total_demand",
        "final_order_quantity",
    )
