"""Plan aggregates per supplier and per day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.aggregates import sum_amounts_or_null
from restockery.plans.inputs import PlanningInputs
from restockery.plans.replenishment import (
    build_plan,
    replenishment_orders,
    filter_sourced,
)
from restockery.sources.tables import Period


def build_order_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build one order header per day and supplier, with any ``extra_aggs``. ``total_items`` counts lines, not units."""
    return lines.groupBy("order_date", "supplier_id", "supplier_name").agg(
        F.count("*").alias("total_items"),
        sum_amounts_or_null("total_price").alias("total_value"),
        *extra_aggs
    )


def nest_by_supplier(lines: DataFrame) -> DataFrame:
    """Return one row per purchase order, with its items in an array sorted by SKU.

    A row holds at most one item per product in the supplier's catalogue. The file writers in
    ``restockery.sinks.purchase_orders`` stream the items instead and have no such bound.
    """
    item = F.struct("sku_id", "order_quantity", "unit_price", "total_price")
    return build_order_headers(lines, F.sort_array(F.collect_list(item)).alias("items"))


def summarize_days(plan: DataFrame) -> DataFrame:
    """Return daily decision counts, with the supplier count, total value and averages of the ordered lines."""
    needs_order = F.col("net_demand") > 0
    per_supplier = (
        filter_sourced(plan)
        .groupBy("order_date", "supplier_id")
        .agg(
            F.count_if(needs_order).alias("lines"),
            F.count_if(~needs_order).alias("covered"),
            F.count_if("stock_defaulted").alias("defaulted"),
            F.sum("order_quantity").alias("units"),
            sum_amounts_or_null(
                F.when(needs_order, F.col("total_price")).otherwise(0)
            ).alias("value"),
        )
    )
    return per_supplier.groupBy("order_date").agg(
        F.sum("lines").alias("order_lines"),
        F.sum("covered").alias("covered_skus"),
        F.sum("defaulted").alias("defaulted_skus"),
        F.count_if(F.col("lines") > 0).alias("supplier_count"),
        sum_amounts_or_null("value").alias("total_value"),
        F.try_divide(sum_amounts_or_null("value").cast("double"), F.sum("lines")).alias(
            "mean_value"
        ),
        F.try_divide(F.sum("units"), F.sum("lines")).alias("mean_quantity"),
    )


def supplier_documents(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return each day's purchase order lines nested by supplier, with header totals."""
    return nest_by_supplier(replenishment_orders(spark, data_dir, period))


def run_summary(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the run summary for every day in the lake. The value is null for days with an unpriced line."""
    return summarize_days(build_plan(PlanningInputs.load(spark, data_dir, period)))


def decision_counts(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Count the SKUs that need an order and those with enough stock, per day."""
    return run_summary(spark, data_dir, period).selectExpr(
        "order_date", "order_lines AS skus_to_order", "covered_skus"
    )
