"""Goods receipt reports: supplier delivery performance and stock reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.functions.aggregates import total
from restockery.functions.ordering import line_value
from restockery.jobs.receiving import is_overdue, line_states
from restockery.operators.demand import daily_totals
from restockery.operators.frames import union_by_name, with_valid_date
from restockery.operators.stock import deduplicate_warehouse_stock
from restockery.session import bounded_tasks
from restockery.sources.tables import read_tables
from restockery.storage import materialize, estimate_source_bytes


def score_suppliers(
    lines: DataFrame, suppliers: DataFrame, run_date: date
) -> DataFrame:
    """Compute units, fill rate, on-time rate and actual versus quoted lead times per supplier from ``line_states``.

    Rates cover the lines that are due as of ``run_date``. Over-delivery on one line never offsets a
    shortfall on another. Mean lead times are weighted by received quantity.
    """
    is_due = is_overdue(run_date)
    received_qty = F.col("received_quantity")
    is_on_time = is_due & (
        F.datediff("closed_date", "order_date") <= F.col("lead_time_days")
    )
    open_qty, due_qty = (
        F.sum(F.when(is_due, F.col(name)))
        for name in ("open_quantity", "ordered_quantity")
    )
    weighted_quoted_days = F.sum(received_qty.cast("double") * F.col("lead_time_days"))
    scores = lines.groupBy("supplier_id").agg(
        F.count("*").alias("order_lines"),
        F.sum("ordered_quantity").alias("ordered_units"),
        F.sum(received_qty).alias("received_units"),
        F.count_if(is_due).alias("due_lines"),
        (1 - F.try_divide(open_qty, due_qty)).alias("fill_rate"),
        F.try_divide(F.count_if(is_on_time), F.count_if(is_due)).alias("on_time_rate"),
        F.try_divide(F.sum("unit_days"), F.sum(received_qty)).alias("mean_lead_days"),
        F.try_divide(weighted_quoted_days, F.sum(received_qty)).alias(
            "mean_quoted_days"
        ),
        F.max("max_lead_days").alias("max_lead_days"),
    )
    return scores.join(suppliers, "supplier_id", "left").select(
        "supplier_id", "supplier_name", *scores.columns[1:]
    )


def reconcile_stock(
    stock: DataFrame, receipts: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each SKU's stock change between consecutive complete snapshots that receipts and demand do not explain.

    A snapshot is complete if every warehouse that ever reports the SKU reports it that day. Snapshots are
    taken after the day's receipts and before its demand. All three inputs are reduced to daily grain and
    unioned into one timeline per SKU, so running totals can replace range joins. The timelines have about
    as many rows as the input, so the result is materialized here, in tasks of bounded size.
    """
    deduped_receipts = (
        receipts.filter("quantity > 0")
        .select("receipt_id", "sku_id", "received_date", "quantity")
        .distinct()
    )
    daily_receipts = deduped_receipts.groupBy("sku_id", "received_date").agg(
        F.sum("quantity").alias("received")
    )
    timeline = union_by_name(
        [
            deduplicate_warehouse_stock(stock).selectExpr(
                "sku_id", "stock_date AS day", "warehouse_id", "available_stock"
            ),
            with_valid_date(daily_receipts, "day", F.col("received_date")),
            daily_totals(orders).selectExpr(
                "sku_id", "date_add(order_date, 1) AS day", "demand"
            ),
        ]
    )
    sku_window = Window.partitionBy("sku_id").orderBy("day")
    is_first_snapshot = (
        F.row_number().over(Window.partitionBy("sku_id", "warehouse_id").orderBy("day"))
        == 1
    )
    daily_summary = (
        timeline.repartition("sku_id")
        .withColumn("opens", is_first_snapshot & F.col("warehouse_id").isNotNull())
        .groupBy("sku_id", "day")
        .agg(
            F.count("warehouse_id").alias("counted"),
            F.sum(F.count_if("opens"))
            .over(Window.partitionBy("sku_id"))
            .alias("warehouses"),
            F.sum("available_stock").alias("stock"),
            *[
                F.sum(total(name)).over(sku_window).alias(f"{name}_so_far")
                for name in ("received", "demand")
            ],
        )
    )
    closing = F.struct("day", "stock", "received_so_far", "demand_so_far")
    intervals = daily_summary.filter("counted > 0 AND counted = warehouses").withColumn(
        "opening", F.lag(closing).over(sku_window)
    )
    balances = intervals.filter("opening IS NOT NULL").selectExpr(
        "sku_id",
        "opening.day AS opening_date",
        "day AS closing_date",
        "opening.stock AS opening_stock",
        "stock AS closing_stock",
        "received_so_far - opening.received_so_far AS received",
        "demand_so_far - opening.demand_so_far AS demand",
    )
    unexplained_units = F.expr("closing_stock - opening_stock - received + demand")
    reconciled = balances.join(products, "sku_id", "left").select(
        *balances.columns,
        unexplained_units.alias("unexplained_units"),
        line_value(F.col("unit_price"), unexplained_units).alias("unexplained_value"),
    )
    with bounded_tasks(stock.sparkSession, estimate_source_bytes(reconciled)):
        return materialize(reconciled)


def supplier_fill_rate(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 12, 2)
) -> DataFrame:
    """Report each supplier's fill rate and on-time performance as of ``run_date``."""
    purchases, receipts, suppliers = read_tables(
        spark, data_dir, "purchase_lines", "goods_receipts", "suppliers"
    )
    return score_suppliers(
        line_states(purchases, receipts, run_date), suppliers, run_date
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each SKU's unexplained losses and gains between consecutive complete snapshots, in units and value."""
    return reconcile_stock(
        *read_tables(
            spark, data_dir, "stock_raw", "goods_receipts", "orders_raw", "products"
        )
    )
