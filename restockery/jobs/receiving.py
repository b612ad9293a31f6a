"""Post goods receipts against purchase order lines.

Each line's state is recomputed from all receipts up to the run date rather than updated incrementally. This
makes reruns idempotent, and a late-arriving receipt gives the same result as one that was recorded on time.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.functions.aggregates import total
from restockery.functions.text import is_non_empty, real_date
from restockery.operators.frames import skew_join, with_valid_date
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.schemas import LINE_STATES, QUARANTINED_RECEIPTS
from restockery.session import run_concurrently
from restockery.sinks.keyed_table import KeyedTable
from restockery.sources.tables import read_tables
from restockery.storage import scratch_folder

_PURCHASE_LINE_KEY = ["supplier_id", "order_date", "sku_id"]


class ReceivingTables:
    """The purchase line state and receipt quarantine tables, stored under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.line_states = KeyedTable(
            spark, f"{root}/line_states", LINE_STATES, _PURCHASE_LINE_KEY, "order_date"
        )
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantined_receipts", QUARANTINED_RECEIPTS, ["receipt_id"]
        )


def _filter_valid_rows(df: DataFrame, run_date: date) -> DataFrame:
    valid = df.filter(
        is_non_empty("supplier_id") & is_non_empty("sku_id") & (F.col("quantity") > 0)
    )
    return with_valid_date(
        valid.filter(F.col("order_date") <= run_date.isoformat()),
        "order_date",
        F.col("order_date"),
    )


def _aggregate_purchase_lines(
    purchases: DataFrame, run_date: date, policy: Policy
) -> DataFrame:
    lead_time = F.greatest(
        F.coalesce(F.max("lead_time_days"), F.lit(policy.lead_time_days)), F.lit(0)
    )
    lines = _filter_valid_rows(purchases, run_date).groupBy(*_PURCHASE_LINE_KEY)
    return lines.agg(
        F.sum("quantity").alias("ordered_quantity"), lead_time.alias("lead_time_days")
    )


def _aggregate_daily_receipts(receipts: DataFrame, run_date: date) -> DataFrame:
    """Deduplicate receipts and sum the received quantity per purchase line and day."""
    in_range = receipts.filter(
        F.col("received_date").between(F.col("order_date"), run_date.isoformat())
    )
    valid = with_valid_date(
        _filter_valid_rows(in_range.drop("warehouse_id").distinct(), run_date),
        "day",
        F.col("received_date"),
    )
    return valid.groupBy(*_PURCHASE_LINE_KEY, "day").agg(
        F.sum("quantity").alias("quantity")
    )


def is_overdue(run_date: date) -> Column:
    """Return whether a line's lead time ended before ``run_date``."""
    return F.datediff(F.lit(run_date), "order_date") > F.col("lead_time_days")


def line_states(
    purchases: DataFrame,
    receipts: DataFrame,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute received and open quantities as of ``run_date`` per line (supplier, order date and SKU).

    A line closes on the day its cumulative receipts reach the ordered quantity. ``unit_days`` sums quantity
    times actual lead time over the receipts, and ``max_lead_days`` is the longest actual lead time. Receipts
    are pre-aggregated by day, so each window partition has at most one row per day.
    """
    running_total = F.sum("quantity").over(
        Window.partitionBy(*_PURCHASE_LINE_KEY).orderBy("day")
    )
    lead_days = F.datediff("day", "order_date")
    is_closed = F.col("closed_date").isNotNull()
    status = (
        F.when(is_closed, "RECEIVED")
        .when(F.col("received_quantity") == 0, "OPEN")
        .otherwise("PARTIAL")
    )
    return (
        _aggregate_purchase_lines(purchases, run_date, policy)
        .join(_aggregate_daily_receipts(receipts, run_date), _PURCHASE_LINE_KEY, "left")
        .withColumn("complete", running_total >= F.col("ordered_quantity"))
        .groupBy(*_PURCHASE_LINE_KEY, "ordered_quantity", "lead_time_days")
        .agg(
            total("quantity").alias("received_quantity"),
            F.greatest(F.col("ordered_quantity") - total("quantity"), F.lit(0)).alias(
                "open_quantity"
            ),
            F.min(F.when(F.col("complete"), F.col("day"))).alias("closed_date"),
            F.sum(F.col("quantity").cast("double") * lead_days).alias("unit_days"),
            F.max(lead_days).alias("max_lead_days"),
        )
        .withColumns({"status": status, "overdue": ~is_closed & is_overdue(run_date)})
    )


def find_unposted_receipts(
    purchases: DataFrame, receipts: DataFrame, run_date: date
) -> DataFrame:
    """Return the distinct rejected receipts with a ``reason``, skipping those received after ``run_date``."""
    order_date = F.col("ordered")
    received_date = F.col("received")
    parsed = receipts.distinct().withColumns(
        {
            "ordered": real_date(F.col("order_date")),
            "received": real_date(F.col("received_date")),
        }
    )
    lines = _filter_valid_rows(purchases, run_date).selectExpr(
        "supplier_id", "order_date AS ordered", "sku_id", "true AS bought"
    )
    reason = (
        F.when(
            ~F.coalesce(
                is_non_empty("supplier_id") & is_non_empty("sku_id"), F.lit(False)
            ),
            "MISSING_ID",
        )
        .when(F.coalesce("quantity", F.lit(0)) <= 0, "BAD_QUANTITY")
        .when(order_date.isNull(), "BAD_ORDER_DATE")
        .when(received_date.isNull(), "BAD_RECEIVED_DATE")
        .when(received_date < order_date, "RECEIVED_BEFORE_ORDER")
        .when(F.col("bought").isNull(), "NO_PURCHASE_LINE")
    )
    current = parsed.filter(received_date.isNull() | (received_date <= run_date))
    joined = skew_join(
        current, lines.distinct(), ["supplier_id", "ordered", "sku_id"], "left"
    )
    return joined.select(*receipts.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def post_receipts(
    purchases: DataFrame,
    receipts: DataFrame,
    tables: ReceivingTables,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Overwrite both tables with their state as of ``run_date``. Each table is replaced atomically."""
    run_concurrently(
        purchases.sparkSession,
        lambda: tables.line_states.replace(
            line_states(purchases, receipts, run_date, policy)
        ),
        lambda: tables.quarantine.replace(
            find_unposted_receipts(purchases, receipts, run_date)
        ),
    )


def receive_goods(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 12, 2),
    root: str | None = None,
) -> DataFrame:
    """Post all receipts up to ``run_date`` under ``root`` (a scratch folder by default) and return the line states."""
    tables = ReceivingTables(spark, root or scratch_folder(spark, "receiving"))
    post_receipts(
        *read_tables(spark, data_dir, "purchase_lines", "goods_receipts"),
        tables,
        run_date,
    )
    return tables.line_states.read()
