"""Streaming demand aggregation and the draft purchase lines derived from it.

The state holds one running total per SKU and day. Totals of zero or less are deleted from the tables but
retained in the state, so later order lines still accumulate correctly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from restockery.operators.demand import daily_totals
from restockery.operators.frames import collect_distinct_dates
from restockery.plans.inputs import PlanningInputs
from restockery.plans.replenishment import plan_demand
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.schemas import DATE, LONG, MONEY, TEXT, build_schema
from restockery.sinks.keyed_table import KeyedTable
from restockery.sources.tables import stream_table
from restockery.storage import scratch_folder
from restockery.streaming.runner import run_available_now, foreach_update_batch

_KEY_COLUMNS = ("order_date", "sku_id")


def demand_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of running demand totals per day and SKU."""
    schema = build_schema(
        order_date=DATE, sku_id=TEXT, total_demand=LONG, order_count=LONG
    )
    return KeyedTable(spark, path, schema, _KEY_COLUMNS, day_column="order_date")


def drafts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of draft purchase lines for the demand received so far."""
    schema = build_schema(
        order_date=DATE,
        sku_id=TEXT,
        supplier_id=TEXT,
        demand=LONG,
        net_demand=LONG,
        order_quantity=LONG,
        total_price=MONEY,
    )
    return KeyedTable(spark, path, schema, _KEY_COLUMNS, day_column="order_date")


def track_demand(orders_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a job that upserts the totals updated by each micro-batch into ``table``."""
    totals_df = daily_totals(orders_df).selectExpr(
        *_KEY_COLUMNS, "demand AS total_demand", "line_count AS order_count"
    )
    return foreach_update_batch(
        totals_df,
        lambda updates_df: table.upsert(
            updates_df, delete_when=F.col("total_demand") <= 0
        ),
    )


def track_drafts(
    orders_df: DataFrame,
    inputs: PlanningInputs,
    table: KeyedTable,
    policy: Policy = DEFAULT_POLICY,
) -> DataStreamWriter:
    """Build a job that replans only the SKUs and days whose demand changed, using stock and master data in ``inputs``."""

    def upsert_drafts(updates_df: DataFrame) -> None:
        plan_df = plan_demand(
            updates_df,
            inputs.on_days(collect_distinct_dates(updates_df, "order_date")),
            policy,
        )
        table.upsert(plan_df, delete_when=F.col("order_quantity") == 0)

    return foreach_update_batch(
        daily_totals(orders_df).select(*_KEY_COLUMNS, "demand"), upsert_drafts
    )


def stream_daily_demand(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream order lines into the daily demand table and return it. Reuse ``work_dir`` to resume the stream."""
    work_dir = work_dir or scratch_folder(spark, "stream")
    table = demand_table(spark, f"{work_dir}/daily_demand")
    run_available_now(
        spark,
        track_demand(stream_table(spark, data_dir, "orders_raw"), table),
        f"{work_dir}/checkpoint",
    )
    return table.read()


def stream_replenishment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream order lines into draft purchase lines and return the drafts not cancelled by product returns."""
    work_dir = work_dir or scratch_folder(spark, "stream")
    table = drafts_table(spark, f"{work_dir}/drafts")
    writer = track_drafts(
        stream_table(spark, data_dir, "orders_raw"),
        PlanningInputs.load(spark, data_dir),
        table,
    )
    run_available_now(spark, writer, f"{work_dir}/checkpoint")
    return table.read()
