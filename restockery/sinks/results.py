"""Storage for planning results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery import schemas
from restockery.functions.text import time_literal
from restockery.operators.frames import union_by_name
from restockery.plans.replenishment import audit_rows, order_lines
from restockery.sinks.keyed_table import KeyedTable
from restockery.sources.catalog import ensure_schema
from restockery.storage import VersionedMetadata


class ResultStore:
    """Result tables and purchase order files stored under a common root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.purchase_orders = f"{root}/purchase_orders"
        self.supplier_orders = KeyedTable(
            spark,
            f"{root}/supplier_orders",
            schemas.SUPPLIER_ORDERS,
            key=("supplier_id", "order_date", "sku_id"),
            day_column="order_date",
        )
        self.demand_calculations = KeyedTable(
            spark,
            f"{root}/demand_calculations",
            schemas.DEMAND_CALCULATIONS,
            key=("calculation_date", "sku_id"),
            day_column="calculation_date",
        )
        self.exceptions = KeyedTable(
            spark,
            f"{root}/exceptions",
            schemas.EXCEPTIONS,
            key=("exception_date", "exception_id"),
            day_column="exception_date",
        )
        self.day_outcomes = KeyedTable(
            spark, f"{root}/day_outcomes", schemas.DAY_OUTCOMES, key=("run_date",)
        )
        # Tracks every supplier and date for which files were issued, regardless of the current order lines.
        self.issued_orders = KeyedTable(
            spark,
            f"{root}/issued_orders",
            schemas.ISSUED_ORDERS,
            ("order_date", "supplier_id"),
            "order_date",
        )
        # Dates currently being reprocessed for late-arriving files.
        self.late_days = VersionedMetadata(spark, f"{root}/_late_days")

    def publish(self, schema_name: str = "purchasing") -> None:
        """Register the order, audit and exception tables in the catalog. Later runs update them automatically."""
        ensure_schema(self.spark, schema_name, f"{self.root}/_catalog")
        for table_name in ("supplier_orders", "demand_calculations", "exceptions"):
            getattr(self, table_name).publish_as(f"{schema_name}.{table_name}")


def build_order_records(plan_df: DataFrame, run_at: datetime) -> DataFrame:
    """Convert a plan's order lines to ``supplier_orders`` records."""
    added_cols = {
        "quantity": F.col("order_quantity"),
        "status": F.lit("GENERATED"),
        "generated_at": time_literal(run_at),
    }
    return (
        order_lines(plan_df)
        .withColumns(added_cols)
        .select(*schemas.SUPPLIER_ORDERS.names)
    )


def build_audit_records(plan_df: DataFrame, run_at: datetime) -> DataFrame:
    """Convert a plan's audit rows to ``demand_calculations`` records."""
    return audit_rows(plan_df).withColumn("calculated_at", time_literal(run_at))


def published_overview(spark: SparkSession, schema_name: str) -> DataFrame:
    """Return the order line, audit values and exception types for each date and SKU in any published result table."""
    orders_df, audit_df, exceptions_df = (
        spark.table(f"{schema_name}.{table_name}").withColumnRenamed(
            day_column, "business_date"
        )
        for table_name, day_column in [
            ("supplier_orders", "order_date"),
            ("demand_calculations", "calculation_date"),
            ("exceptions", "exception_date"),
        ]
    )
    key_cols = ["business_date", "sku_id"]
    exception_types = F.array_join(
        F.sort_array(F.collect_list("exception_type")), ","
    ).alias("exception_types")
    value_cols = [
        "supplier_id",
        "quantity",
        "status",
        "total_demand",
        "final_order_quantity",
    ]
    # Each SKU has at most one order line and one audit row per date, so one shuffle replaces two outer joins.
    grouped = union_by_name(
        [orders_df, audit_df, exceptions_df.select(*key_cols, "exception_type")]
    ).groupBy(*key_cols)
    return grouped.agg(
        *[F.max(name).alias(name) for name in value_cols], exception_types
    ).replace("", None, "exception_types")
