"""Detection and logging of data issues that planning would otherwise silently ignore."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.ids import stable_uuid
from restockery.functions.text import is_non_empty, time_literal
from restockery.operators.demand import daily_totals
from restockery.plans.inputs import PlanningInputs
from restockery.plans.replenishment import plan_demand
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sinks.results import ResultStore
from restockery.storage import scratch_folder

# Exception type -> (severity, condition on the SKU's plan row, message template, column used in the message).
_RULES = {
    "UNKNOWN_SKU": (
        "ERROR",
        "demand > 0 AND primary_links IS NULL",
        "%d units were ordered of a SKU that is not in the product master",
        "demand",
    ),
    "NO_PRIMARY_SUPPLIER": (
        "ERROR",
        "demand > 0 AND primary_links = 0",
        "%d units were ordered of a product that has no primary supplier",
        "demand",
    ),
    "MISSING_PRICE": (
        "ERROR",
        "order_quantity > 0 AND unit_price IS NULL",
        "%d units are to be bought, but the product has no price",
        "order_quantity",
    ),
    "MULTIPLE_PRIMARY": (
        "WARNING",
        "demand > 0 AND primary_links > 1",
        "%d suppliers are marked primary; the greatest id was used",
        "primary_links",
    ),
    "STOCK_DEFAULTED": (
        "WARNING",
        "demand > 0 AND primary_links > 0 AND stock_defaulted",
        "No usable stock count; %d units were assumed",
        "available_stock",
    ),
    "BAD_QUANTITY": (
        "WARNING",
        "lines_without_quantity > 0",
        "%d order lines have no readable quantity and were not counted",
        "lines_without_quantity",
    ),
}


def find_exceptions(
    inputs: PlanningInputs, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per day, SKU and exception type. All rules are evaluated in a single pass over the plan."""
    totals = (
        daily_totals(inputs.orders)
        .filter(is_non_empty("sku_id"))
        .filter("demand > 0 OR lines_without_quantity > 0")
    )
    exception_structs = [
        F.when(
            F.expr(condition),
            F.struct(
                F.lit(exception_type).alias("exception_type"),
                F.lit(severity).alias("severity"),
                F.format_string(message, value_column).alias("message"),
            ),
        )
        for exception_type, (
            severity,
            condition,
            message,
            value_column,
        ) in _RULES.items()
    ]
    return (
        plan_demand(totals, inputs, policy)
        .select(
            F.col("order_date").alias("exception_date"),
            "sku_id",
            "supplier_id",
            F.inline(F.array(*exception_structs)),
        )
        .filter(F.col("exception_type").isNotNull())
        .withColumn(
            "exception_id", stable_uuid("exception_date", "sku_id", "exception_type")
        )
    )


def log_exceptions(
    inputs: PlanningInputs,
    results: ResultStore,
    days: Collection[date] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Overwrite the exceptions for ``days``, or for all days. Reruns add no duplicates and drop resolved exceptions."""
    exceptions = find_exceptions(
        inputs if days is None else inputs.on_days(days), policy
    )
    timestamped = exceptions.withColumn("created_at", time_literal(datetime.now()))
    results.exceptions.replace(timestamped, days)


def daily_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every day's planning exceptions to a scratch table and return its contents."""
    results = ResultStore(spark, scratch_folder(spark, "exceptions"))
    log_exceptions(PlanningInputs.load(spark, data_dir), results)
    return results.exceptions.read().drop("created_at")
