"""Restate past days when store or warehouse files arrive late."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restockery.jobs.ingest import land_deliveries
from restockery.jobs.processing import (
    FailurePolicy,
    DayVolume,
    get_daily_volumes,
    process_days,
    load_latest_reports,
    find_pending_days,
)
from restockery.plans.inputs import PlanningInputs
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sinks.results import ResultStore
from restockery.sources.lake import IncomingFiles, Lake


def restate_days(
    inputs: PlanningInputs,
    results: ResultStore,
    volumes: Mapping[date, DayVolume],
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Replan the days in ``volumes`` and overwrite their stored orders and audit rows.

    Planning failures do not block the write: unpriced lines are stored and days with no remaining demand are
    cleared, though both are still recorded as failures. Files already issued to suppliers are corrected.
    """
    process_days(
        inputs, results, volumes, datetime.now(), FailurePolicy.STORE, policy=policy
    )


def diff_order_quantities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return quantity changes by date and SKU between two ``supplier_orders`` snapshots. A missing line counts as 0."""
    join_keys = ["order_date", "sku_id"]
    old_orders = before.selectExpr(
        *join_keys, "supplier_id AS old_supplier", "quantity AS old_quantity"
    )
    new_orders = after.selectExpr(
        *join_keys, "supplier_id AS new_supplier", "quantity AS new_quantity"
    )
    old_quantity = F.col("old_quantity")
    new_quantity = F.col("new_quantity")
    change_type = (
        F.when(old_quantity == 0, "ADDED")
        .when(new_quantity == 0, "WITHDRAWN")
        .otherwise("CHANGED")
    )
    return (
        old_orders.join(new_orders, join_keys, "full")
        .fillna(0)
        .filter(old_quantity != new_quantity)
        .withColumn("supplier_id", F.coalesce("new_supplier", "old_supplier"))
        .select(
            *join_keys,
            "supplier_id",
            old_quantity,
            new_quantity,
            change_type.alias("change_type")
        )
    )


def apply_late_files(
    lake: Lake,
    results: ResultStore,
    incoming_files: IncomingFiles,
    through: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Land the files dated up to ``through``, replan the days that changed, and return the changed order lines.

    Only the affected days are read. They are checkpointed before any file lands, so a restart
    resumes them even if it is given different files.
    """
    late_files, (version, checkpoint) = (
        incoming_files.between(last=through),
        results.late_days.latest(),
    )
    affected_days = {
        *late_files.days(),
        *map(date.fromisoformat, checkpoint.get("days", [])),
    }
    results.late_days.write(version + 1, {"days": sorted(map(str, affected_days))})
    land_deliveries(lake, late_files)
    # Skip days that have never been planned and whose files were all rejected.
    known_days = {
        *lake.landed_orders.days(affected_days),
        *lake.landed_stock.days(),
        *load_latest_reports(results),
    }
    pending_days = find_pending_days(
        results, get_daily_volumes(lake.planning_inputs(affected_days & known_days))
    )

    before = results.supplier_orders.read(pending_days)
    if pending_days:
        restate_days(lake.planning_inputs(pending_days), results, pending_days, policy)
    results.late_days.write(version + 2, {})
    return diff_order_quantities(before, results.supplier_orders.read(pending_days))
