"""Plan a set of days and write the results. Shared by the daily run, backfills and late-data reruns."""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from decimal import Decimal
from enum import Enum, StrEnum, auto
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from restockery.functions.aggregates import sum_known_amounts
from restockery.functions.text import is_non_empty
from restockery.operators.frames import from_records, on_days
from restockery.operators.sourcing import join_primary_suppliers
from restockery.plans.inputs import PlanningInputs
from restockery.plans.replenishment import build_plan, order_lines
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.quality.readiness import daily_volumes
from restockery.schemas import DAY_OUTCOMES
from restockery.session import run_concurrently
from restockery.sinks.purchase_orders import issue_purchase_orders
from restockery.sinks.results import (
    ResultStore,
    build_audit_records,
    build_order_records,
)
from restockery.storage import materialize, scratch_scope


class RunOutcome(StrEnum):
    """Final status of a day's run. The first four values are failures."""

    NO_FILES = "NO_FILES"
    NO_DEMAND = "NO_DEMAND"
    NO_PRODUCTS = "NO_PRODUCTS"
    MISSING_PRICE = "MISSING_PRICE"
    NO_ORDERS = "NO_ORDERS"
    ORDERED = "ORDERED"
    UPLOADED = "UPLOADED"

    @property
    def failed(self) -> bool:
        return self not in (
            RunOutcome.NO_ORDERS,
            RunOutcome.ORDERED,
            RunOutcome.UPLOADED,
        )


class FailurePolicy(Enum):
    """How to handle a failed day: keep its existing results, delete them, or write its plan anyway."""

    KEEP = auto()
    EMPTY = auto()
    STORE = auto()


class DayVolume(NamedTuple):
    """A day's row counts in the data lake, with a checksum of its stock rows."""

    lake_lines: int = 0
    stock_rows: int = 0
    stock_checksum: int = 0


@dataclass(frozen=True)
class DayReport:
    """A day's run outcome, input volume and output metrics."""

    run_date: date
    outcome: RunOutcome
    lake_lines: int
    stock_rows: int
    stock_checksum: int
    audit_rows: int = 0
    order_lines: int = 0
    supplier_count: int = 0
    total_units: int = 0
    total_value: Decimal = Decimal("0.00")
    files_written: int = 0

    @property
    def volume(self) -> DayVolume:
        return DayVolume(self.lake_lines, self.stock_rows, self.stock_checksum)


def reports_to_df(spark: SparkSession, reports: Collection[DayReport]) -> DataFrame:
    """Convert day reports to a DataFrame with the ``day_outcomes`` schema."""
    return from_records(spark, map(asdict, reports), DAY_OUTCOMES)


def load_latest_reports(results: ResultStore) -> dict[date, DayReport]:
    """Load the latest report for each processed day."""
    rows = [row.asDict() for row in results.day_outcomes.read().collect()]
    return {
        row["run_date"]: DayReport(**row | {"outcome": RunOutcome(row["outcome"])})
        for row in rows
    }


def get_daily_volumes(inputs: PlanningInputs) -> dict[date, DayVolume]:
    """Return the volume of each day that has rows in ``inputs``."""
    rows = daily_volumes(inputs.orders, inputs.stock).collect()
    return {
        row.business_date: DayVolume(
            row.order_lines, row.stock_rows, row.stock_checksum
        )
        for row in rows
    }


def find_pending_days(
    results: ResultStore, volumes: Mapping[date, DayVolume], retry_failed: bool = False
) -> dict[date, DayVolume]:
    """Return the days in ``volumes`` that are unprocessed or whose input has changed since their last run.

    Comparing volumes also catches days left by a job that was interrupted between ingestion and planning.
    """
    processed_volumes = {
        day: report.volume
        for day, report in load_latest_reports(results).items()
        if not (retry_failed and report.outcome.failed)
    }
    return {
        day: volume
        for day, volume in volumes.items()
        if processed_volumes.get(day) != volume
    }


def _collect_daily_metrics(plan: DataFrame) -> dict[date, Row]:
    """Collect one small row of aggregate metrics for each day with demand."""
    is_ordered = F.col("order_quantity") > 0
    metrics = plan.groupBy("order_date").agg(
        F.count("supplier_id").alias("sourced_skus"),
        F.count_if(is_ordered & F.col("unit_price").isNull()).alias("unpriced_lines"),
        F.struct(
            F.count_if(is_non_empty("sku_id")).alias("audit_rows"),
            F.count_if(is_ordered).alias("order_lines"),
            F.count_distinct(F.when(is_ordered, F.col("supplier_id"))).alias(
                "supplier_count"
            ),
            F.sum("order_quantity").alias("total_units"),
            sum_known_amounts("total_price").alias("total_value"),
        ).alias("totals"),
    )
    return {row.order_date: row for row in metrics.collect()}


def _build_day_report(
    day: date,
    volume: DayVolume,
    metrics: Row | None,
    has_products: bool,
    on_failure: FailurePolicy,
) -> DayReport:
    if not volume.lake_lines:
        return DayReport(day, RunOutcome.NO_FILES, *volume)
    if metrics is None:
        return DayReport(day, RunOutcome.NO_DEMAND, *volume)
    if not has_products:
        outcome = RunOutcome.NO_PRODUCTS
    elif metrics.unpriced_lines:
        outcome = RunOutcome.MISSING_PRICE
    else:
        outcome = (
            RunOutcome.ORDERED if metrics.totals.order_lines else RunOutcome.NO_ORDERS
        )
    is_stored = not outcome.failed or on_failure == FailurePolicy.STORE
    return DayReport(
        day, outcome, *volume, **(metrics.totals.asDict() if is_stored else {})
    )


def build_day_reports(
    plan: DataFrame,
    inputs: PlanningInputs,
    volumes: Mapping[date, DayVolume],
    on_failure: FailurePolicy,
) -> list[DayReport]:
    """Build a report for each day in ``volumes`` from its plan, before any results are written."""
    metrics = _collect_daily_metrics(plan)
    has_products = (
        any(row.sourced_skus for row in metrics.values())
        or not join_primary_suppliers(
            inputs.products, inputs.links, inputs.suppliers
        ).isEmpty()
    )
    return [
        _build_day_report(day, volumes[day], metrics.get(day), has_products, on_failure)
        for day in sorted(volumes)
    ]


def _issue_purchase_orders(
    results: ResultStore, plan: DataFrame, days: Collection[date], run_at: datetime
) -> None:
    """Write the purchase orders for ``days`` and void previously issued orders that no longer have any lines.

    Suppliers are recorded before their files are written, so no file is ever left untracked.
    """
    lines = order_lines(on_days(plan, "order_date", days))
    previous_orders = results.issued_orders.read(days)
    results.issued_orders.upsert(lines.select("order_date", "supplier_id").distinct())
    issue_purchase_orders(lines, results.purchase_orders, run_at, previous_orders)


def _overwrite_results(
    results: ResultStore,
    plan: DataFrame,
    days: Collection[date],
    issue_days: Collection[date],
    run_at: datetime,
) -> None:
    """Overwrite the result tables for ``days`` and the purchase order files for ``issue_days`` from ``plan``."""
    run_concurrently(
        results.spark,
        lambda: results.demand_calculations.replace(
            build_audit_records(plan, run_at), days
        ),
        lambda: results.supplier_orders.replace(
            build_order_records(plan, run_at), days
        ),
        *(
            [lambda: _issue_purchase_orders(results, plan, issue_days, run_at)]
            if issue_days
            else []
        ),
    )


def _with_existing_result_counts(
    results: ResultStore, reports: list[DayReport]
) -> list[DayReport]:
    """Return the reports with each failed day's output metrics carried over from its previous run, if any."""
    previous_reports = (
        load_latest_reports(results)
        if any(report.outcome.failed for report in reports)
        else {}
    )
    return [
        (
            replace(
                previous_reports[report.run_date],
                outcome=report.outcome,
                **report.volume._asdict(),
            )
            if report.outcome.failed and report.run_date in previous_reports
            else report
        )
        for report in reports
    ]


def record_outcomes(results: ResultStore, reports: Collection[DayReport]) -> None:
    """Mark days as processed. This is a run's final write, so an interrupted run is simply reprocessed."""
    results.day_outcomes.upsert(reports_to_df(results.spark, reports).coalesce(1))


def process_days(
    inputs: PlanningInputs,
    results: ResultStore,
    volumes: Mapping[date, DayVolume],
    run_at: datetime,
    on_failure: FailurePolicy,
    issue_files: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> list[DayReport]:
    """Plan the days in ``volumes`` as one batch and overwrite their results. A failed day does not block others.

    To keep tables and files in sync, days with previously issued purchase order files are reissued even
    when ``issue_files`` is false.
    """
    with scratch_scope():
        plan = materialize(build_plan(inputs.on_days(volumes), policy))
        reports = build_day_reports(plan, inputs, volumes, on_failure)
        successful_days = {
            report.run_date for report in reports if not report.outcome.failed
        }
        overwrite_days = (
            successful_days if on_failure == FailurePolicy.KEEP else set(volumes)
        )
        issue_days = (
            overwrite_days
            if issue_files
            else overwrite_days & results.issued_orders.days()
        )
        if overwrite_days:
            output_plan = (
                plan
                if on_failure == FailurePolicy.STORE
                else on_days(plan, "order_date", successful_days)
            )
            _overwrite_results(results, output_plan, overwrite_days, issue_days, run_at)
    reports = [
        replace(r, files_written=2 * r.supplier_count * (r.run_date in issue_days))
        for r in reports
    ]
    record_outcomes(
        results,
        (
            _with_existing_result_counts(results, reports)
            if on_failure == FailurePolicy.KEEP
            else reports
        ),
    )
    return reports
