"""The daily job: land the day's files, plan, issue purchase orders, store orders and audit rows, and report."""

import logging
from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.text import time_literal
from restockery.jobs.ingest import land_deliveries
from restockery.jobs.master import load_master
from restockery.jobs.processing import (
    DayReport,
    FailurePolicy,
    RunOutcome,
    DayVolume,
    get_daily_volumes,
    process_days,
    reports_to_df,
)
from restockery.plans.replenishment import build_plan, order_lines
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sinks.results import ResultStore
from restockery.sources.lake import IncomingFiles, Lake
from restockery.sources.master import MasterSource, ParquetMasterSource
from restockery.storage import scratch_folder

log = logging.getLogger(__name__)


class Mode(StrEnum):
    """Which phases of the daily job to run."""

    FULL = "full"
    UPLOAD_ONLY = "upload-only"
    PROCESS_ONLY = "process-only"


class DailyRunError(RuntimeError):
    """Raised when planning fails for a day and none of its results are written. ``report`` holds the outcome."""

    def __init__(self, report: DayReport):
        super().__init__(f"The run for {report.run_date} failed: {report.outcome}")
        self.report = report


def run_day(
    lake: Lake,
    results: ResultStore,
    run_date: date,
    mode: Mode = Mode.FULL,
    incoming_files: IncomingFiles | None = None,
    run_at: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DayReport:
    """Run the job for one business day and return its report, or raise ``DailyRunError``.

    ``incoming_files`` defaults to those recorded in the lake's data directory. Every step is idempotent, skipping
    or overwriting completed work, so a restart neither loses nor duplicates data. Other days are unaffected.
    """
    if mode != Mode.PROCESS_ONLY:
        incoming_files = incoming_files or IncomingFiles.load(lake.spark, lake.data_dir)
        land_deliveries(lake, incoming_files.between(run_date, run_date))

    inputs = lake.planning_inputs([run_date])
    volume = get_daily_volumes(inputs).get(run_date, DayVolume())
    if mode == Mode.UPLOAD_ONLY:
        report = DayReport(
            run_date,
            RunOutcome.UPLOADED if volume.lake_lines else RunOutcome.NO_FILES,
            *volume,
        )
    else:
        volumes = {run_date: volume}
        run_at = run_at or datetime.now()
        (report,) = process_days(
            inputs,
            results,
            volumes,
            run_at,
            FailurePolicy.KEEP,
            issue_files=True,
            policy=policy,
        )
    if report.outcome.failed:
        raise DailyRunError(report)
    return report


def load_and_run_day(
    lake: Lake,
    results: ResultStore,
    master_dir: str,
    run_date: date,
    run_at: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DayReport:
    """Append pending feeds to the lake's master data, write the result to ``master_dir``, and process the day with it.

    Raises ``DailyRunError`` like ``run_day``. The lake's own master data is only read, so reruns add no duplicates.
    """
    load_master(lake.spark, lake.data_dir, master_dir, run_at, lake.master)
    updated_lake = Lake(
        lake.spark,
        lake.data_dir,
        lake.root,
        lake.schema_name,
        ParquetMasterSource(master_dir),
    )
    return run_day(
        updated_lake, results, run_date, Mode.PROCESS_ONLY, run_at=run_at, policy=policy
    )


def _run_day_in_scratch(
    spark: SparkSession, data_dir: str, run_date: date, mode: Mode
) -> tuple[DayReport, ResultStore]:
    """Run a day against a scratch lake and result store. Return the report and the store even if the run fails."""
    root = scratch_folder(spark, "daily")
    results = ResultStore(spark, f"{root}/results")
    try:
        return (
            run_day(Lake(spark, data_dir, f"{root}/lake"), results, run_date, mode),
            results,
        )
    except DailyRunError as error:
        log.error("%s", error)
        return error.report, results


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 12, 3),
    mode: Mode = Mode.FULL,
) -> DataFrame:
    """Run the daily job end to end in a scratch directory and return its report as a single row."""
    report, _ = _run_day_in_scratch(spark, data_dir, run_date, mode)
    return reports_to_df(spark, [report]).drop("stock_rows", "stock_checksum")


def process_day(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 12, 2)
) -> DataFrame:
    """Process a day already in the lake, and return the stored audit rows left-joined to each SKU's order line."""
    _, results = _run_day_in_scratch(spark, data_dir, run_date, Mode.PROCESS_ONLY)
    lines = results.supplier_orders.read([run_date]).selectExpr(
        "order_date AS calculation_date", "sku_id", "supplier_id", "quantity", "status"
    )
    audit = results.demand_calculations.read([run_date]).drop("calculated_at")
    return audit.join(lines, ["calculation_date", "sku_id"], "left")


def plan_from_master_source(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 12, 2),
    run_at: datetime = datetime(2025, 12, 3, 1),
    source: MasterSource | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Call ``load_and_run_day`` in ``work_dir`` (default: scratch). Return the planned lines even if the day fails."""
    root = work_dir or scratch_folder(spark, "daily")
    lake = Lake(spark, data_dir, f"{root}/lake", master=source)
    results = ResultStore(spark, f"{root}/results")
    try:
        report = load_and_run_day(lake, results, f"{root}/master", run_date, run_at)
    except DailyRunError as error:
        log.error("%s", error)
        report = error.report
    inputs = Lake(
        spark, data_dir, lake.root, master=ParquetMasterSource(f"{root}/master")
    ).planning_inputs([run_date])
    run_metadata = {
        "calculated_at": time_literal(run_at),
        "outcome": F.lit(report.outcome.value),
    }
    return order_lines(build_plan(inputs)).withColumns(run_metadata)
