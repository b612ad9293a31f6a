"""Backfill the result tables for a historical date range."""

from collections.abc import Iterator, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from restockery.jobs.processing import (
    FailurePolicy,
    DayVolume,
    get_daily_volumes,
    process_days,
    find_pending_days,
)
from restockery.operators.frames import on_days
from restockery.plans.inputs import PlanningInputs
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sinks.results import ResultStore
from restockery.storage import scratch_folder


def _batch_days(
    volumes: Mapping[date, DayVolume], lines_per_step: int
) -> Iterator[dict[date, DayVolume]]:
    """Yield batches of days in date order, closing each batch as soon as it reaches ``lines_per_step`` lines."""
    batch, line_count = {}, 0
    for day in sorted(volumes):
        batch[day] = volumes[day]
        line_count += volumes[day].lake_lines
        if line_count >= lines_per_step:
            yield batch
            batch, line_count = {}, 0
    if batch:
        yield batch


def backfill(
    inputs: PlanningInputs,
    results: ResultStore,
    first: date = date.min,
    last: date = date.max,
    lines_per_step: int = 1_000_000_000,
    retry_failed: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Plan and store every day with order lines from ``first`` to ``last``, and return those days' outcomes.

    Days are planned in batches of about ``lines_per_step`` order lines, so small days share
    one pass and a very large day gets its own. Each batch records its outcomes, and a restart resumes
    from there. Failed days count as complete unless ``retry_failed`` is set, and their previously
    stored results are cleared. Supplier files are written only for days that already had files issued.
    """
    volumes = {
        day: volume
        for day, volume in get_daily_volumes(inputs.between(first, last)).items()
        if volume.lake_lines
    }
    for batch in _batch_days(
        find_pending_days(results, volumes, retry_failed), lines_per_step
    ):
        process_days(
            inputs, results, batch, datetime.now(), FailurePolicy.EMPTY, policy=policy
        )
    return on_days(results.day_outcomes.read(), "run_date", volumes)


def backfill_days(
    spark: SparkSession, data_dir: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Backfill the date range into scratch result tables, and return each day's outcome and stored counts."""
    results = ResultStore(spark, scratch_folder(spark, "backfill"))
    return backfill(
        PlanningInputs.load(spark, data_dir), results, first, last
    ).selectExpr(
        "run_date AS order_date",
        "outcome",
        "audit_rows",
        "order_lines",
        "supplier_count",
        "total_units",
    )
