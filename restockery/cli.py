"""Command line for the batch jobs. The exit status is 1 when a job or a check fails, so a scheduler can react."""

import argparse
import csv
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from restockery.jobs.backfill import backfill
from restockery.jobs.daily import DailyRunError, Mode, load_and_run_day, run_day
from restockery.jobs.ingest import NoFilesLandedError, land_stock, upload_orders
from restockery.jobs.late_files import apply_late_files
from restockery.jobs.master import load_master, merge_products
from restockery.jobs.receiving import ReceivingTables, receive_goods
from restockery.quality.deliveries import count_files, find_misaligned_lines
from restockery.quality.exceptions import log_exceptions
from restockery.quality.outputs import ResultSchemaError, check_results
from restockery.reports.profiles import profile_lake
from restockery.session import build_session
from restockery.sinks.results import ResultStore
from restockery.sources.catalog import describe_schema
from restockery.sources.lake import IncomingFiles, Lake
from restockery.sources.master import CsvMasterSource, MasterSource, ParquetMasterSource
from restockery.sources.master_jdbc import MasterDatabase
from restockery.sources.order_files import parse_order_files
from restockery.sources.raw_tables import register_raw_tables

_OPTIONS = {
    "data": dict(required=True, help="folder of the input tables"),
    "lake": dict(required=True, help="folder that deliveries are landed in"),
    "results": dict(
        required=True, help="folder of the result tables and purchase orders"
    ),
    "inbox": dict(
        help="folder with orders/ and stock/ trees of delivered files (default: the tables in --data)"
    ),
    "output": dict(required=True, help="folder for the new master tables"),
    "master": dict(
        help="master data: a folder of tables, csv:FOLDER or a jdbc: URL (default: the tables in --data)"
    ),
    "raw": dict(required=True, help="folder with orders/, stock/ and master/"),
    "schema": dict(default="purchasing", help="catalog schema (default: %(default)s)"),
    "date": dict(type=date.fromisoformat, help="business day (default: today)"),
    "mode": dict(type=Mode, choices=list(Mode), default=Mode.FULL),
    "first": dict(
        type=date.fromisoformat,
        default=date.min,
        help="first day (default: the earliest)",
    ),
    "last": dict(
        type=date.fromisoformat, default=date.max, help="last day (default: the latest)"
    ),
    "through": dict(
        type=date.fromisoformat,
        help="last day that counts as late (default: yesterday)",
    ),
    "retry-failed": dict(action="store_true", help="run days again that failed before"),
}


def _print_csv(df: DataFrame) -> None:
    """Print every row of a report as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.orderBy(*df.columns).toLocalIterator())


def _get_master_source(location: str) -> MasterSource:
    if location.startswith("jdbc:"):
        return MasterDatabase(location)
    return (
        CsvMasterSource(location.removeprefix("csv:"))
        if location.startswith("csv:")
        else ParquetMasterSource(location)
    )


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(
        spark, args.data, args.lake, master=_get_master_source(args.master or args.data)
    )


def _load_deliveries(spark: SparkSession, args: argparse.Namespace) -> IncomingFiles:
    return (
        IncomingFiles.from_inbox(spark, args.inbox)
        if args.inbox
        else IncomingFiles.load(spark, args.data)
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a day's files, run planning, issue the purchase orders and store the results."""
    day = args.date or date.today()
    incoming_files = (
        IncomingFiles.from_inbox(spark, args.inbox, day) if args.inbox else None
    )
    report = run_day(
        _create_lake(spark, args),
        ResultStore(spark, args.results),
        day,
        args.mode,
        incoming_files,
    )
    print(json.dumps(asdict(report), default=str))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land all pending stock and order files, regardless of date."""
    lake = Lake(spark, args.data, args.lake)
    incoming_files = _load_deliveries(spark, args)
    _print_csv(
        land_stock(lake, incoming_files.stock_lines)
        .groupBy("status")
        .sum("landed_rows", "quarantined_rows")
    )
    _print_csv(
        upload_orders(lake, incoming_files.order_files)
        .groupBy("order_date", "status")
        .count()
    )


def _check_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Inspect pending files without landing them: sizes, malformed JSON and misaligned stock columns."""
    incoming_files = _load_deliveries(spark, args)
    _print_csv(
        count_files(incoming_files.order_files)
        .filter("grain <> 'STORE'")
        .drop("store_id")
    )
    _print_csv(
        parse_order_files(incoming_files.order_files)
        .filter("is_corrupt")
        .groupBy("order_date", "store_id")
        .count()
    )
    _print_csv(
        find_misaligned_lines(incoming_files.stock_lines).groupBy("file_path").count()
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the result tables for a date range, resuming where an earlier backfill stopped."""
    inputs = _create_lake(spark, args).planning_inputs()
    _print_csv(
        backfill(
            inputs,
            ResultStore(spark, args.results),
            args.first,
            args.last,
            retry_failed=args.retry_failed,
        )
    )


def _late_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land late-arriving files and restate the stored results for the affected days."""
    lake = _create_lake(spark, args)
    through = args.through or date.today() - timedelta(1)
    changes = apply_late_files(
        lake, ResultStore(spark, args.results), _load_deliveries(spark, args), through
    )
    _print_csv(changes.groupBy("order_date", "change_type").count())


def _exceptions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log a day's planning exceptions."""
    days = [args.date or date.today()]
    results = ResultStore(spark, args.results)
    log_exceptions(_create_lake(spark, args).planning_inputs(days), results, days)
    _print_csv(
        results.exceptions.read(days).groupBy("severity", "exception_type").count()
    )


def _check_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the result table schemas and reconcile the orders against the audit."""
    daily_checks = sorted(check_results(ResultStore(spark, args.results)).collect())
    for row in daily_checks:
        print(json.dumps(row.asDict(), default=str))
    if errors := [
        f"orders and audit disagree on {row.business_date}"
        for row in daily_checks
        if not row.integrity
    ]:
        raise ResultSchemaError(errors)


def _load_master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the product, supplier and link feeds to the master tables."""
    load_report = load_master(
        spark,
        args.data,
        args.output,
        source=_get_master_source(args.master or args.data),
    )
    _print_csv(load_report.groupBy("table_name", "verdict").count())


def _load_and_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the master feeds, then process a day using the updated master data."""
    lake = _create_lake(spark, args)
    results = ResultStore(spark, args.results)
    report = load_and_run_day(
        lake, results, args.output, args.date or date.today(), datetime.now()
    )
    print(json.dumps(asdict(report), default=str))


def _receive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post goods receipts up to the given date against the purchase order lines."""
    _print_csv(
        receive_goods(spark, args.data, args.date or date.today(), args.results)
        .groupBy("status", "overdue")
        .count()
    )
    _print_csv(
        ReceivingTables(spark, args.results).quarantine.read().groupBy("reason").count()
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the order, audit and exception tables to the SQL catalog."""
    ResultStore(spark, args.results).publish(args.schema)
    _print_csv(describe_schema(spark, args.schema).drop("probe_count"))


def _merge_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert products from the product feed."""
    _print_csv(
        merge_products(spark, args.data, args.output).groupBy("change_type").count()
    )


def _register_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the raw file tables and cleaning views in the catalog."""
    _print_csv(
        describe_schema(spark, register_raw_tables(spark, args.raw, args.schema)).drop(
            "probe_count"
        )
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show sizes and summary statistics of the input tables."""
    _print_csv(profile_lake(spark, args.data))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="restockery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, handler: Callable, *options: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    add_command(
        "daily", _daily, "data", "master", "lake", "results", "inbox", "date", "mode"
    )
    add_command("ingest", _ingest, "data", "lake", "inbox")
    add_command("check-files", _check_files, "data", "inbox")
    add_command(
        "backfill",
        _backfill,
        "data",
        "master",
        "lake",
        "results",
        "first",
        "last",
        "retry-failed",
    )
    add_command(
        "late-files",
        _late_files,
        "data",
        "master",
        "lake",
        "results",
        "inbox",
        "through",
    )
    add_command("exceptions", _exceptions, "data", "master", "lake", "results", "date")
    add_command("check-results", _check_results, "results")
    add_command("publish", _publish, "results", "schema")
    add_command("receive", _receive, "data", "results", "date")
    add_command("load-master", _load_master, "data", "master", "output")
    add_command(
        "load-and-plan",
        _load_and_plan,
        "data",
        "master",
        "output",
        "lake",
        "results",
        "date",
    )
    add_command("merge-products", _merge_products, "data", "output")
    add_command("register-tables", _register_tables, "raw", "schema")
    add_command("profile", _profile, "data")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except (
        DailyRunError,
        NoFilesLandedError,
        ResultSchemaError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
