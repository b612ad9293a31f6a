"""Ingest incoming files into the lake.

The lake is the source of truth for what has landed; there is no separate state that a crash could leave out of sync.
An order file lands atomically, within one data file, and is skipped once its date and store are present.
A stock file is a snapshot: resending it overwrites the rows from its previous version.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.aggregates import total
from restockery.functions.csv_text import is_csv_record
from restockery.functions.text import plain_int
from restockery.operators.frames import (
    conform_to_schema,
    collect_distinct_dates,
    on_days,
    with_column_evaluated_once,
)
from restockery.schemas import LANDED_STOCK, STOCK_RAW
from restockery.session import run_concurrently
from restockery.sources.lake import IncomingFiles, Lake
from restockery.sources.order_files import (
    explode_records,
    is_array_layout,
    parse_records,
    store_files,
)
from restockery.sources.stock_files import (
    STOCK_HEADER,
    parse_stock_lines,
    extract_snapshot_date,
)
from restockery.sources.tables import read_table
from restockery.storage import materialize, scratch_folder, scratch_scope

log = logging.getLogger(__name__)

_STORE_DAY_KEY = ["order_date", "store_id"]


class LandingError(RuntimeError):
    """Raised when the data read back from the lake does not match what was just written."""


class NoFilesLandedError(RuntimeError):
    """Raised when no incoming order file was landed or already present. ``report`` holds each file's status."""

    def __init__(self, report: DataFrame):
        super().__init__("No order file was landed or found present.")
        self.report = report


def _count_lines_per_store_day(orders: DataFrame) -> DataFrame:
    counts = orders.groupBy(*_STORE_DAY_KEY).agg(F.count("*").alias("lake_lines"))
    return counts.withColumn("order_date", F.col("order_date").try_cast("date"))


def _validate_order_files(files: DataFrame, existing_counts: DataFrame) -> DataFrame:
    """Assign each file a status. Files to land keep their ``records``; rejected files keep content and a reason."""
    content = F.col("content")
    records = F.col("records")
    is_new = F.col("lake_lines").isNull()
    joined = files.join(existing_counts, _STORE_DAY_KEY, "left")
    parsed = with_column_evaluated_once(
        joined, "records", F.when(is_new, parse_records(content))
    )
    status = (
        F.when(~is_new, "PRESENT")
        .when(F.exists(records, lambda record: record.isNull()), "REJECTED")
        .when(F.size(records) == 0, "EMPTY")
        .otherwise("LANDED")
    )
    is_rejected = F.col("status") == "REJECTED"
    is_landed = F.col("status") == "LANDED"
    zero = F.lit(0).cast("long")
    units = F.aggregate(
        records,
        zero,
        lambda acc, record: acc + F.coalesce(plain_int(record["quantity"]), zero),
    )
    reason = F.when(is_array_layout(content), "BROKEN_ARRAY").otherwise("BROKEN_LINE")
    return parsed.withColumn("status", status).select(
        *_STORE_DAY_KEY,
        "file_path",
        "status",
        F.when(is_landed, F.size(records)).otherwise(zero).alias("line_count"),
        F.when(is_landed, units).otherwise(zero).alias("units"),
        F.when(is_landed, records).alias("records"),
        F.when(is_rejected, reason).alias("reason"),
        F.when(is_rejected, content).alias("content"),
    )


def _verify_landed_orders(report: DataFrame, lake: Lake, days: list[date]) -> None:
    stored_counts = _count_lines_per_store_day(lake.landed_orders.read(days))
    landed = report.filter(F.col("status") == "LANDED").join(
        stored_counts, _STORE_DAY_KEY, "left"
    )
    mismatch_count = landed.filter(
        ~F.col("line_count").eqNullSafe(F.col("lake_lines"))
    ).count()
    if mismatch_count:
        raise LandingError(
            f"{mismatch_count} store-days in {lake.landed_orders.path} differ from the files delivered."
        )


def land_orders(lake: Lake, order_files: DataFrame) -> DataFrame:
    """Land every valid order file whose date and store are not yet in the lake, and quarantine malformed files.

    Returns one row per file with a valid path, with the lines and units it added and its status:
    PRESENT, REJECTED, EMPTY or LANDED.
    """
    files = store_files(order_files)
    days = collect_distinct_dates(files, "order_date")
    # Materialize before writing to the lake: recomputing afterwards would mark every landed file as PRESENT.
    validated = materialize(
        _validate_order_files(files, _count_lines_per_store_day(lake.orders(days)))
    )

    rejected = validated.filter(F.col("status") == "REJECTED").withColumns(
        {"folder_date": F.col("order_date"), "content_hash": F.sha2("content", 256)}
    )
    lines = explode_records(validated, F.col("records"))
    run_concurrently(
        lake.spark,
        lambda: lake.landed_orders.append(lines),
        lambda: lake.rejected_files.append_new(
            rejected, key=["file_path", "content_hash"]
        ),
    )

    report = validated.select(*_STORE_DAY_KEY, "status", "line_count", "units")
    _verify_landed_orders(report, lake, days)
    lake.publish_orders(days)
    return report


def upload_orders(lake: Lake, order_files: DataFrame) -> DataFrame:
    """Run ``land_orders``, allowing partial failure. Raises ``NoFilesLandedError`` if no file is LANDED or PRESENT."""
    report = land_orders(lake, order_files)
    if report.filter(F.col("status").isin("LANDED", "PRESENT")).isEmpty():
        raise NoFilesLandedError(report)
    return report


def _get_stock_files(stock_lines: DataFrame) -> DataFrame:
    """Return the stock files with a valid path, with their ``folder_date`` and whether the header is as expected."""
    is_header = (F.col("line_no") == 1) & (F.col("line_text") == STOCK_HEADER)
    files = stock_lines.groupBy("file_path").agg(
        F.bool_or(is_header).alias("header_ok")
    )
    return with_column_evaluated_once(
        files, "folder_date", extract_snapshot_date(F.col("file_path"))
    ).dropna(subset="folder_date")


def _stock_total_columns(is_landed: Column) -> list[Column]:
    return [
        F.count_if(is_landed).alias("landed_rows"),
        total(F.when(is_landed, F.col("available_stock"))).alias("total_available"),
        total(F.when(is_landed, F.col("reserved_stock"))).alias("total_reserved"),
    ]


def _overwrite_snapshots(
    lake: Lake, accepted_files: DataFrame, new_rows: DataFrame, days: list[date]
) -> None:
    """Replace the stored rows of ``accepted_files`` with ``new_rows``. Unchanged days are not rewritten."""
    stored = lake.landed_stock.read(days)
    if lake.landed_stock.days().intersection(days):
        old_rows = conform_to_schema(
            stored.join(accepted_files, "file_path", "left_semi"), LANDED_STOCK
        )
        days = collect_distinct_dates(
            new_rows.union(old_rows)
            .groupBy(*new_rows.columns)
            .count()
            .filter("count = 1"),
            "snapshot_date",
        )
    if days:
        merged = stored.join(accepted_files, "file_path", "left_anti").unionByName(
            new_rows
        )
        lake.landed_stock.replace(on_days(merged, "snapshot_date", days), days)


def _verify_snapshots(report: DataFrame, lake: Lake, days: list[date]) -> None:
    stored_totals = (
        lake.landed_stock.read(days)
        .groupBy("file_path")
        .agg(*_stock_total_columns(F.lit(True)))
    )
    if (
        mismatch_count := report.filter("landed_rows > 0")
        .join(stored_totals, stored_totals.columns, "left_anti")
        .count()
    ):
        raise LandingError(
            f"{mismatch_count} files in {lake.landed_stock.path} differ from those delivered."
        )


def land_stock(lake: Lake, stock_lines: DataFrame) -> DataFrame:
    """Land the valid lines of stock files with the expected header, and quarantine all other data lines.

    Returns one row per file with a valid path, with its status (LANDED or REJECTED), line counts
    and stock totals. Files are few and large, so lines are not shuffled by file: each is validated
    in its input partition against the small table of per-file checks. A corrected file replaces the rows
    of the previous file at the same path, unless it is rejected.
    """
    files = materialize(_get_stock_files(stock_lines))
    reason = (
        F.when(~F.col("header_ok"), "WRONG_HEADER")
        .when(~is_csv_record(F.col("line_text"), len(STOCK_RAW)), "MALFORMED_RECORD")
        .when(
            ~F.col("snapshot_date").eqNullSafe(F.col("folder_date").cast("string")),
            "WRONG_DATE",
        )
    )
    is_valid = F.col("reason").isNull()
    validated = materialize(
        parse_stock_lines(stock_lines.join(files, "file_path"))
        .withColumn("reason", reason)
        .withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    )

    accepted_files = files.filter("header_ok")
    days = collect_distinct_dates(accepted_files, "folder_date")
    run_concurrently(
        lake.spark,
        lambda: _overwrite_snapshots(
            lake,
            accepted_files,
            conform_to_schema(validated.filter(is_valid), LANDED_STOCK),
            days,
        ),
        lambda: lake.quarantined_lines.append_new(
            validated.filter(~is_valid), ["file_path", "line_no", "line_text"]
        ),
    )

    landed_rows, *sums = _stock_total_columns(is_valid)
    file_totals = validated.groupBy("file_path").agg(
        landed_rows, F.count_if(~is_valid).alias("quarantined_rows"), *sums
    )
    status = F.when(F.col("header_ok"), "LANDED").otherwise("REJECTED")
    report = (
        files.select("file_path", status.alias("status"))
        .join(file_totals, "file_path", "left")
        .fillna(0)
    )
    _verify_snapshots(report, lake, days)
    lake.publish_stock()
    return report


def land_deliveries(lake: Lake, incoming_files: IncomingFiles) -> None:
    """Land order and stock files without returning a report, for jobs that then read from the lake."""
    with scratch_scope():
        run_concurrently(
            lake.spark,
            lambda: land_orders(lake, incoming_files.order_files),
            lambda: land_stock(lake, incoming_files.stock_lines),
        )


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all incoming order files in a scratch lake, and return a per-file report even if the upload fails."""
    lake = Lake(spark, data_dir, scratch_folder(spark, "lake"))
    try:
        return upload_orders(lake, read_table(spark, data_dir, "order_files"))
    except NoFilesLandedError as error:
        log.error("%s", error)
        return error.report


def ingest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all incoming stock files in a scratch lake, and return a per-file report."""
    lake = Lake(spark, data_dir, scratch_folder(spark, "lake"))
    return land_stock(lake, read_table(spark, data_dir, "stock_file_lines"))
