"""Tests for ingesting incoming files into the data lake."""

from pathlib import Path

import pytest

from restockery.jobs.ingest import (
    LandingError,
    NoFilesLandedError,
    land_orders,
    land_stock,
    upload_orders,
)
from restockery.schemas import STOCK_RAW
from restockery.sinks.append_table import AppendTable
from restockery.sources.lake import IncomingFiles, Lake
from restockery.sources.stock_files import STOCK_HEADER
from tests import brute_force
from tests.support import (
    DAY,
    to_multiset,
    get_parquet_mtimes,
    create_data_folder,
    order_file,
    collect_rows,
    stock_file,
    stopping_at,
)

# Synthetic, intentionally malformed file contents.
TORN_LINES = '{"sku_id": "A"}\n{"sku_id": '
CUT_ARRAY = '[{"sku_id": "A"},'
VALID_ORDER_LINES = '{"sku_id": "A", "quantity": 2}\n' * 2


def create_lake_and_deliveries(spark, tmp_path, **tables):
    data_dir = create_data_folder(tmp_path / "data", **tables)
    return Lake(spark, data_dir, str(tmp_path / "lake")), IncomingFiles.load(
        spark, data_dir
    )


def test_landed_orders_match_reference_implementation(spark, any_dir, tmp_path):
    lake = Lake(spark, any_dir, str(tmp_path))
    report_df = land_orders(lake, IncomingFiles.load(spark, any_dir).order_files)
    assert collect_rows(report_df) == to_multiset(
        *[
            (
                day,
                store,
                status,
                len(records),
                sum(quantity or 0 for _, _, quantity, _ in records),
            )
            for day, store, status, records in brute_force.expected_landed_order_files(
                any_dir
            )
        ]
    )
    catalog_df = spark.table(f"{lake.schema_name}.landed_orders").select(
        *lake.landed_orders.schema.names
    )
    assert collect_rows(catalog_df) == to_multiset(*brute_force.landed_orders(any_dir))


def test_landed_stock_matches_reference_implementation(spark, any_dir, tmp_path):
    lake = Lake(spark, any_dir, str(tmp_path))
    report_df = land_stock(lake, IncomingFiles.load(spark, any_dir).stock_lines)
    expected_files = list(brute_force.expected_landed_stock_files(any_dir))
    assert collect_rows(report_df) == to_multiset(
        *[
            (
                path,
                status,
                len(rows),
                rejected_count,
                sum(row[3] or 0 for row in rows),
                sum(row[4] or 0 for row in rows),
            )
            for path, status, rows, rejected_count in expected_files
        ]
    )
    catalog_df = spark.table(f"{lake.schema_name}.landed_stock").select(
        *STOCK_RAW.names
    )
    assert collect_rows(catalog_df) == to_multiset(*brute_force.landed_stock(any_dir))
    assert lake.quarantined_lines.read().count() == sum(
        rejected_count for *_, rejected_count in expected_files
    )


def test_restarted_upload_does_not_duplicate_landed_or_rejected_records(
    spark, tmp_path
):
    files = [
        order_file(VALID_ORDER_LINES),
        order_file(TORN_LINES, store="S2"),
        order_file(CUT_ARRAY, store="S3"),
    ]
    lake, incoming = create_lake_and_deliveries(spark, tmp_path, order_files=files)
    with stopping_at(Lake, "publish_orders"):
        upload_orders(lake, incoming.order_files)
    report_df = upload_orders(lake, incoming.order_files)
    assert collect_rows(report_df, "store_id", "status") == to_multiset(
        ("S1", "PRESENT"), ("S2", "REJECTED"), ("S3", "REJECTED")
    )
    assert spark.table(f"{lake.schema_name}.landed_orders").count() == 2
    rejected_files = collect_rows(lake.rejected_files.read(), "reason", "content")
    assert rejected_files == to_multiset(
        ("BROKEN_LINE", TORN_LINES), ("BROKEN_ARRAY", CUT_ARRAY)
    )


def test_stock_is_landed_and_quarantined_once(spark, tmp_path):
    valid_line = f"{DAY},W1,A,5,1"
    # The invalid lines are synthetic test data.
    lines = [
        *stock_file(
            STOCK_HEADER,
            valid_line,
            valid_line,
            f"{DAY},W1,A,5",
            "2025-01-01,W1,A,5,1",
            f'{DAY},W1,"A,5,1',
        ),
        *stock_file("sku_id,available_stock", valid_line, warehouse="W2"),
    ]
    lake, incoming = create_lake_and_deliveries(spark, tmp_path, stock_file_lines=lines)
    land_stock(lake, incoming.stock_lines.filter("line_no <= 2"))
    land_stock(lake, incoming.stock_lines)
    assert collect_rows(lake.stock()) == to_multiset(*[(DAY, "W1", "A", 5, 1)] * 2)
    assert collect_rows(
        lake.quarantined_lines.read(), "line_no", "reason"
    ) == to_multiset(
        (4, "MALFORMED_RECORD"),
        (5, "WRONG_DATE"),
        (6, "MALFORMED_RECORD"),
        (2, "WRONG_HEADER"),
    )


def test_upload_fails_when_no_files_are_landed(spark, tmp_path):
    lake, incoming = create_lake_and_deliveries(
        spark,
        tmp_path,
        order_files=[order_file(CUT_ARRAY), order_file("[]", store="S2")],
    )
    with pytest.raises(NoFilesLandedError) as exc_info:
        upload_orders(lake, incoming.order_files)
    assert collect_rows(exc_info.value.report, "status") == to_multiset(
        ("REJECTED",), ("EMPTY",)
    )


def test_landing_fails_when_rows_are_lost_on_write(spark, tmp_path, monkeypatch):
    lake, incoming = create_lake_and_deliveries(
        spark, tmp_path, order_files=[order_file(VALID_ORDER_LINES)]
    )
    original_append = AppendTable.append
    monkeypatch.setattr(
        AppendTable, "append", lambda table, df: original_append(table, df.limit(1))
    )
    with pytest.raises(LandingError):
        land_orders(lake, incoming.order_files)


def test_corrected_stock_file_replaces_previous_rows(spark, tmp_path):
    lake = create_lake_and_deliveries(spark, tmp_path)[0]
    other_warehouse_lines = stock_file(STOCK_HEADER, f"{DAY},W2,A,1,0", warehouse="W2")

    def land_and_verify(*counts, extra_lines=()):
        lines = stock_file(
            STOCK_HEADER, *[f"{DAY},W1,{sku},{units},0" for sku, units in counts]
        )
        lines_df = spark.createDataFrame(
            [*lines, *extra_lines], "file_path string, line_no long, line_text string"
        )
        report_row = land_stock(lake, lines_df).filter("file_path LIKE '%W1%'").first()
        assert (report_row.landed_rows, report_row.total_available) == (
            len(counts),
            sum(units for _, units in counts),
        )
        for stock_df in (lake.stock(), spark.table(f"{lake.schema_name}.landed_stock")):
            assert collect_rows(stock_df, "sku_id", "available_stock") == to_multiset(
                *counts, ("A", 1)
            )

    land_and_verify(("A", 5), ("B", 7), extra_lines=other_warehouse_lines)
    land_and_verify(("NEW", 100), ("A", 5), ("B", 7), ("B", 7))
    land_and_verify(("A", 4))
    mtimes_before = get_parquet_mtimes(lake.landed_stock.path)
    land_and_verify(("A", 4))
    assert get_parquet_mtimes(lake.landed_stock.path) == mtimes_before


def test_landing_does_not_scan_other_date_partitions(spark, tmp_path):
    lake, incoming = create_lake_and_deliveries(
        spark,
        tmp_path,
        order_files=[
            order_file(VALID_ORDER_LINES),
            order_file(VALID_ORDER_LINES, store="S2"),
        ],
    )
    land_orders(lake, incoming.order_files.filter("file_path LIKE '%S1%'"))
    # Add a corrupt partition so that any job that lists the whole table fails.
    corrupt_partition = Path(
        lake.landed_orders.path, "order_date=2020-01-01", "level=2"
    )
    corrupt_partition.mkdir(parents=True)
    (corrupt_partition / "part.parquet").write_text("not Parquet")
    assert collect_rows(
        land_orders(lake, incoming.order_files), "status"
    ) == to_multiset(("PRESENT",), ("LANDED",))
    assert spark.table(f"{lake.schema_name}.landed_orders").count() == 4
