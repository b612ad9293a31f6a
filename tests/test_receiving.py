"""Tests for goods receiving, supplier fill rates and stock reconciliation against hand-calculated results."""

from datetime import date

import pytest

from restockery.definitions import load_sql_definition
from restockery.jobs.receiving import ReceivingTables, receive_goods
from restockery.reports.receipts import stock_reconciliation, supplier_fill_rate
from tests.support import (
    to_multiset,
    count,
    create_data_folder,
    connect_duckdb,
    line,
    product,
    purchase,
    receipt,
    collect_rows,
    supplier,
)


def november_date(day):
    return date(2025, 11, day)


@pytest.fixture
def folder(tmp_path):
    purchases = [
        purchase("A", 6),
        purchase("A", 4, lead_time=4),
        purchase("B", 10, lead_time=None),
    ]
    purchases += [purchase("C", 5, "2025-12-01", lead_time=1), purchase("D", 0)]
    receipts = [
        (1, *receipt("A", 5)),
        (1, *receipt("A", 5)),
        (2, *receipt("A", 5, "2025-11-24")),
    ]
    receipts += [
        (3, *receipt("A", 2, "2025-11-30")),
        (4, *receipt("B", 4, "2025-11-22")),
    ]
    receipts += [
        (5, *receipt("B", 6, "2025-12-03")),
        (6, *receipt("B", 6, "2025-11-19")),
        (7, *receipt("D")),
    ]
    receipts += [(8, *receipt("A", None)), (9, *receipt(""))]
    receipts += [(10, *receipt(received="n/a")), (11, *receipt(ordered=""))]
    tables = {
        "purchase_lines": purchases,
        "goods_receipts": receipts,
        "suppliers": [supplier("V1", "Acme")],
    }
    return create_data_folder(tmp_path / "data", **tables)


def test_fully_received_lines_close_regardless_of_previous_runs(
    spark, folder, tmp_path
):
    root = str(tmp_path / "receiving")
    assert collect_rows(
        receive_goods(spark, folder, november_date(22), root), "status"
    ) == to_multiset(("OPEN",), ("PARTIAL",))
    assert collect_rows(
        receive_goods(spark, folder, root=root).drop("supplier_id", "order_date")
    ) == to_multiset(
        ("A", 10, 4, 12, 0, november_date(24), "RECEIVED", False),
        ("B", 10, 7, 4, 6, None, "PARTIAL", True),
        ("C", 5, 1, 0, 5, None, "OPEN", False),
    )
    reasons = "RECEIVED_BEFORE_ORDER NO_PURCHASE_LINE BAD_QUANTITY MISSING_ID BAD_RECEIVED_DATE BAD_ORDER_DATE".split()
    assert collect_rows(
        ReceivingTables(spark, root).quarantine.read(), "receipt_id", "reason"
    ) == to_multiset(*enumerate(reasons, 6))


def test_every_receipt_is_posted_quarantined_or_pending(spark, any_dir, tmp_path):
    receive_goods(spark, any_dir, root=str(tmp_path))
    received = "SELECT DISTINCT * FROM goods_receipts WHERE (received_date SIMILAR TO '2025-12-0[3-9]') IS NOT TRUE"
    received, posted = (
        len(connect_duckdb(any_dir).sql(query).fetchall())
        for query in (received, load_sql_definition("posted_receipts"))
    )
    assert (
        posted > 0
        and ReceivingTables(spark, str(tmp_path)).quarantine.read().count()
        == received - posted
    )


def test_over_delivery_does_not_offset_shortfall_on_another_line(spark, folder):
    actual_lead_days = (5 * 3 + 5 * 4 + 2 * 10 + 4 * 2) / 16
    quoted_lead_days = (12 * 4 + 4 * 7) / 16
    expected = (
        "V1",
        "Acme",
        3,
        25,
        16,
        2,
        0.7,
        0.5,
        actual_lead_days,
        quoted_lead_days,
        10,
    )
    assert collect_rows(supplier_fill_rate(spark, folder)) == to_multiset(expected)


def test_stock_snapshot_includes_same_day_receipts_and_excludes_same_day_demand(
    spark, tmp_path
):
    snapshots = [
        (20, "W1", 10),
        (20, "W2", 5),
        (21, "W1", 99),
        (22, "W1", 7),
        (22, "W1", 8),
        (22, "W2", 9),
    ]
    data_dir = create_data_folder(
        tmp_path,
        stock_raw=[
            count("A", units, 0, str(november_date(day)), warehouse)
            for day, warehouse, units in snapshots
        ],
        goods_receipts=[
            receipt("A", units, str(november_date(day)))
            for day, units in [(20, 100), (21, -3), (22, 12)]
        ],
        orders_raw=[
            line("A", units, str(november_date(day)))
            for day, units in [(19, 100), (20, 8), (21, -1), (22, 100)]
        ],
        products=[product("A", "2.50")],
    )
    expected = ("A", november_date(20), november_date(22), 15, 17, 12, 7, -3, -7.5)
    assert collect_rows(stock_reconciliation(spark, data_dir)) == to_multiset(expected)
