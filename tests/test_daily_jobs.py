"""Tests for the daily run, backfill, late-arriving files and output validation."""

import json
from dataclasses import astuple, replace
from datetime import date
from pathlib import Path

import pytest

from restockery.definitions import load_sql_definition
from restockery.jobs import backfill as backfill_module
from restockery.jobs import late_files, processing
from restockery.jobs.backfill import backfill
from restockery.jobs.daily import DailyRunError, Mode, run_day
from restockery.jobs.late_files import apply_late_files, restate_days
from restockery.jobs.processing import (
    RunOutcome,
    get_daily_volumes,
    load_latest_reports,
)
from restockery.quality.exceptions import log_exceptions
from restockery.quality.outputs import (
    ResultSchemaError,
    check_results,
    find_schema_errors,
)
from restockery.schemas import DATE, INT, TEXT, build_schema
from restockery.sinks.results import ResultStore
from restockery.sources.lake import IncomingFiles, Lake
from restockery.sources.stock_files import STOCK_HEADER
from tests import brute_force
from tests.support import (
    add_rows,
    assert_matches_sql,
    to_multiset,
    get_parquet_mtimes,
    create_data_folder,
    connect_duckdb,
    line,
    link,
    order_file,
    product,
    collect_rows,
    sourced_master_data,
    stock_file,
    stopping_at,
)

MON = date(2025, 12, 1)
TUE = date(2025, 12, 2)
WED = date(2025, 12, 3)
ORDER_LINE_60_UNITS = '{"sku_id": "A", "quantity": 60}'
STORED_ORDER_LINES_SQL = load_sql_definition("stored_order_lines")


@pytest.fixture
def results(spark, tmp_path):
    return ResultStore(spark, str(tmp_path / "results"))


@pytest.fixture
def lake_of(spark, tmp_path):
    return lambda **tables: Lake(
        spark, create_data_folder(tmp_path / "data", **tables), str(tmp_path / "lake")
    )


def read_supplier_orders(results):
    return results.supplier_orders.read().drop("status", "generated_at")


def read_demand_calculations(results):
    return results.demand_calculations.read().drop("calculated_at")


def read_order_quantities(results):
    return collect_rows(results.supplier_orders.read(), "order_date", "quantity")


def test_full_daily_run_matches_sql_over_ingested_data(
    spark, any_dir, tmp_path, results
):
    report = run_day(Lake(spark, any_dir, str(tmp_path / "lake")), results, WED)

    ingested_dir = create_data_folder(
        tmp_path / "grown",
        **brute_force.expected_tables_after_landing(any_dir, str(WED), str(WED)),
    )
    assert_matches_sql(
        read_supplier_orders(results),
        f"FROM ({STORED_ORDER_LINES_SQL}) WHERE order_date = '{WED}'",
        ingested_dir,
    )
    audit_sql = f"FROM ({load_sql_definition('demand_calculations')}) WHERE calculation_date = '{WED}'"
    assert_matches_sql(read_demand_calculations(results), audit_sql, ingested_dir)
    totals = {
        row[0]: row[1:]
        for row in connect_duckdb(ingested_dir)
        .sql(load_sql_definition("ordered_day_totals"))
        .fetchall()
    }
    files = list(Path(results.purchase_orders).rglob("supplier_*"))
    assert astuple(report)[:4] + astuple(report)[5:] == (
        WED,
        RunOutcome.ORDERED,
        *totals[WED],
        len(files),
    )

    items = [
        item
        for path in files
        if path.suffix == ".json"
        for item in json.loads(path.read_bytes())["items"]
    ]
    exported_lines = to_multiset(
        *[(item["order_id"], item["order_quantity"]) for item in items]
    )
    assert exported_lines == collect_rows(
        read_supplier_orders(results), "order_id", "quantity"
    )


@pytest.mark.parametrize(
    ("outcome", "tables"),
    [
        (RunOutcome.NO_FILES, {"orders_raw": [line("A", 60, str(MON))]}),
        (
            RunOutcome.NO_DEMAND,
            {"orders_raw": [line("A", 3), line("A", -3), line(None, 5)]},
        ),
        (
            RunOutcome.NO_PRODUCTS,
            {"product_supplier": [link("A", primary=False), link("A", "UNKNOWN")]},
        ),
        (RunOutcome.MISSING_PRICE, {"products": [product("A", price=None)]}),
    ],
)
def test_failed_run_raises_and_writes_no_results(lake_of, results, outcome, tables):
    with pytest.raises(DailyRunError) as exc_info:
        run_day(
            lake_of(
                **{"orders_raw": [line("A", 60)], **sourced_master_data("A"), **tables}
            ),
            results,
            TUE,
            Mode.PROCESS_ONLY,
        )
    assert exc_info.value.report.outcome == outcome and not any(
        astuple(exc_info.value.report)[4:]
    )
    assert load_latest_reports(results) == {TUE: exc_info.value.report}
    assert (
        not results.supplier_orders.exists()
        and not results.demand_calculations.exists()
    )
    assert not Path(results.purchase_orders).exists()


def test_writes_only_audit_rows_when_stock_covers_demand(lake_of, results):
    report = run_day(
        lake_of(orders_raw=[line("A", 40)], **sourced_master_data("A")),
        results,
        TUE,
        Mode.PROCESS_ONLY,
    )
    assert (report.outcome, report.audit_rows, report.files_written) == (
        RunOutcome.NO_ORDERS,
        1,
        0,
    )
    assert (
        results.demand_calculations.read().count() == 1
        and not read_order_quantities(results)
    )
    assert not Path(results.purchase_orders).exists()


def test_upload_and_processing_can_run_separately(lake_of, results):
    lake = lake_of(
        order_files=[
            order_file(ORDER_LINE_60_UNITS),
            order_file(ORDER_LINE_60_UNITS, str(WED)),
        ],
        **sourced_master_data("A"),
    )
    assert run_day(lake, results, TUE, Mode.UPLOAD_ONLY).outcome == RunOutcome.UPLOADED
    assert lake.landed_orders.days() == [TUE] and not results.supplier_orders.exists()
    assert run_day(lake, results, TUE, Mode.PROCESS_ONLY).total_units == 20


def test_restarted_run_is_idempotent_and_preserves_other_days(lake_of, results):
    lake = lake_of(
        orders_raw=[line("A", 45, str(MON))],
        order_files=[order_file(ORDER_LINE_60_UNITS)],
        **sourced_master_data("A"),
    )
    run_day(lake, results, MON, Mode.PROCESS_ONLY)
    with stopping_at(processing, "record_outcomes"):
        run_day(lake, results, TUE)
    report = run_day(lake, results, TUE)
    assert (report.lake_lines, report.total_units, report.files_written) == (1, 20, 2)
    assert read_order_quantities(results) == to_multiset((MON, 5), (TUE, 20))
    assert len(list(Path(results.purchase_orders).iterdir())) == 4


def test_rerun_voids_exports_of_withdrawn_order(lake_of, results):
    lake = lake_of(orders_raw=[line("A", 60)], **sourced_master_data("A"))
    run_day(lake, results, TUE, Mode.PROCESS_ONLY)
    add_rows(lake.data_dir, "orders_raw", [line("A", -30)])
    assert run_day(
        lake, results, TUE, Mode.PROCESS_ONLY
    ).outcome == RunOutcome.NO_ORDERS and not read_order_quantities(results)
    purchase_order = json.loads(
        Path(results.purchase_orders, f"supplier_V1_{TUE}.json").read_bytes()
    )
    assert (
        purchase_order["total_items"],
        purchase_order["total_value"],
        purchase_order["items"],
    ) == (0, 0, [])
    assert (
        len(
            Path(results.purchase_orders, f"supplier_V1_{TUE}.csv")
            .read_bytes()
            .splitlines()
        )
        == 1
    )


def test_interrupted_backfill_resumes_without_reprocessing_days(lake_of, results):
    days = [date(2025, 12, day_of_month) for day_of_month in range(1, 6)]
    order_lines = [
        line("A", -1 if day == TUE else 40 + day.day, str(day)) for day in days
    ]
    inputs = lake_of(
        orders_raw=order_lines, **sourced_master_data("A")
    ).planning_inputs()
    with stopping_at(backfill_module, "process_days", call=2):
        backfill(inputs, results, lines_per_step=2)
    committed_files = results.supplier_orders.read().inputFiles()
    assert load_latest_reports(results).keys() == {MON, TUE}

    outcomes_df = backfill(inputs, results, last=days[3], lines_per_step=2)
    assert collect_rows(outcomes_df, "outcome") == to_multiset(
        ("NO_DEMAND",), *[("ORDERED",)] * 3
    )
    assert read_order_quantities(results) == to_multiset(
        (MON, 1), (WED, 3), (days[3], 4)
    )
    assert results.supplier_orders.read([MON]).inputFiles() == committed_files
    assert not Path(results.purchase_orders).exists()


def test_failed_days_are_retried_only_on_request(lake_of, results):
    lake = lake_of(orders_raw=[line("A", 60)])
    backfill(lake.planning_inputs(), results)
    for table_name, rows in sourced_master_data("A").items():
        add_rows(lake.data_dir, table_name, rows)
    assert collect_rows(
        backfill(lake.planning_inputs(), results), "outcome"
    ) == to_multiset(("NO_PRODUCTS",))
    assert collect_rows(
        backfill(lake.planning_inputs(), results, retry_failed=True), "outcome"
    ) == to_multiset(("ORDERED",))


def restate_all_days(lake, results):
    restate_days(
        lake.planning_inputs(), results, get_daily_volumes(lake.planning_inputs())
    )


def test_late_files_update_stored_plan(spark, any_dir, tmp_path, results):
    lake = Lake(spark, any_dir, str(tmp_path / "lake"))
    restate_all_days(lake, results)
    changes_df = apply_late_files(
        lake, results, IncomingFiles.load(spark, any_dir), through=TUE
    )

    ingested_dir = create_data_folder(
        tmp_path / "grown",
        **brute_force.expected_tables_after_landing(any_dir, last=str(TUE)),
    )
    assert_matches_sql(
        read_supplier_orders(results), STORED_ORDER_LINES_SQL, ingested_dir
    )
    assert_matches_sql(
        read_demand_calculations(results),
        load_sql_definition("demand_calculations"),
        ingested_dir,
    )
    before, after = (
        {
            (day, sku, supplier_id): units
            for supplier_id, day, sku, _, units in connect_duckdb(data_dir)
            .sql(STORED_ORDER_LINES_SQL)
            .fetchall()
        }
        for data_dir in (any_dir, ingested_dir)
    )
    comparisons = [
        (key, before.get(key, 0), after.get(key, 0)) for key in before | after
    ]
    expected = [
        (*key, old, new, "ADDED" if not old else "CHANGED" if new else "WITHDRAWN")
        for key, old, new in comparisons
        if old != new
    ]
    assert expected and collect_rows(changes_df) == to_multiset(*expected)


def test_late_returns_withdraw_order_line_after_restart(
    spark, lake_of, results, tmp_path
):
    late_file = order_file('{"sku_id": "A", "quantity": -60}', store="S2")
    lake = lake_of(
        orders_raw=[line("A", 45, str(MON)), line("A", 60)],
        order_files=[late_file],
        **sourced_master_data("A"),
    )
    incoming_files = IncomingFiles.load(spark, lake.data_dir)
    restate_all_days(lake, results)
    monday_files = results.supplier_orders.read([MON]).inputFiles()

    with stopping_at(late_files, "restate_days"):
        apply_late_files(lake, results, incoming_files, TUE)
    assert collect_rows(
        apply_late_files(lake, results, incoming_files, TUE)
    ) == to_multiset((TUE, "A", "V1", 20, 0, "WITHDRAWN"))
    assert results.supplier_orders.read().inputFiles() == monday_files

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert apply_late_files(lake, results, incoming_files, TUE).isEmpty()
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def read_exported_quantities(results):
    purchase_order = json.loads(
        Path(results.purchase_orders, f"supplier_V1_{TUE}.json").read_bytes()
    )
    csv_records = (
        Path(results.purchase_orders, f"supplier_V1_{TUE}.csv")
        .read_text()
        .splitlines()[1:]
    )
    assert [int(record.split(",")[6]) for record in csv_records] == [
        item["order_quantity"] for item in purchase_order["items"]
    ]
    return [item["order_quantity"] for item in purchase_order["items"]]


def test_late_return_voids_order_exported_by_daily_run(spark, lake_of, results):
    late_file = order_file('{"sku_id": "A", "quantity": -30}', store="S2")
    lake = lake_of(
        orders_raw=[line("A", 60)], order_files=[late_file], **sourced_master_data("A")
    )
    run_day(lake, results, TUE, Mode.PROCESS_ONLY)
    assert read_exported_quantities(results) == [20]
    with stopping_at(processing, "issue_purchase_orders"):
        apply_late_files(lake, results, IncomingFiles.load(spark, lake.data_dir), TUE)
    assert (
        run_day(lake, results, TUE, Mode.PROCESS_ONLY).outcome == RunOutcome.NO_ORDERS
    )
    assert read_exported_quantities(results) == [] and not read_order_quantities(
        results
    )


def test_stock_recount_updates_tables_and_exports(spark, lake_of, results, tmp_path):
    initial_stock_lines = stock_file(STOCK_HEADER, f"{TUE},W1,A,40,0")
    lake = lake_of(
        orders_raw=[line("A", 60)],
        stock_file_lines=initial_stock_lines,
        **sourced_master_data("A"),
    )
    assert run_day(lake, results, TUE).total_units == 30
    recount_dir = create_data_folder(
        tmp_path / "recount",
        stock_file_lines=stock_file(STOCK_HEADER, f"{TUE},W1,A,4,0"),
    )
    with stopping_at(late_files, "restate_days"):
        apply_late_files(lake, results, IncomingFiles.load(spark, recount_dir), TUE)
    changes_df = apply_late_files(
        lake,
        results,
        IncomingFiles.load(spark, create_data_folder(tmp_path / "nothing")),
        TUE,
    )
    assert collect_rows(changes_df) == to_multiset(
        (TUE, "A", "V1", 30, 66, "CHANGED")
    ) and read_exported_quantities(results) == [66]


def test_backfill_detects_stock_recount_with_same_row_count(
    spark, lake_of, results, tmp_path
):
    lake = lake_of(orders_raw=[line("A", 60)], **sourced_master_data("A"))
    for units in (40, 4):
        source_dir = create_data_folder(
            tmp_path / str(units),
            stock_file_lines=stock_file(STOCK_HEADER, f"{TUE},W1,A,{units},0"),
        )
        run_day(
            lake, results, TUE, Mode.UPLOAD_ONLY, IncomingFiles.load(spark, source_dir)
        )
        backfill(lake.planning_inputs(), results)
        assert read_order_quantities(results) == to_multiset((TUE, 70 - units))


def test_newly_failed_day_is_cleared_by_backfill_but_not_by_daily_run(lake_of, results):
    lake = lake_of(
        orders_raw=[line("A", 60, str(MON)), line("A", 60)], **sourced_master_data("A")
    )
    run_day(lake, results, TUE, Mode.PROCESS_ONLY)
    backfill(lake.planning_inputs(), results)
    add_rows(lake.data_dir, "orders_raw", [line("A", -60, str(MON)), line("A", -60)])
    with pytest.raises(DailyRunError):
        run_day(lake, results, MON, Mode.PROCESS_ONLY)
    outcomes = collect_rows(
        backfill(lake.planning_inputs(), results),
        "run_date",
        "outcome",
        "audit_rows",
        "total_units",
    )
    assert outcomes == to_multiset((MON, "NO_DEMAND", 1, 20), (TUE, "NO_DEMAND", 0, 0))
    assert (
        read_order_quantities(results) == to_multiset((MON, 20))
        and read_demand_calculations(results).count() == 1
        and read_exported_quantities(results) == []
    )


def test_late_file_preserves_missing_price_outcome(spark, lake_of, results):
    tables = sourced_master_data("A") | {"products": [product("A", price=None)]}
    lake = lake_of(
        orders_raw=[line("A", 60)],
        order_files=[order_file(ORDER_LINE_60_UNITS, store="S2")],
        **tables,
    )
    backfill(lake.planning_inputs(), results)
    apply_late_files(lake, results, IncomingFiles.load(spark, lake.data_dir), TUE)
    report = load_latest_reports(results)[TUE]
    assert (report.outcome, report.total_units) == (
        RunOutcome.MISSING_PRICE,
        80,
    ) and read_order_quantities(results) == to_multiset((TUE, 80))


def test_late_file_reads_only_affected_partition(spark, lake_of, results):
    lake = lake_of(
        order_files=[
            order_file(ORDER_LINE_60_UNITS, str(MON)),
            order_file(ORDER_LINE_60_UNITS),
        ],
        **sourced_master_data("A"),
    )
    run_day(lake, results, MON, Mode.UPLOAD_ONLY)
    # Corrupt Monday's partition so that any attempt to read it fails.
    for path in get_parquet_mtimes(lake.landed_orders.path):
        path.write_text("not Parquet")
    changes_df = apply_late_files(
        lake, results, IncomingFiles.load(spark, lake.data_dir).between(TUE), TUE
    )
    assert collect_rows(changes_df) == to_multiset((TUE, "A", "V1", 0, 20, "ADDED"))


def test_exceptions_are_logged_once_and_cleared_when_resolved(lake_of, results):
    lake = lake_of(orders_raw=[line("B"), line("B", day=str(MON))])
    log_exceptions(lake.planning_inputs(), results)
    log_exceptions(lake.planning_inputs(), results)
    add_rows(lake.data_dir, "products", [product("B")])
    log_exceptions(lake.planning_inputs(), results, [TUE])
    logged_exceptions = collect_rows(
        results.exceptions.read().filter("created_at IS NOT NULL"),
        "exception_date",
        "exception_type",
    )
    assert logged_exceptions == to_multiset(
        (MON, "UNKNOWN_SKU"), (TUE, "NO_PRIMARY_SUPPLIER")
    )


def test_validation_detects_missing_order_line(lake_of, results):
    lake = lake_of(
        orders_raw=[line("A", 60, str(MON)), line("A", 60), line("B")],
        **sourced_master_data("A"),
    )
    restate_all_days(lake, results)
    log_exceptions(lake.planning_inputs(), results)
    results.supplier_orders.replace(results.supplier_orders.read().limit(0), [TUE])
    assert collect_rows(check_results(results)) == to_multiset(
        (MON, 1, 1, 1, 0, True), (TUE, 0, 2, 2, 1, False)
    )


def test_validation_reports_missing_tables_and_schema_drift(spark, results):
    drifted_table = replace(
        results.exceptions,
        schema=build_schema(exception_date=DATE, sku_id=INT, remark=TEXT),
    )
    drifted_table.replace(
        spark.sql(
            "SELECT DATE '2025-12-02' AS exception_date, 1 AS sku_id, '' AS remark"
        )
    )
    assert set(find_schema_errors(results)) > {
        "supplier_orders: the table is missing",
        "exceptions: column sku_id is int, not string",
        "exceptions: column remark is not declared",
        "exceptions: column severity is missing",
    }
    with pytest.raises(ResultSchemaError):
        check_results(results)
