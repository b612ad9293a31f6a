"""Test that streaming queries match batch results regardless of micro-batch boundaries and restarts."""

import random
from datetime import date

import pytest

from restockery.definitions import load_sql_definition
from restockery.sinks.append_table import AppendTable
from restockery.sinks.keyed_table import KeyedTable
from restockery.sources.lake import Lake
from restockery.sources.tables import stream_table
from restockery.sources.text_files import stream_whole_files
from restockery.streaming.demand import (
    demand_table,
    stream_daily_demand,
    stream_replenishment,
    track_demand,
)
from restockery.streaming.orders import (
    land_arriving_files,
    stream_dedup_orders,
    stream_ingest_orders,
)
from restockery.streaming.runner import run_available_now, start
from restockery.streaming.sales import stream_hourly_sales
from restockery.streaming.stock import stream_latest_stock, stream_shortage_alerts
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    to_multiset,
    count,
    create_data_folder,
    line,
    order_file,
    collect_rows,
    sourced_master_data,
    stopping_at,
    write_delivery_files,
)

UPSERT_PATCH_TARGET = (KeyedTable, "upsert")


def run_shuffled_batches_with_failure(
    spark, tmp_path, query, streamed_tables, failure_target
):
    """Stream the shuffled tables in three batches. The second fails after its write but before Spark commits it."""
    tables = generate_edge_case_tables(seed=1)
    data_dir = str(tmp_path / "data")
    work_dir = str(tmp_path / "work")
    shuffled_tables = {
        name: random.Random(2).sample(tables[name], len(tables.pop(name)))
        for name in streamed_tables
    }
    create_data_folder(data_dir, **tables)

    def run_batch(batch_index):
        for name, rows in shuffled_tables.items():
            add_rows(data_dir, name, rows[batch_index::3])
        return query(spark, data_dir, work_dir)

    run_batch(0)
    with stopping_at(*failure_target, after=True):
        run_batch(1)
    return run_batch(2), data_dir


@pytest.mark.parametrize(
    ("query", "streamed", "write"),
    [
        (stream_daily_demand, ["orders_raw"], UPSERT_PATCH_TARGET),
        (stream_replenishment, ["orders_raw"], UPSERT_PATCH_TARGET),
        (stream_latest_stock, ["stock_raw"], UPSERT_PATCH_TARGET),
        (stream_shortage_alerts, ["orders_raw", "stock_raw"], UPSERT_PATCH_TARGET),
        (stream_dedup_orders, ["orders_raw"], (AppendTable, "append")),
    ],
)
def test_results_are_independent_of_arrival_order_batching_and_restarts(
    spark, tmp_path, query, streamed, write
):
    result_df, data_dir = run_shuffled_batches_with_failure(
        spark, tmp_path, query, streamed, write
    )
    assert_matches_sql(result_df, load_sql_definition(query.__name__), data_dir)


def test_every_line_is_aggregated_hourly_or_quarantined(spark, tmp_path):
    result_df, data_dir = run_shuffled_batches_with_failure(
        spark, tmp_path, stream_hourly_sales, ["orders_raw"], UPSERT_PATCH_TARGET
    )
    assert_matches_sql(result_df, load_sql_definition("stream_hourly_sales"), data_dir)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/work/untimely_lines"),
        load_sql_definition("untimely_lines"),
        data_dir,
    )


def test_incoming_files_are_ingested_exactly_once(spark, tmp_path):
    failure_target = (Lake, "publish_orders")
    result_df, data_dir = run_shuffled_batches_with_failure(
        spark, tmp_path, stream_ingest_orders, ["order_files"], failure_target
    )
    expected_files = list(brute_force.expected_landed_order_files(data_dir))
    assert collect_rows(result_df) == to_multiset(
        *[
            (day, store, *record)
            for day, store, _, records in expected_files
            for record in records
        ]
    )
    rejected_df = Lake(spark, data_dir, f"{tmp_path}/work/lake").rejected_files.read()
    assert rejected_df.count() == sum(
        status == "REJECTED" for _, _, status, _ in expected_files
    )


def test_raw_files_are_ingested_from_watched_directory(spark, tmp_path):
    lake = Lake(spark, create_data_folder(tmp_path / "data"), str(tmp_path / "lake"))
    for store in ("S1", "S 2"):
        source_dir = create_data_folder(
            tmp_path / store, order_files=[order_file('{"quantity": 3}', store=store)]
        )
        file_stream = stream_whole_files(
            spark, f"{write_delivery_files(source_dir, tmp_path / 'inbox')}/orders"
        )
        run_available_now(
            spark, land_arriving_files(file_stream, lake), str(tmp_path / "checkpoint")
        )
    assert collect_rows(lake.orders(), "store_id", "quantity") == to_multiset(
        ("S1", 3), ("S 2", 3)
    )


def test_draft_order_is_deleted_and_recreated_as_demand_changes(spark, tmp_path):
    data_dir = create_data_folder(tmp_path / "data", **sourced_master_data("A"))
    for quantity, expected_drafts in (
        (60, to_multiset((20,))),
        (-70, to_multiset()),
        (55, to_multiset((5,))),
    ):
        add_rows(data_dir, "orders_raw", [line("A", quantity)])
        assert (
            collect_rows(
                stream_replenishment(spark, data_dir, str(tmp_path / "work")),
                "order_quantity",
            )
            == expected_drafts
        )


def test_shortage_alert_requires_stock_count_and_clears_after_recount(spark, tmp_path):
    data_dir = create_data_folder(tmp_path / "data", orders_raw=[line("A", 10)])
    for stock_counts, expected_alerts in (
        ([], to_multiset()),
        ([count("A", 4)], to_multiset((6,))),
        ([count("A", 10)], to_multiset()),
    ):
        add_rows(data_dir, "stock_raw", stock_counts)
        assert (
            collect_rows(
                stream_shortage_alerts(spark, data_dir, str(tmp_path / "work")),
                "shortfall",
            )
            == expected_alerts
        )


def test_running_query_processes_new_files_and_preserves_session_config(
    spark, tmp_path
):
    data_dir = create_data_folder(tmp_path / "data", orders_raw=[line()])
    table = demand_table(spark, str(tmp_path / "demand"))
    original_conf = spark.conf.getAll
    job = track_demand(
        stream_table(spark, data_dir, "orders_raw", files_per_batch=1), table
    )
    query = start(spark, job, str(tmp_path / "checkpoint"), every="100 milliseconds")
    try:
        add_rows(data_dir, "orders_raw", [line(quantity=2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(table.read()) == to_multiset((date(2025, 12, 2), "A", 3, 2))
    assert spark.conf.getAll == original_conf
