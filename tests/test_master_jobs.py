"""Tests for the output of the master data load and merge jobs, and for planning from a master data source."""

import uuid
from datetime import date, datetime

import pytest

from restockery import storage
from restockery.definitions import load_sql_definition
from restockery.jobs.daily import plan_from_master_source
from restockery.jobs.master import load_master, merge_products
from restockery.schemas import MASTER_TABLES
from tests.support import (
    add_rows,
    assert_matches_sql,
    to_multiset,
    count,
    create_data_folder,
    line,
    link,
    product,
    collect_rows,
    sourced_master_data,
    stopping_at,
    supplier,
    read_table_rows,
)

EARLIER = datetime(2024, 1, 1)
NOW = datetime(2025, 12, 3, 4, 5)


def test_load_appends_with_timestamps_and_ids_and_quarantines_invalid_rows(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    # The email address is synthetic test data.
    new_supplier = ("V2", "Acme", "orders@example.org")
    create_data_folder(
        data_dir,
        products=[(*product("A")[:-1], EARLIER)],
        suppliers=[supplier("V1")],
        product_supplier=[(41, *link("A", "V1"))],
        products_feed=[product("A", "9.99")[:-1], product("B")[:-1]],
        suppliers_feed=[new_supplier, (None, "Nameless", None)],
        product_supplier_feed=[
            link("B", "V2", primary=None),
            link("C", "V2"),
            link("A", "V2"),
        ],
    )
    load_master(spark, str(data_dir), output_dir, NOW)

    assert to_multiset(*read_table_rows(output_dir, "products")) == to_multiset(
        (*product("A")[:-1], EARLIER), (*product("B")[:-1], NOW)
    )
    assert to_multiset(*read_table_rows(output_dir, "suppliers")) == to_multiset(
        ("V1", None, None, None), (*new_supplier, NOW)
    )
    assert sorted(read_table_rows(output_dir, "product_supplier")) == [
        (41, "A", "V1", 3, True),
        (42, "B", "V2", 3, False),
        (43, "A", "V2", 3, True),
    ]
    expected_quarantine = {
        "products": (1, "DUPLICATE"),
        "suppliers": (2, "NULL_KEY"),
        "product_supplier": (2, "ORPHAN"),
    }
    for name, row in expected_quarantine.items():
        assert collect_rows(
            spark.read.parquet(f"{output_dir}/quarantine/{name}.parquet"),
            "feed_id",
            "verdict",
        ) == to_multiset(row)


def test_merge_preserves_creation_timestamps_and_is_idempotent(spark, tmp_path):
    feed = [
        product("A", "2.00")[:-1],
        product("B")[:-1],
        product("A", name="x" * 256)[:-1],
        product(None)[:-1],
    ]
    data_dir = create_data_folder(
        tmp_path / "data", products=[(*product("A")[:-1], EARLIER)], products_feed=feed
    )
    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")
    merge_products(spark, data_dir, first_run_dir, NOW)
    expected = to_multiset(
        (*product("A", "2.00")[:-1], EARLIER), (*product("B")[:-1], NOW)
    )
    assert to_multiset(*read_table_rows(first_run_dir, "products")) == expected
    assert sorted(
        row[-1] for row in read_table_rows(f"{first_run_dir}/quarantine", "products")
    ) == ["NULL_KEY", "TOO_LONG"]

    add_rows(first_run_dir, "products_feed", feed)
    assert collect_rows(
        merge_products(spark, first_run_dir, second_run_dir), "change_type"
    ) == to_multiset(*[("UNCHANGED",)] * 2)
    assert to_multiset(*read_table_rows(second_run_dir, "products")) == expected


@pytest.mark.parametrize("job", [load_master, merge_products])
def test_interrupted_job_restarts_with_same_output_dir(spark, tmp_path, job):
    data_dir = create_data_folder(
        tmp_path / "data", products=[product("A")], products_feed=[product("B")[:-1]]
    )
    output_dir = str(tmp_path / "out")
    with stopping_at(storage, "move", call=2):
        job(spark, data_dir, output_dir, NOW)
    job(spark, data_dir, output_dir, NOW)
    assert to_multiset(*read_table_rows(output_dir, "products")) == to_multiset(
        product("A"), (*product("B")[:-1], NOW)
    )
    with pytest.raises(FileExistsError):
        job(spark, data_dir, data_dir)


def test_planning_in_same_work_dir_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_rows(
        plan_from_master_source(spark, awkward_dir, work_dir=str(tmp_path))
    )
    supplier_links = to_multiset(
        *read_table_rows(tmp_path / "master", "product_supplier")
    )
    rerun_df = plan_from_master_source(spark, awkward_dir, work_dir=str(tmp_path))
    assert (
        collect_rows(rerun_df) == first_run_rows
        and to_multiset(*read_table_rows(tmp_path / "master", "product_supplier"))
        == supplier_links
    )

    tables = {
        name: read_table_rows(tmp_path / "master", name) for name in MASTER_TABLES
    }
    tables["suppliers"] = [supplier(*row[:2]) for row in tables["suppliers"]]
    tables |= {
        name: read_table_rows(awkward_dir, name) for name in ("orders_raw", "stock_raw")
    }
    loaded_dir = create_data_folder(tmp_path / "loaded", **tables)
    expected_sql = f"FROM ({load_sql_definition('replenishment_orders')}) WHERE order_date = '2025-12-02'"
    assert_matches_sql(
        rerun_df.drop("calculated_at", "outcome"), expected_sql, loaded_dir
    )


def test_loaded_product_with_missing_price_fails_daily_plan_and_is_reported(
    spark, tmp_path
):
    feeds = {
        "products_feed": [product("B", None)[:-1]],
        "product_supplier_feed": [link("B")],
    }
    data_dir = create_data_folder(
        tmp_path / "data",
        orders_raw=[line("B", 60)],
        **sourced_master_data("A"),
        **feeds,
    )
    plan_df = plan_from_master_source(spark, data_dir, work_dir=str(tmp_path))
    assert collect_rows(plan_df, "order_quantity", "outcome") == to_multiset(
        (20, "MISSING_PRICE")
    )
    assert [path.name for path in (tmp_path / "results").iterdir()] == ["day_outcomes"]
