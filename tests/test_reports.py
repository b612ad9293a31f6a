"""Tests for reports on small datasets with hand-calculated expected results."""

from datetime import date

from restockery.plans.allocation import store_allocation
from restockery.plans.steps import priced_order_lines
from restockery.quality.master import master_violations
from restockery.reports.demand import demand_spikes
from restockery.reports.purchasing import delivery_schedule, supplier_outage_exposure
from restockery.reports.sales import abc_classes
from restockery.reports.stock import days_of_cover, idle_stock, stockout_spells
from tests.support import (
    to_multiset,
    count,
    create_data_folder,
    safety_level,
    line,
    link,
    product,
    collect_rows,
    supplier,
)


def day(day_num):
    return date(2025, 11, day_num)


def format_day(day_num):
    return str(day(day_num))


def test_idle_stock_uses_single_as_of_date_and_ignores_returns(spark, tmp_path):
    lines = [
        line("OLD", 1, format_day(6)),
        line("RECENT", 1, format_day(7)),
        line("RETURNED", 2, format_day(20)),
        line("RETURNED", -2, format_day(20)),
    ]
    lines += [line("OLD", -1, format_day(19))]
    snapshots = [
        count(sku, 5, 1, format_day(10))
        for sku in ("OLD", "RECENT", "RETURNED", "NEVER")
    ]
    snapshots += [count("GONE", 1, 1, format_day(10))]
    data_dir = create_data_folder(
        tmp_path, orders_raw=lines, stock_raw=snapshots, products=[product("OLD", "3")]
    )
    expected = to_multiset(
        ("W1", "OLD", day(10), 4, day(6), 12), ("W1", "NEVER", day(10), 4, None, None)
    )
    assert collect_rows(idle_stock(spark, data_dir)) == expected
    assert collect_rows(
        idle_stock(spark, data_dir, as_of=day(19)), "sku_id"
    ) == to_multiset(("RETURNED",), ("NEVER",))


def test_allocation_uses_largest_remainder_and_breaks_ties_by_store_id(spark, tmp_path):
    lines = [
        line("A", units, store=store)
        for store, units in [("S1", 5), ("S2", 5), ("S3", 2), ("S4", -1)]
    ]
    data_dir = create_data_folder(
        tmp_path,
        orders_raw=lines,
        stock_raw=[count("A", 7, 1), count("A", 0, 9, warehouse="W2")],
    )
    allocations = collect_rows(
        store_allocation(spark, data_dir), "store_id", "supply", "allocated"
    )
    assert allocations == to_multiset(("S1", 6, 3), ("S2", 6, 2), ("S3", 6, 1))


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark, tmp_path):
    units = {"P": 50, "Q": 30, "R": 15, "S": 5, "UNSOLD": 0}
    data_dir = create_data_folder(
        tmp_path,
        orders_raw=map(line, units, units.values()),
        products=map(product, units),
    )
    expected = to_multiset(
        ("P", 50, 1, 50, "A"),
        ("Q", 30, 2, 80, "A"),
        ("R", 15, 3, 95, "B"),
        ("S", 5, 4, 100, "C"),
    )
    assert collect_rows(abc_classes(spark, data_dir)) == expected


def test_spike_exceeds_four_times_median_including_zero_demand_days(spark, tmp_path):
    lines = [
        line(sku, 11, format_day(day_num))
        for sku in "AB"
        for day_num in range(1, 15, 2)
    ]
    lines += [
        line(sku, units, format_day(15))
        for sku, units in [("A", 20), ("A", 3), ("B", 22), ("C", 19)]
    ]
    lines += [line("D", 99, format_day(14))]
    assert collect_rows(
        demand_spikes(spark, create_data_folder(tmp_path, orders_raw=lines))
    ) == to_multiset((day(15), "A", 23, 5.5, 20))


def test_stockout_period_spans_missing_days_and_ends_when_free_stock_is_positive(
    spark, tmp_path
):
    snapshots = [
        count("A", units, 2, format_day(day_num))
        for day_num, units in [(1, 2), (4, 0), (5, 0), (5, 3), (9, 1)]
    ]
    stockouts_df = stockout_spells(
        spark, create_data_folder(tmp_path, stock_raw=snapshots)
    ).drop("warehouse_id", "sku_id")
    assert collect_rows(stockouts_df) == to_multiset(
        (day(1), day(4), 2, -2, day(5)), (day(9), day(9), 1, -1, None)
    )


def test_days_of_cover_uses_positive_daily_demand_in_week_ending_on_snapshot_date(
    spark, tmp_path
):
    lines = [
        line("A", units, format_day(day_num))
        for day_num, units in [(3, 99), (4, 10), (6, -5), (10, 4), (11, 99)]
    ]
    snapshots = [
        count("A", 9, 1, format_day(10)),
        count("A", 0, 2, format_day(10), "W2"),
        count("B", 3, 0, format_day(10)),
    ]
    cover_df = days_of_cover(
        spark, create_data_folder(tmp_path, orders_raw=lines, stock_raw=snapshots)
    )
    assert collect_rows(cover_df) == to_multiset(
        (day(10), "A", 6, 14, 3.0), (day(10), "B", 3, 0, None)
    )


def test_delivery_schedule_outage_exposure_and_priced_order_lines(spark, tmp_path):
    # With no stock snapshot, each order quantity is demand minus 40: 1, 2 and 4 units.
    data_dir = create_data_folder(
        tmp_path,
        orders_raw=[
            line("A", 41, format_day(1)),
            line("B", 42, format_day(2)),
            line("C", 44, format_day(4)),
        ],
        products=[
            product("A", "10.00", name="Apples"),
            product("B", None),
            product("C", "1.50"),
        ],
        suppliers=[supplier("V1", "Acme"), supplier("V2")],
        product_supplier=[
            *[link("A", "V1", 2), link("B", "V1", None), link("C", "V1", -1)],
            *[
                link("A", "NOBODY", 1, False),
                link("B", "V2", 7, False),
                link("C", "V2", None, False),
            ],
        ],
    )
    expected_schedule = to_multiset(
        ("V1", day(3), 1, 1, 10, 2),
        ("V1", day(4), 1, 4, 6, 2),
        ("V1", day(9), 1, 2, 0, 0),
    )
    assert collect_rows(delivery_schedule(spark, data_dir)) == expected_schedule
    assert collect_rows(supplier_outage_exposure(spark, data_dir)) == to_multiset(
        ("V1", 3, 7, 1, 1, 10, 4)
    )
    priced_line = priced_order_lines(spark, data_dir).filter("sku_id = 'A'").first()
    assert len(priced_line) == 17 and priced_line[3:16] == (
        "V1",
        "Acme",
        "Apples",
        41,
        50,
        0,
        10,
        1,
        1,
        1,
        10,
        10,
        2,
    )


def test_violations_are_computed_on_master_data_combined_with_feeds(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        products=[product("A")],
        products_feed=[
            product("A")[:-1],
            product(None)[:-1],
            product("B", name="é" * 256)[:-1],
        ],
        suppliers=[supplier("V1", "é" * 255)],
        product_supplier_feed=[
            link("B", "V1"),
            link("A", "V1 "),
            link(None, "V1"),
            link(None, "V1"),
        ],
        safety_stock=[safety_level("a")],
    )
    assert collect_rows(master_violations(spark, data_dir)) == to_multiset(
        ("products", "DUPLICATE_KEY", "A", None, None, 2),
        ("products", "NULL_KEY", None, None, None, 1),
        ("products", "TOO_LONG", "B", None, None, 1),
        ("product_supplier", "ORPHAN_SUPPLIER", "A", "V1 ", None, 1),
        ("safety_stock", "ORPHAN_SKU", "a", None, "W1", 1),
    )
