"""Test that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from restockery.definitions import load_sql_definition
from restockery.reports import sketches
from restockery.sources.tables import read_table
from tests.support import (
    to_multiset,
    create_data_folder,
    connect_duckdb,
    line,
    collect_rows,
)


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    exact_sql = load_sql_definition("exact_distinct_profile")
    expected = {
        row[:2]: row[2:] for row in connect_duckdb(any_dir).sql(exact_sql).fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in sketches.approx_distinct_profile(spark, any_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for period, (line_count, *distinct_counts) in actual.items():
        assert line_count == expected[period][0] and distinct_counts == pytest.approx(
            expected[period][1:], rel=0.05
        )


def test_daily_sketches_are_stored_incrementally(spark, tmp_path):
    table = sketches.day_sketch_table(spark, str(tmp_path / "sketches"))
    for day, skus in (
        ("2025-12-01", ["A", "B"]),
        ("2025-12-02", ["B", ""]),
        ("2025-12-02", []),
    ):
        data_dir = create_data_folder(
            tmp_path / day, orders_raw=[line(sku, day=day) for sku in skus]
        )
        sketches.store_day_sketches(
            read_table(spark, data_dir, "orders_raw"), table, [date.fromisoformat(day)]
        )
    weekly_df = sketches.merge_day_sketches(table.read()).filter("grain = 'WEEK'")
    assert collect_rows(weekly_df) == to_multiset(("WEEK", date(2025, 12, 1), 4, 2, 3))


def test_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    demands_by_category = dict(
        connect_duckdb(any_dir)
        .sql(load_sql_definition("category_daily_demands"))
        .fetchall()
    )
    rows = sketches.approx_demand_quantiles(spark, any_dir).collect()
    assert Counter(row.category for row in rows) == Counter(demands_by_category.keys())
    for row in rows:
        values = demands_by_category[row.category]
        assert (row.observations, row.max_demand) == (
            len(values),
            values[-1],
        ) and row.p50 <= row.p90 <= row.p99
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            rank_errors = [
                abs(rank - quantile * len(values))
                for rank, value in enumerate(values, 1)
                if value == estimate
            ]
            assert min(rank_errors) <= 0.002 * len(values) + 1


def test_heavy_hitters_match_exact_top_skus(spark, any_dir):
    counts_by_week = defaultdict(dict)
    for week, sku, line_count in (
        connect_duckdb(any_dir).sql(load_sql_definition("weekly_sku_lines")).fetchall()
    ):
        counts_by_week[week][sku] = line_count
    expected = [
        (week, rank, sku, line_counts[sku], sum(line_counts.values()))
        for week, line_counts in counts_by_week.items()
        for rank, sku in enumerate(
            sorted(line_counts, key=lambda sku: (-line_counts[sku], sku))[:50], 1
        )
    ]
    # The sketch is exact when there are fewer SKUs than counters.
    assert collect_rows(sketches.approx_heavy_skus(spark, any_dir)) == to_multiset(
        *expected
    )


def test_heavy_hitters_return_top_n_per_week_when_sketch_overflows(spark, tmp_path):
    long_tail_lines = [
        line(f"T{i:04d}", day=day)
        for i in range(4900)
        for day in ("2025-11-24", "2025-12-01")
    ]
    heavy_hitter_lines = [
        line(sku, day="2025-12-01") for sku in "A" * 300 + "B" * 200 + "C" * 100
    ]
    orders_df = read_table(
        spark,
        create_data_folder(tmp_path, orders_raw=long_tail_lines + heavy_hitter_lines),
        "orders_raw",
    )
    ranked_df = sketches.find_heavy_hitters(orders_df, count=3, tracked=6)
    rows = sorted(ranked_df.collect())
    assert [row.sku_id[0] for row in rows] == list("TTTABC") and len(
        {row.sku_id for row in rows}
    ) == 6
    assert [row.approx_lines for row in rows] == pytest.approx(
        [1, 1, 1, 300, 200, 100], abs=5500 * 3.5 / (64 * 8)
    )
    assert not any("orders_raw" in path for path in ranked_df.inputFiles())


def test_heavy_hitters_fall_back_to_observed_skus_for_uniform_counts(spark, tmp_path):
    # Seven SKUs with one line each overflow a six-counter sketch and leave it empty.
    skus_by_bucket = (
        spark.range(2000)
        .selectExpr("concat('T', id) AS sku")
        .groupBy(F.pmod(F.hash("sku"), F.lit(64)))
    )
    uniform_lines = [
        line(sku)
        for _, skus in skus_by_bucket.agg(F.collect_list("sku")).collect()
        for sku in skus[:7]
    ]
    orders_df = read_table(
        spark, create_data_folder(tmp_path, orders_raw=uniform_lines), "orders_raw"
    )
    assert collect_rows(
        sketches.find_heavy_hitters(orders_df, 3, 6), "approx_lines", "week_lines"
    ) == to_multiset(*[(1, 448)] * 3)
