"""Tests for the physical plan properties that determine whether jobs scale on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from restockery.definitions import load_sql_definition
from restockery.operators.cleaning import (
    orders_clean,
    orders_slice,
    preview_input_table,
    filter_store_day,
)
from restockery.operators.frames import skew_join
from restockery.plans.inputs import PlanningInputs
from restockery.plans.replenishment import build_plan, replenishment_orders
from restockery.reports.demand import top_demand
from restockery.reports.sales import top_products, top_skus_by_store
from restockery.sources.lake import Lake
from restockery.sources.stock_files import scan_stock_csv
from restockery.sources.tables import Period
from restockery.streaming.sales import stream_hourly_sales
from tests.support import assert_matches_sql, create_data_folder, line, settings

TUESDAY = date(2025, 12, 2)


def get_final_plan(df):
    with settings(df.sparkSession, maxMetadataStringLength="1000"):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def find_table_scan(plan, table):
    (scan,) = [
        plan_line
        for plan_line in plan.splitlines()
        if "FileScan" in plan_line and f"/{table}" in plan_line
    ]
    return scan


def test_plan_scans_each_fact_table_once_without_python_udfs(spark, small_dir):
    plan = get_final_plan(replenishment_orders(spark, small_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert "struct<sku_id:string,quantity:int,order_date:string>" in find_table_scan(
        plan, "orders_raw"
    )
    assert "IsNotNull(sku_id)" in find_table_scan(plan, "stock_raw")


def test_demand_stock_join_avoids_extra_shuffle_and_demand_broadcast(spark, small_dir):
    plan = get_final_plan(replenishment_orders(spark, small_dir))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(sku_id#\d+, \w+_date", plan)) == 2
    )
    assert not re.search(r"BuildLeft", plan.partition("SortMergeJoin")[0])


def test_date_filter_is_pushed_down_to_both_fact_tables(spark, small_dir):
    plan = get_final_plan(
        build_plan(PlanningInputs.load(spark, small_dir).on_days([TUESDAY]))
    )
    assert "EqualTo(order_date,2025-12-02)" in find_table_scan(plan, "orders_raw")
    assert "EqualTo(snapshot_date,2025-12-02)" in find_table_scan(plan, "stock_raw")
    assert "EqualTo(store_id,ST0000)" in find_table_scan(
        get_final_plan(orders_slice(spark, small_dir)), "orders_raw"
    )


def test_period_and_preview_filters_are_pushed_down(spark, awkward_dir):
    plan = get_final_plan(
        replenishment_orders(spark, awkward_dir, Period(first=TUESDAY))
    )
    assert "GreaterThanOrEqual(order_date,2025-12-02)" in find_table_scan(
        plan, "orders_raw"
    )
    assert "GreaterThanOrEqual(snapshot_date,2025-12-02)" in find_table_scan(
        plan, "stock_raw"
    )
    assert "LessThanOrEqual(order_date,2025-12-02)" in get_final_plan(
        top_products(spark, awkward_dir, Period(last=TUESDAY))
    )
    scan = find_table_scan(
        get_final_plan(preview_input_table(spark, awkward_dir)), "orders_raw"
    )
    assert (
        "GreaterThanOrEqual(order_date,2025-12-02)" in scan
        and "EqualTo(store_id,ST0000)" in scan
    )


def test_store_day_lookup_prunes_date_partitions(spark, tmp_path):
    lake = Lake(
        spark,
        create_data_folder(tmp_path / "data", orders_raw=[line()]),
        str(tmp_path / "lake"),
    )
    lake.landed_orders.append(lake.orders())
    scan = find_table_scan(
        get_final_plan(filter_store_day(lake.orders(), TUESDAY, "S1")), "landed_orders"
    )
    assert (
        re.search(r"PartitionFilters: \[[^]]*= 2025-12-02", scan)
        and "EqualTo(store_id,S1)" in scan
    )


@pytest.mark.parametrize("query", [top_demand, top_products, top_skus_by_store])
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize("query", [scan_stock_csv])
def test_files_are_parsed_without_shuffle_or_python_udfs(spark, awkward_dir, query):
    assert not re.search("Exchange|Python", get_final_plan(query(spark, awkward_dir)))


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    low_threshold_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive__forceOptimizeSkewedJoin": "false",
        "adaptive__advisoryPartitionSizeInBytes": "20k",
        "adaptive__skewJoin__skewedPartitionThresholdInBytes": "20k",
        "adaptive__skewJoin__skewedPartitionFactor": "2",
    }
    with settings(spark, **low_threshold_conf):
        plain_join_df, skew_join_df = (
            joined_df.agg(F.sum("count"), F.max("payload"))
            for joined_df in (
                skewed_df.join(key_counts_df, "key"),
                skew_join(skewed_df, key_counts_df, "key"),
            )
        )
        assert "skew=true" not in get_final_plan(
            plain_join_df
        ) and "skew=true" in get_final_plan(skew_join_df)
        assert plain_join_df.collect() == skew_join_df.collect()


@pytest.mark.parametrize("query", [orders_clean, stream_hourly_sales])
def test_order_timestamps_ignore_session_time_zone(spark, tmp_path, query):
    # This timestamp falls in the Europe/Paris daylight saving time gap.
    data_dir = create_data_folder(
        tmp_path, orders_raw=[line(day="2025-03-30", time="2025-03-30T02:30:00")]
    )
    with settings(spark, session__timeZone="Europe/Paris", ansi__enabled="false"):
        assert_matches_sql(
            query(spark, data_dir), load_sql_definition(query.__name__), data_dir
        )
