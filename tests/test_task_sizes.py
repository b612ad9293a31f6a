"""More input makes more tasks and not larger ones, and is not moved more often than the job needs."""

import pytest

from restockery import session
from restockery.definitions import load_sql_definition
from restockery.operators import itemsets
from restockery.quality.feeds import store_feed_quality
from restockery.reports.receipts import stock_reconciliation
from restockery.reports.sales import frequent_sku_sets
from restockery.storage import materialize
from restockery.streaming.orders import stream_dedup_orders
from restockery.streaming.stock import stream_shortage_alerts
from tests import support
from tests.support import assert_matches_sql, count, create_data_folder, line, settings

SKU_DAYS = [
    (f"SKU{sku}", f"2025-11-{day:02d}") for sku in range(1000) for day in (1, 2, 3)
]


@pytest.fixture
def crowded_dir(spark, tmp_path, monkeypatch):
    """Tables that are several tasks' worth of input, in a session that would shuffle them to one task."""
    folder = create_data_folder(
        tmp_path / "data",
        orders_raw=[line(sku, 5, day) for sku, day in SKU_DAYS],
        stock_raw=[
            count(sku, place % 9, day=day) for place, (sku, day) in enumerate(SKU_DAYS)
        ],
    )
    monkeypatch.setattr(session, "_STORED_BYTES_PER_TASK", 1000)
    with settings(
        spark, shuffle__partitions="1", adaptive__coalescePartitions__enabled="false"
    ):
        yield folder


def assert_work_is_distributed(spark, query, folder):
    tracker = spark.sparkContext.statusTracker()
    before = spark.conf.getAll

    def next_stage():
        spark.range(1, numPartitions=1).collect()
        return tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds[0] + 1

    first = next_stage()
    assert_matches_sql(
        query(spark, folder), load_sql_definition(query.__name__), folder
    )
    stages = filter(None, map(tracker.getStageInfo, range(first, next_stage())))
    assert max(stage.numTasks for stage in stages) >= 8
    assert spark.conf.getAll == before


def test_finer_settings_stay_and_all_are_restored_after_a_failure(spark):
    with settings(spark, shuffle__partitions="500", files__maxPartitionBytes="1m"):
        before = spark.conf.getAll
        with pytest.raises(support.Stopped), session.bounded_tasks(spark, 1 << 30):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
            raise support.Stopped
        assert spark.conf.getAll == before


def test_a_backlog_of_positions_is_spread_by_its_size(spark, crowded_dir):
    assert_work_is_distributed(spark, stream_shortage_alerts, crowded_dir)


def test_alerts_resume_from_state_that_was_spread_and_closed(
    spark, crowded_dir, tmp_path
):
    stream_shortage_alerts(spark, crowded_dir, str(tmp_path / "work"))
    support.add_rows(
        crowded_dir, "orders_raw", [line(sku, -2, day) for sku, day in SKU_DAYS]
    )
    alerts = stream_shortage_alerts(spark, crowded_dir, str(tmp_path / "work"))
    assert_matches_sql(
        alerts, load_sql_definition("stream_shortage_alerts"), crowded_dir
    )


def test_the_pairs_of_small_baskets_are_counted_without_being_stored(
    spark, tmp_path, monkeypatch
):
    steps = []
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda rows: steps.append(materialize(rows)) or steps[-1],
    )
    lines = [
        line(f"SKU{(order + place) % 20}", order=f"O{order}")
        for order in range(400)
        for place in range(10)
    ]
    folder = create_data_folder(tmp_path, orders_raw=lines)
    assert_matches_sql(
        frequent_sku_sets(spark, folder),
        load_sql_definition("frequent_sku_sets"),
        folder,
    )
    assert max(stored.count() for stored in steps) <= len(lines)


def test_a_backlog_of_lines_is_spread_by_its_size_and_makes_few_files(
    spark, crowded_dir, tmp_path
):
    assert_work_is_distributed(spark, stream_dedup_orders, crowded_dir)
    with settings(spark, shuffle__partitions="10"):
        stream_dedup_orders(spark, crowded_dir, str(tmp_path / "work"))
    assert len(support.get_parquet_mtimes(tmp_path / "work")) <= 12


def test_timelines_are_spread_by_the_size_of_the_input(spark, crowded_dir):
    assert_work_is_distributed(spark, stock_reconciliation, crowded_dir)


def test_scored_lines_are_spread_by_the_size_of_the_input(spark, crowded_dir):
    assert_work_is_distributed(spark, store_feed_quality, crowded_dir)
