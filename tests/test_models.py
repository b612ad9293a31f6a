"""Tests for the ML models, evaluated on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest

from restockery.definitions import load_sql_definition
from restockery.models.forecast import DemandModel, demand_forecast
from restockery.models.segments import store_segments
from restockery.models.stockouts import RiskModel, build_stock_features, stockout_risk
from restockery.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    count,
    create_data_folder,
    connect_duckdb,
    line,
    product,
    collect_rows,
    read_table_rows,
)

FORECAST_COLUMNS = ("sku_id", "forecast_date", "forecast_demand")


def test_every_product_gets_a_finite_forecast(spark, any_dir):
    forecast_df = demand_forecast(spark, any_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_demand"),
        load_sql_definition("held_out_demand"),
        any_dir,
    )
    assert all(0 <= row.forecast_demand < np.inf for row in forecast_df.collect())


def test_forecast_beats_naive_baseline_without_data_leakage(spark, small_dir, tmp_path):
    forecast_df = demand_forecast(spark, small_dir, model_dir=str(tmp_path / "model"))
    error_exprs = [
        f"sum(abs({name} - actual_demand))"
        for name in ("forecast_demand", "naive_demand")
    ]
    model_error, naive_error = forecast_df.selectExpr(*error_exprs).first()
    assert model_error <= 0.8 * naive_error

    training_rows = [
        row
        for row in read_table_rows(small_dir, "orders_raw")
        if (row[4] or "") < "2025-11-26"
    ]
    training_dir = create_data_folder(
        tmp_path / "blind",
        orders_raw=training_rows,
        products=read_table_rows(small_dir, "products"),
    )
    assert collect_rows(
        demand_forecast(spark, training_dir), *FORECAST_COLUMNS
    ) == collect_rows(forecast_df, *FORECAST_COLUMNS)

    loaded_model = DemandModel.load(spark, str(tmp_path / "model"))
    predictions_df = loaded_model.predict(
        read_table(spark, small_dir, "products"), date(2025, 11, 26)
    )
    assert collect_rows(predictions_df) == collect_rows(forecast_df, *FORECAST_COLUMNS)


def test_forecast_learns_weekly_seasonality_and_ignores_outlier(spark, tmp_path):
    units_by_weekday = [10, 10, 10, 10, 20, 30, 0]
    days = [date(2025, 11, 25) - timedelta(offset) for offset in range(28)]
    lines = [line("A", units_by_weekday[day.weekday()], str(day)) for day in days] + [
        line("A", 5000, "2025-11-20")
    ]
    for row in demand_forecast(
        spark, create_data_folder(tmp_path, orders_raw=lines, products=[product("A")])
    ).collect():
        assert row.forecast_demand == pytest.approx(
            units_by_weekday[row.forecast_date.weekday()]
        )


def test_every_held_out_case_gets_a_probability(spark, any_dir):
    scored_df = stockout_risk(spark, any_dir)
    assert_matches_sql(
        scored_df.drop("risk"), load_sql_definition("held_out_stock_cases"), any_dir
    )
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_stockout_risk_meets_auc_threshold_without_data_leakage(
    spark, small_dir, tmp_path
):
    scored_df = stockout_risk(spark, small_dir, model_dir=str(tmp_path))
    scored_pdf = scored_df.toArrow().to_pandas()
    positive_scores = scored_pdf.risk[scored_pdf.ran_out].to_numpy()[:, None]
    negative_scores = scored_pdf.risk[~scored_pdf.ran_out].to_numpy()
    assert (
        len(positive_scores) >= 30
        and np.mean(
            (positive_scores > negative_scores)
            + (positive_scores == negative_scores) / 2
        )
        >= 0.87
    )

    stock_history_df = read_table(spark, small_dir, "stock_raw").where(
        "snapshot_date <= '2025-11-27'"
    )
    rescored_df = RiskModel.load(spark, str(tmp_path)).score(
        build_stock_features(stock_history_df)
    )
    scores_at_cutoff = [
        collect_rows(df.where("stock_date = '2025-11-27'").drop("ran_out"))
        for df in (scored_df, rescored_df)
    ]
    assert scores_at_cutoff[0] and scores_at_cutoff[0] <= scores_at_cutoff[1]


def test_stockout_risk_is_fifty_percent_without_history(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path, stock_raw=[count("A", 5, day="2025-12-01"), count("A", 0)]
    )
    (prediction,) = stockout_risk(spark, data_dir).collect()
    assert prediction.ran_out and prediction.risk == pytest.approx(0.5)


def test_segments_have_low_variance_and_assign_stores_to_nearest_centroid(
    spark, small_dir
):
    category_units_sql = load_sql_definition("store_category_units")
    units = (
        connect_duckdb(small_dir)
        .sql(category_units_sql)
        .df()
        .pivot(index="store_id", columns="category", values="units")
        .fillna(0)
    )
    shares = units.div(units.sum(axis=1), axis=0)
    segments_pdf = (
        store_segments(spark, small_dir)
        .toArrow()
        .to_pandas()
        .set_index("store_id")
        .sort_index()
    )
    assert list(segments_pdf.index) == list(units.index) and list(
        segments_pdf.units
    ) == list(units.sum(axis=1))

    centroids = shares.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3] and list(
        distances.argmin(axis=1)
    ) == list(segments_pdf.segment)
    assert list(segments_pdf.distance) == pytest.approx(list(distances.min(axis=1)))
    assert (segments_pdf.distance**2).sum() <= (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum() / 2


@pytest.mark.parametrize(
    ("stores", "segments"), [("", 0), ("A", 1), ("AAB", 2), ("A" * 30 + "BCD", 4)]
)
def test_few_distinct_profiles_get_one_segment_each(spark, tmp_path, stores, segments):
    lines = [
        line(sku, index + 1, store=f"S{index}") for index, sku in enumerate(stores)
    ]
    data_dir = create_data_folder(
        tmp_path,
        orders_raw=lines,
        products=[product(sku, category=sku) for sku in "ABCD"],
    )
    rows = store_segments(spark, data_dir).collect()
    assert len(rows) == len(stores) and {row.segment for row in rows} == set(
        range(segments)
    )
    assert all(row.distance == pytest.approx(0) for row in rows)


def test_dense_profiles_with_fewer_stores_than_segments(spark, tmp_path):
    lines = [
        line(sku, 9 if sku == store else 1, store=store)
        for store in "ABC"
        for sku in "ABCD"
    ]
    data_dir = create_data_folder(
        tmp_path,
        orders_raw=lines,
        products=[product(sku, category=sku) for sku in "ABCD"],
    )
    assert sorted(row.segment for row in store_segments(spark, data_dir).collect()) == [
        0,
        1,
        2,
    ]


def test_segments_support_high_cardinality_categories(spark, tmp_path):
    skus = [f"K{index}" for index in range(10_001)]
    skus_by_store = {
        "even": skus[::2],
        "even twin": skus[2::2],
        "X": ["K1"],
        "Y": ["K3"],
        "Z": ["K5"],
        "all": skus,
    }
    lines = [
        line(sku, store=store)
        for store, store_skus in skus_by_store.items()
        for sku in store_skus
    ]
    data_dir = create_data_folder(
        tmp_path,
        orders_raw=lines,
        products=[product(sku, category=sku) for sku in skus],
    )
    rows_by_store = {
        row.store_id: row for row in store_segments(spark, data_dir).collect()
    }
    multi_category_stores = ["even", "even twin", "all"]
    assert (
        len({row.segment for row in rows_by_store.values()}) == 4
        and len({rows_by_store[store].segment for store in multi_category_stores}) == 1
    )
    shares = np.array(
        [
            np.isin(skus, skus_by_store[store]) / len(skus_by_store[store])
            for store in multi_category_stores
        ]
    )
    expected = np.linalg.norm(shares - shares.mean(axis=0), axis=1)
    assert [
        rows_by_store[store].distance for store in multi_category_stores
    ] == pytest.approx(expected)


def test_forecast_learns_from_history_of_any_age(spark, tmp_path):
    lines = [
        line("A", 12, str(date(2025, 3, 1) + timedelta(offset))) for offset in range(7)
    ]
    forecast_df = demand_forecast(
        spark, create_data_folder(tmp_path, orders_raw=lines, products=[product("A")])
    )
    assert [row.forecast_demand for row in forecast_df.collect()] == [12] * 7
