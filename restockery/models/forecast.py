"""Daily demand forecasting: a per-SKU level multiplied by chain-wide weekly seasonality.

Most SKUs sell too little to estimate their own seasonality, so it is pooled across all SKUs.
Both components are medians, which minimise absolute error and are robust to outliers such as
bulk orders and store closures.
"""

import json
from dataclasses import dataclass
from datetime import date, timedelta
from statistics import fmean, median
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery import storage
from restockery.functions.aggregates import median_with_zeros
from restockery.operators.demand import daily_demand
from restockery.operators.frames import on_days
from restockery.schemas import DOUBLE, TEXT, build_schema
from restockery.sources.tables import read_tables

_DAYS_PER_WEEK = 7


def _date_range(first_day: date, num_days: int) -> list[date]:
    return [first_day + timedelta(offset) for offset in range(num_days)]


def _weekday_factor(date_column: str, weekday_factors: list[float]) -> Column:
    return F.get(F.lit(weekday_factors), F.weekday(date_column))


@dataclass(frozen=True)
class DemandModel:
    """Baseline daily demand per SKU (``levels``), scaled by ``weekday_factors`` (Monday first)."""

    levels: DataFrame
    weekday_factors: list[float]

    @classmethod
    def fit(cls, orders: DataFrame, before: date) -> Self:
        """Fit the model using only order lines dated earlier than ``before``."""
        training_orders = orders.filter(F.col("order_date") < before.isoformat())
        history = storage.materialize(
            daily_demand(training_orders).select("sku_id", "order_date", "demand")
        )
        demand_by_date = dict(history.groupBy("order_date").sum("demand").collect())
        weekday_medians = [
            median(
                [
                    units
                    for day, units in demand_by_date.items()
                    if day.weekday() == weekday
                ]
                or [0]
            )
            for weekday in range(_DAYS_PER_WEEK)
        ]
        factors = [units / (fmean(weekday_medians) or 1.0) for units in weekday_medians]

        deseasonalised = F.sort_array(
            F.collect_list(F.col("demand") / _weekday_factor("order_date", factors))
        )
        level = median_with_zeros(deseasonalised, max(len(demand_by_date), 1))
        return cls(history.groupBy("sku_id").agg(level.alias("level")), factors)

    def save(self, path: str) -> None:
        """Save the model to a new directory. The factors are written last, so a partial write cannot be loaded."""
        self.levels.write.parquet(f"{path}/levels")
        storage.publish_file(
            self.levels.sparkSession,
            f"{path}/weekdays.json",
            json.dumps(self.weekday_factors),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        factors = json.loads(storage.read_text(spark, f"{path}/weekdays.json"))
        return cls(
            spark.read.schema(build_schema(sku_id=TEXT, level=DOUBLE)).parquet(
                f"{path}/levels"
            ),
            factors,
        )

    def predict(
        self, products: DataFrame, first_day: date, horizon_days: int = _DAYS_PER_WEEK
    ) -> DataFrame:
        """Return ``forecast_demand`` per product and ``forecast_date``; 0 for products with no demand history."""
        forecast = F.coalesce("level", F.lit(0.0)) * _weekday_factor(
            "forecast_date", self.weekday_factors
        )
        return (
            products.join(self.levels, "sku_id", "left")
            .withColumn(
                "forecast_date", F.explode(F.lit(_date_range(first_day, horizon_days)))
            )
            .select("sku_id", "forecast_date", forecast.alias("forecast_demand"))
        )


def backtest(
    model: DemandModel, orders: DataFrame, products: DataFrame, first_day: date
) -> DataFrame:
    """Return a week of forecasts with actual demand and a seasonal naive baseline (the previous week's demand)."""
    two_week_demand = daily_demand(
        on_days(
            orders,
            "order_date",
            _date_range(first_day - timedelta(_DAYS_PER_WEEK), 2 * _DAYS_PER_WEEK),
        )
    )
    day, demand = F.col("order_date"), F.col("demand")
    is_test_week = day >= first_day
    observed = two_week_demand.groupBy(
        "sku_id",
        F.when(is_test_week, day)
        .otherwise(day + _DAYS_PER_WEEK)
        .alias("forecast_date"),
    ).agg(
        F.sum(F.when(is_test_week, demand)).alias("actual_demand"),
        F.sum(F.when(~is_test_week, demand)).alias("naive_demand"),
    )
    return (
        model.predict(products, first_day)
        .join(observed.hint("merge"), ["sku_id", "forecast_date"], "left")
        .fillna(0, ["actual_demand", "naive_demand"])
        .select(
            "sku_id",
            "forecast_date",
            "actual_demand",
            "naive_demand",
            "forecast_demand",
        )
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 11, 26),
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model on orders before ``first_day``, then reload and backtest it on the week starting that day."""
    orders, products = read_tables(spark, data_dir, "orders_raw", "products")
    model_dir = model_dir or storage.scratch_folder(spark, "demand-model")
    DemandModel.fit(orders, before=first_day).save(model_dir)
    return backtest(DemandModel.load(spark, model_dir), orders, products, first_day)
