"""Next-day stock-out risk for each SKU and warehouse that currently has free stock."""

import json
import math
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery import storage
from restockery.operators.stock import deduplicate_warehouse_stock
from restockery.sources.tables import read_table

FEATURES = ("log_free_stock", "log_daily_draw", "share_of_days_out")


def build_stock_features(stock: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Build rolling features and the next-day ``ran_out`` label for each SKU and warehouse snapshot with free stock.

    ``ran_out`` is null when the next day has no snapshot, as for today's stock. Average daily
    depletion excludes delivery days, on which stock increased.
    """
    stock_window = Window.partitionBy("sku_id", "warehouse_id").orderBy(
        F.unix_date("stock_date")
    )
    lookback_window = stock_window.rangeBetween(1 - lookback_days, 0)
    day = F.col("stock_date")
    is_out_of_stock = F.col("free_stock") <= 0
    depletion = F.lag("available_stock").over(stock_window) - F.col("available_stock")
    snapshots = deduplicate_warehouse_stock(stock).withColumns(
        {
            "draw": F.when(
                depletion >= 0,
                depletion / F.datediff(day, F.lag(day).over(stock_window)),
            ),
            "ran_out": F.when(
                F.lead(day).over(stock_window) == day + 1,
                F.lead(is_out_of_stock).over(stock_window),
            ),
        }
    )
    return snapshots.select(
        "stock_date",
        "warehouse_id",
        "sku_id",
        "free_stock",
        "ran_out",
        F.log1p("free_stock").alias("log_free_stock"),
        F.log1p(F.coalesce(F.avg("draw").over(lookback_window), F.lit(0.0))).alias(
            "log_daily_draw"
        ),
        F.avg(is_out_of_stock.cast("double"))
        .over(lookback_window)
        .alias("share_of_days_out"),
    ).filter(~is_out_of_stock)


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression over ``FEATURES``, small enough to score with a plain column expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit the model on the labelled rows from ``build_stock_features``.

        If either class is missing from the training data, the weights cannot be estimated and
        every row gets the same Laplace-smoothed risk.
        """
        labelled = features.dropna(subset="ran_out").select(
            F.col("ran_out").cast("double").alias("label"), *FEATURES
        )
        num_positive, num_negative = labelled.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not (num_positive and num_negative):
            return cls(math.log((num_positive + 1) / (num_negative + 1)), {})
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(labelled)
        model = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-5).fit(vectors)
        return cls(model.intercept, dict(zip(FEATURES, map(float, model.coefficients))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        storage.publish_file(spark, f"{path}/risk_model.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(**json.loads(storage.read_text(spark, f"{path}/risk_model.json")))

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns from ``build_stock_features`` with the predicted probability, ``risk``."""
        log_odds = sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return features.withColumn("risk", 1 / (1 + F.exp(-log_odds))).drop(*FEATURES)


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2025, 11, 25),
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model on snapshots before ``test_from``, then return holdout scores with the actual outcomes."""
    features = storage.materialize(
        build_stock_features(read_table(spark, data_dir, "stock_raw")).dropna(
            subset="ran_out"
        )
    )
    is_holdout = F.col("stock_date") >= test_from
    model_dir = model_dir or storage.scratch_folder(spark, "risk-model")
    RiskModel.fit(features.filter(~is_holdout)).save(spark, model_dir)
    return RiskModel.load(spark, model_dir).score(features.filter(is_holdout))
