"""Data quality metrics for the stores' order feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.aggregates import total
from restockery.functions.text import real_date, real_time
from restockery.schemas import ORDERS_RAW
from restockery.session import bounded_tasks
from restockery.sources.tables import read_tables
from restockery.storage import materialize, estimate_source_bytes


def score_stores(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count duplicate, unknown-SKU, unparseable and late (timestamped before the business date) lines per store.

    Lines are aggregated twice before the product master join, first to distinct lines and then to
    one row per store and SKU, so neither heavy duplication nor a very large store causes skew.
    Nearly all lines are distinct, so the scores are materialized here with a bounded task size.
    """
    occurrences = F.col("count")
    days_late = F.datediff("day", F.col("time").cast("date"))
    error_conditions = {
        "null_quantity_lines": F.col("quantity").isNull(),
        "bad_date_lines": F.col("day").isNull(),
        "bad_timestamp_lines": F.col("time").isNull(),
        "late_lines": days_late > 0,
    }
    per_sku = (
        orders.groupBy(*ORDERS_RAW.names)
        .count()
        .withColumns(
            {
                "day": real_date(F.col("order_date")),
                "time": real_time(F.col("order_timestamp")),
            }
        )
        .groupBy("store_id", "sku_id")
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(occurrences - 1).alias("repeated_lines"),
            *[
                total(F.when(condition, occurrences)).alias(name)
                for name, condition in error_conditions.items()
            ],
            F.max(days_late).alias("days_late"),
        )
    )
    scores = (
        per_sku.join(
            products.select("sku_id", F.lit(True).alias("known")), "sku_id", "left"
        )
        .groupBy("store_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("repeated_lines").alias("repeated_lines"),
            total(F.when(F.col("known").isNull(), F.col("line_count"))).alias(
                "unknown_sku_lines"
            ),
            *[F.sum(name).alias(name) for name in error_conditions],
            F.greatest(F.max("days_late"), F.lit(0)).alias("max_days_late"),
        )
    )
    with bounded_tasks(orders.sparkSession, estimate_source_bytes(scores)):
        return materialize(scores)


def match_unknown_skus(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each unknown ordered SKU with its unique product match, if any, ignoring case and surrounding spaces."""
    normalized_sku = F.upper(F.trim("sku_id")).alias("spelling")
    candidates = products.groupBy(normalized_sku).agg(
        F.when(F.count("*") == 1, F.max("sku_id")).alias("likely_sku")
    )
    return (
        orders.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.count("*").alias("line_count"), total("quantity").alias("units"))
        .join(products, "sku_id", "left_anti")
        .select("*", normalized_sku)
        .join(candidates, "spelling", "left")
        .drop("spelling")
    )


def store_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every store's feed on the data quality issues that distort demand."""
    return score_stores(*read_tables(spark, data_dir, "orders_raw", "products"))


def unknown_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand that is never replenished because its SKU is unknown, with the likely intended product."""
    return match_unknown_skus(*read_tables(spark, data_dir, "orders_raw", "products"))
