"""Data profiling reports: sizes, shapes and summary statistics of the raw, unfiltered input tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.functions.aggregates import total
from restockery.operators.cleaning import clean_orders, clean_stock
from restockery.operators.frames import union_by_name
from restockery.plans.inputs import PLANNING_TABLES
from restockery.sources.catalog import describe_shape
from restockery.sources.tables import read_table


def _order_metrics() -> list[Column]:
    return [
        F.count_distinct("sku_id").alias("distinct_skus"),
        total("quantity").alias("total_quantity"),
    ]


def _stock_metrics() -> list[Column]:
    return [
        F.count_distinct("sku_id").alias("distinct_skus"),
        total("available_stock").alias("total_available"),
        total("reserved_stock").alias("total_reserved"),
    ]


def _product_metrics() -> list[Column]:
    mean_price = F.try_divide(F.sum("unit_price").cast("double"), F.count("unit_price"))
    return [
        F.count_distinct("category").alias("distinct_categories"),
        mean_price.alias("mean_price"),
    ]


def _table_metrics(table_name: str, df: DataFrame) -> list[Column]:
    shape_metrics = [
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    ]
    match table_name:
        case "order_files":
            return [
                F.count("*").alias("file_count"),
                total(F.octet_length("content")).alias("total_bytes"),
            ]
        case "orders_raw":
            return [*shape_metrics, *_order_metrics()]
        case "stock_raw":
            return [*shape_metrics, *_stock_metrics()]
        case "products":
            return [*shape_metrics, *_product_metrics()]
        case _:
            return shape_metrics


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and metric, scanning each table once."""
    return union_by_name(
        df.agg(*_table_metrics(name, df))
        .unpivot([], None, "metric", "metric_value")
        .select(
            F.lit(name).alias("table_name"),
            "metric",
            F.col("metric_value").cast("double"),
        )
        for name, df in tables.items()
    )


def profile_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw order files, orders, stock and master data in one report."""
    return profile_tables(
        {
            name: read_table(spark, data_dir, name)
            for name in ("order_files", *PLANNING_TABLES)
        }
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and columns of each planning table and of the cleaned order and stock views."""
    tables = {name: read_table(spark, data_dir, name) for name in PLANNING_TABLES}
    tables |= {
        "orders_clean": clean_orders(tables["orders_raw"]),
        "stock_clean": clean_stock(tables["stock_raw"]),
    }
    return union_by_name(
        describe_shape(df).select(
            F.lit(name).alias("table_name"), "row_count", "column_count", "column_names"
        )
        for name, df in tables.items()
    )


def stock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows, distinct SKUs and stock totals per warehouse snapshot. Unparseable dates form separate groups."""
    snapshots = read_table(spark, data_dir, "stock_raw").groupBy(
        "snapshot_date", "warehouse_id"
    )
    return snapshots.agg(F.count("*").alias("row_count"), *_stock_metrics())


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product count, distinct category count and mean price."""
    return read_table(spark, data_dir, "products").agg(
        F.count("*").alias("product_count"), *_product_metrics()
    )


def pack_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pack sizes by descending product count. The unpartitioned window only processes the few distinct sizes."""
    return (
        read_table(spark, data_dir, "products")
        .filter(F.col("pack_size").isNotNull())
        .groupBy("pack_size")
        .agg(F.count("*").alias("product_count"))
        .withColumn(
            "size_rank",
            F.row_number().over(Window.orderBy(F.desc("product_count"), "pack_size")),
        )
    )
