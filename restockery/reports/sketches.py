"""Approximate reports that use fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.functions.aggregates import week_start
from restockery.functions.text import is_non_empty
from restockery.operators.cleaning import filter_dated_orders
from restockery.operators.demand import daily_demand
from restockery.operators.frames import on_days
from restockery.operators.ranking import top_n_per_group
from restockery.schemas import BINARY, DATE, LONG, build_schema
from restockery.sinks.keyed_table import KeyedTable
from restockery.sources.tables import Period, read_table, read_tables
from restockery.storage import materialize, scratch_folder

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Each sketch fills a hash table of 2**11 slots. With 64 sketches, the count error is at most about 0.003% of all lines.
_MAX_TRACKED_SKUS = 1536
_SKETCHES_PER_WEEK = 64


def day_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily sketch table, which holds one row of bounded size per day."""
    schema = build_schema(order_date=DATE, line_count=LONG, orders=BINARY, skus=BINARY)
    return KeyedTable(spark, path, schema, key=("order_date",))


def store_day_sketches(
    orders: DataFrame, table: KeyedTable, days: Collection[date] | None = None
) -> None:
    """Upsert HyperLogLog sketches of orders and SKUs for ``days`` (default: all). Other days are left unchanged."""
    lines = (orders if days is None else on_days(orders, "order_date", days)).filter(
        "order_id IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL"
    )
    table.upsert(
        filter_dated_orders(lines)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(
                F.xxhash64("order_date", "store_id", "order_id"), _HLL_LG_CONFIG_K
            ).alias("orders"),
            # Hash the SKU first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("sku_id"), _HLL_LG_CONFIG_K).alias("skus"),
        )
    )


def merge_day_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into line counts and approximate distinct orders and SKUs per day, per week and overall."""
    period_starts = {
        "DAY": F.col("order_date"),
        "WEEK": week_start("order_date"),
        "ALL": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("skus")).alias("approx_skus"),
        )
    )


def demand_quantiles(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the count, maximum and approximate p50, p90 and p99 of daily SKU demand per category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "demand", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        daily_demand(orders)
        .join(products, "sku_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("observations"),
            F.max("demand").alias("max_demand"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(
    orders: DataFrame, count: int = 50, tracked: int = _MAX_TRACKED_SKUS
) -> DataFrame:
    """Estimate each week's top ``count`` SKUs by line count in a single pass, using fixed-size sketches.

    SKUs are hash-partitioned across at least ``count`` frequent-items sketches of ``tracked`` counters each.
    A sketch only reports SKUs whose frequency exceeds its error bound. If there are none, the partition's
    lowest SKU ID is used with a count of 1, which is also within that bound. This keeps the result at full
    length even when a week's frequencies are uniform.
    """
    lines = filter_dated_orders(orders.filter(is_non_empty("sku_id"))).withColumn(
        "week_start", week_start("order_date")
    )
    # Request more than `count` items so that ties at the cutoff are broken by SKU rather than arbitrarily.
    sketch = F.call_function(
        "approx_top_k", F.col("sku_id"), F.lit(2 * count), F.lit(tracked)
    )
    fallback = F.array(
        F.struct(F.min("sku_id").alias("item"), F.lit(1).cast("long").alias("count"))
    )
    sketches = materialize(
        lines.groupBy(
            "week_start",
            F.pmod(F.hash("sku_id"), F.lit(max(count, _SKETCHES_PER_WEEK))).alias(
                "part"
            ),
        ).agg(
            F.count("*").alias("lines"),
            F.when(F.size(sketch) > 0, sketch).otherwise(fallback).alias("heavy"),
        )
    )
    sku_counts = sketches.withColumn(
        "week_lines", F.sum("lines").over(Window.partitionBy("week_start"))
    ).select("week_start", "week_lines", F.inline("heavy").alias("sku_id", "count"))
    ranked = top_n_per_group(
        sku_counts,
        ["week_start"],
        [F.desc("count"), F.asc("sku_id")],
        count,
        "sku_rank",
    )
    return ranked.selectExpr(
        "week_start", "sku_rank", "sku_id", "count AS approx_lines", "week_lines"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches to a scratch table and use them to estimate distinct orders and SKUs."""
    table = day_sketch_table(spark, scratch_folder(spark, "day-sketches"))
    store_day_sketches(read_table(spark, data_dir, "orders_raw"), table)
    return merge_day_sketches(table.read())


def approx_demand_quantiles(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report typical and peak daily demand per category, as a guide for stock levels."""
    return demand_quantiles(
        *read_tables(spark, data_dir, "orders_raw", "products", period=period)
    )


def approx_heavy_skus(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the approximate top 50 SKUs by order line count for each week."""
    return find_heavy_hitters(read_table(spark, data_dir, "orders_raw", period=period))
