"""Stock reports: stock levels, days of cover, stockouts, idle stock and safety stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.functions.ordering import line_value
from restockery.operators.cleaning import filter_dated_orders, filter_dated_stock
from restockery.operators.demand import daily_demand
from restockery.operators.frames import get_date_range, union_by_name
from restockery.operators.sourcing import resolve_ordering_terms
from restockery.operators.stock import deduplicate_warehouse_stock
from restockery.plans.inputs import PlanningInputs
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sources.tables import Period, read_table, read_tables


def category_stock(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Sum available and reserved stock per day and category without deduplicating, and rank by available stock."""
    column_mapping = {
        "available_stock": "stock_disponible",
        "reserved_stock": "stock_reserve",
    }
    sum_exprs = [F.sum(name).alias(name) for name in column_mapping]
    rank_window = Window.partitionBy("stock_date").orderBy(
        F.desc("available_stock"), F.asc_nulls_last("category")
    )
    return (
        filter_dated_stock(stock)
        .groupBy("sku_id", "stock_date")
        .agg(*sum_exprs)
        .join(products, "sku_id")
        .groupBy("stock_date", "category")
        .agg(*sum_exprs)
        .withColumn("category_rank", F.row_number().over(rank_window))
        .withColumnsRenamed(column_mapping)
    )


def stock_cover(stock: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each SKU's days of cover from its free stock and its demand in the week ending on the snapshot date.

    Snapshots and demand are unioned into one timeline per SKU, so a rolling sum replaces a range join.
    Both are already at daily grain (per warehouse for stock), and the aggregation and window share one
    additional shuffle.
    """
    timeline = union_by_name(
        [
            deduplicate_warehouse_stock(stock).select(
                "sku_id", "stock_date", "free_stock"
            ),
            daily_demand(orders).selectExpr(
                "sku_id", "order_date AS stock_date", "demand"
            ),
        ]
    )
    week_window = (
        Window.partitionBy("sku_id")
        .orderBy(F.unix_date("stock_date"))
        .rangeBetween(-6, 0)
    )
    return (
        timeline.repartition("sku_id")
        .groupBy("sku_id", "stock_date")
        .agg(F.sum("free_stock").alias("free_stock"), F.sum("demand").alias("demand"))
        .withColumn(
            "week_demand", F.coalesce(F.sum("demand").over(week_window), F.lit(0))
        )
        .filter(F.col("free_stock").isNotNull())
        .withColumn(
            "cover_days",
            F.try_divide(7 * F.greatest("free_stock", F.lit(0)), "week_demand"),
        )
        .select("stock_date", "sku_id", "free_stock", "week_demand", "cover_days")
    )


def find_stockouts(stock: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots with no free stock per SKU and warehouse. Missing snapshots do not end a run.

    Out-of-stock snapshots belong to the same run exactly when they share the next in-stock date, so
    that date is used as the grouping key.
    """
    key_cols = ["sku_id", "warehouse_id"]
    lookahead_window = (
        Window.partitionBy(*key_cols)
        .orderBy(F.desc("stock_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_stock = F.col("free_stock") > 0
    return (
        deduplicate_warehouse_stock(stock)
        .withColumn(
            "recovered_date",
            F.min(F.when(in_stock, F.col("stock_date"))).over(lookahead_window),
        )
        .filter(~in_stock)
        .groupBy(*key_cols, "recovered_date")
        .agg(
            F.min("stock_date").alias("first_date"),
            F.max("stock_date").alias("last_date"),
            F.count("*").alias("snapshots"),
            F.min("free_stock").alias("lowest_free"),
        )
        .select(
            "warehouse_id",
            "sku_id",
            "first_date",
            "last_date",
            "snapshots",
            "lowest_free",
            "recovered_date",
        )
    )


def find_idle_stock(
    stock: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    idle_days: int = 14,
    as_of: date | None = None,
) -> DataFrame:
    """Return the latest free stock per warehouse for SKUs with no orders in the ``idle_days`` up to ``as_of``.

    ``as_of`` defaults to the latest order date, and later rows are ignored. Any line with a
    positive quantity counts as an order, regardless of returns on the same day.
    ``last_demand_date`` is null if the SKU was never ordered, and ``stock_value`` is null if it has no price.
    """
    as_of = as_of or get_date_range(orders, "order_date")[1] or date.max
    latest_stock = (
        deduplicate_warehouse_stock(
            stock.filter(F.col("snapshot_date") <= as_of.isoformat())
        )
        .groupBy("sku_id", "warehouse_id")
        .agg(
            F.max("stock_date").alias("stock_date"),
            F.max_by("free_stock", "stock_date").alias("free_stock"),
        )
        .filter(F.col("free_stock") > 0)
    )
    demand_lines = filter_dated_orders(
        orders.filter(
            (F.col("quantity") > 0) & (F.col("order_date") <= as_of.isoformat())
        )
    )
    last_demand_dates = demand_lines.groupBy("sku_id").agg(
        F.max("order_date").alias("last_demand_date")
    )
    return (
        latest_stock.join(last_demand_dates, "sku_id", "left")
        .filter(
            F.col("last_demand_date").isNull()
            | (F.datediff(F.lit(as_of), "last_demand_date") >= idle_days)
        )
        .join(products, "sku_id", "left")
        .withColumn("stock_value", line_value(F.col("unit_price"), F.col("free_stock")))
        .select(
            "warehouse_id",
            "sku_id",
            "stock_date",
            "free_stock",
            "last_demand_date",
            "stock_value",
        )
    )


def review_safety_stock(
    inputs: PlanningInputs,
    service_factor: float = 1.65,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare current and suggested safety stock for each product that has a supplier.

    The suggested level is ``service_factor`` standard deviations of lead time demand. The default gives a
    95% service level. Days without demand count as 0 through the total day count, without adding rows.
    Sums use exact decimals, so constant demand has a standard deviation of exactly 0.
    """
    start_date, end_date = get_date_range(inputs.orders, "order_date")
    num_days = (end_date - start_date).days + 1 if start_date else 1
    demand = F.col("demand").cast("decimal(18)")
    demand_sum = F.sum(demand)
    sum_of_squares = F.sum(demand * demand)
    demand_stats = (
        daily_demand(inputs.orders)
        .groupBy("sku_id")
        .agg(
            (demand_sum.cast("double") / num_days).alias("mean_demand"),
            (
                F.sqrt(num_days * sum_of_squares - demand_sum * demand_sum) / num_days
            ).alias("demand_stddev"),
        )
    )
    current_levels = inputs.safety_levels.groupBy("sku_id").agg(
        F.sum("safety_stock_level").alias("current_level")
    )
    return (
        resolve_ordering_terms(inputs.products, inputs.links, inputs.suppliers, policy)
        .filter(F.col("supplier_id").isNotNull())
        .select(
            "sku_id", F.greatest("lead_time_days", F.lit(0)).alias("lead_time_days")
        )
        .join(demand_stats, "sku_id", "left")
        .fillna(0.0, ["mean_demand", "demand_stddev"])
        .withColumn(
            "suggested_level",
            service_factor * F.col("demand_stddev") * F.sqrt("lead_time_days"),
        )
        .join(current_levels, "sku_id", "left")
    )


def stock_by_category(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report daily stock per product category, ranked by descending available stock."""
    return category_stock(
        *read_tables(spark, data_dir, "stock_raw", "products", period=period)
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days of cover per SKU and snapshot date. Cover is null if the trailing week had no demand."""
    return stock_cover(*read_tables(spark, data_dir, "stock_raw", "orders_raw"))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every stockout period per warehouse and SKU, with its recovery date."""
    return find_stockouts(read_table(spark, data_dir, "stock_raw"))


def idle_stock(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report the quantity and value of stock with no orders in the last two weeks."""
    return find_idle_stock(
        *read_tables(spark, data_dir, "stock_raw", "orders_raw", "products"),
        as_of=as_of
    )


def safety_stock_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current safety stock against the level suggested by demand variability and lead time."""
    return review_safety_stock(PlanningInputs.load(spark, data_dir))
