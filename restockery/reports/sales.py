"""Sales reports: best sellers, ABC classification, the sales cube and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.aggregates import sum_known_amounts, total, week_start
from restockery.functions.ordering import line_value
from restockery.functions.text import is_non_empty
from restockery.operators.cleaning import filter_store_order_lines
from restockery.operators.itemsets import find_frequent_itemsets
from restockery.operators.ranking import with_running_totals, top_n_per_group
from restockery.schemas import MONEY
from restockery.sources.tables import Period, read_table, read_tables
from restockery.storage import materialize


def top_selling_products(
    orders: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by quantity for each day. Unknown SKUs are excluded before ranking."""
    sales = (
        filter_store_order_lines(orders)
        .groupBy("sku_id", "order_date")
        .agg(F.sum("quantity").alias("total_vendu"))
        .join(products, "sku_id")
    )
    ranked = top_n_per_group(
        sales,
        ["order_date"],
        [F.desc("total_vendu"), F.asc("sku_id")],
        count,
        "sales_rank",
    )
    return ranked.select(
        "order_date", "sales_rank", "sku_id", "product_name", "total_vendu"
    )


def top_skus_per_store(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` SKUs by quantity for each store and day, including unknown SKUs."""
    group_cols = ["store_id", "order_date"]
    sales = (
        filter_store_order_lines(orders)
        .groupBy(*group_cols, "sku_id")
        .agg(total("quantity").alias("total_quantity"))
    )
    ranked = top_n_per_group(
        sales,
        group_cols,
        [F.desc("total_quantity"), F.asc("sku_id")],
        count,
        "sales_rank",
    )
    return ranked.select(
        "order_date", "store_id", "sales_rank", "sku_id", "total_quantity"
    )


def cube_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate line count, units and value over all eight grouping sets of week, category and store.

    ``grain`` encodes the grouped dimensions, distinguishing a null category from a total across categories.
    Lines are pre-aggregated before the join, and again before the cube expands each row into eight.
    """
    dimensions = {"week_start": "W", "category": "C", "store_id": "S"}
    sum_exprs = [F.sum("line_count").alias("line_count"), F.sum("units").alias("units")]
    pre_aggregated = (
        filter_store_order_lines(orders)
        .groupBy("sku_id", "store_id", week_start("order_date").alias("week_start"))
        .agg(F.count("*").alias("line_count"), total("quantity").alias("units"))
        .join(products, "sku_id")
        .groupBy(*dimensions)
        .agg(
            *sum_exprs,
            sum_known_amounts(line_value(F.col("unit_price"), F.col("units"))).alias(
                "sales_value"
            )
        )
    )
    grain = F.concat_ws(
        "", *[F.when(F.grouping(name) == 0, code) for name, code in dimensions.items()]
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            *sum_exprs,
            sum_known_amounts("sales_value").alias("sales_value"),
            grain.alias("grain")
        )
        .replace("", "ALL", "grain")
        .select("grain", *dimensions, "line_count", "units", "sales_value")
    )


def classify_by_value(
    orders: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by sales value and assign ABC classes.

    A product is class A if the cumulative share of higher-ranked products is below ``a_percent``,
    class B if it is below ``b_percent``, and class C otherwise.
    """
    sales = materialize(
        orders.groupBy("sku_id")
        .agg(F.sum("quantity").alias("units"))
        .join(products, "sku_id")
        .select(
            "sku_id",
            line_value(F.col("unit_price"), F.col("units")).alias("sales_value"),
        )
        .filter(F.col("sales_value") > 0)
    )
    value = F.col("sales_value")
    ranked = with_running_totals(
        sales,
        [],
        [value.desc(), F.asc("sku_id")],
        value_rank=F.lit(1),
        running_value=value,
    )
    scaled_prior_value = (F.col("running_value") - value) * 100
    total_value = sales.agg(F.sum(value)).scalar()
    abc_class = (
        F.when(scaled_prior_value < total_value * a_percent, "A")
        .when(scaled_prior_value < total_value * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumns(
        {"running_value": F.col("running_value").cast(MONEY), "abc_class": abc_class}
    )


def find_frequent_sku_sets(orders: DataFrame, min_baskets: int = 25) -> DataFrame:
    """Find SKU pairs and triples that co-occur in at least ``min_baskets`` customer orders, with their lift."""
    valid_lines = filter_store_order_lines(orders).filter(
        is_non_empty("sku_id") & F.col("order_id").isNotNull() & (F.col("quantity") > 0)
    )
    basket_items = valid_lines.select(
        F.struct("order_date", "store_id", "order_id").alias("basket"),
        F.col("sku_id").alias("item"),
    )
    return find_frequent_itemsets(basket_items, min_baskets).withColumnsRenamed(
        {"a": "sku_a", "b": "sku_b", "c": "sku_c"}
    )


def top_products(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the ten best-selling products for each day, with product names."""
    return top_selling_products(
        *read_tables(spark, data_dir, "orders_raw", "products", period=period)
    )


def top_skus_by_store(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the top ten SKUs by ordered quantity for each store and day."""
    return top_skus_per_store(read_table(spark, data_dir, "orders_raw", period=period))


def sales_cube(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report ordered units and sales value for every combination of week, category and store."""
    return cube_sales(
        *read_tables(spark, data_dir, "orders_raw", "products", period=period)
    )


def abc_classes(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the ABC class of every sold product by sales value, to help prioritise purchasing effort."""
    return classify_by_value(
        *read_tables(spark, data_dir, "orders_raw", "products", period=period)
    )


def frequent_sku_sets(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report SKUs that are frequently ordered together and so are best stocked together."""
    return find_frequent_sku_sets(
        read_table(spark, data_dir, "orders_raw", period=period)
    )
