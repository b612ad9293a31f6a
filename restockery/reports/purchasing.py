"""Purchase plan reports: spend, delivery schedules and sole-source supplier risk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.functions.aggregates import sum_known_amounts, total, week_start
from restockery.functions.ordering import line_value
from restockery.operators.components import connected_components
from restockery.operators.frames import skew_join
from restockery.operators.sourcing import get_valid_supplier_links
from restockery.plans.replenishment import replenishment_orders
from restockery.plans.steps import with_packed_quantity
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sources.tables import Period, read_tables
from restockery.storage import materialize


def roll_up_spend(lines: DataFrame) -> DataFrame:
    """Aggregate order lines per supplier and week, per supplier and overall. Unpriced lines are counted, not valued."""
    grain = (
        F.when(F.grouping_id() == 0, "WEEK")
        .when(F.grouping_id() == 1, "SUPPLIER")
        .otherwise("ALL")
    )
    metrics = {
        "order_lines": F.count("*"),
        "distinct_skus": F.count_distinct("sku_id"),
        "total_units": F.sum("order_quantity"),
        "total_value": sum_known_amounts("total_price"),
        "unpriced_lines": F.count_if(F.col("total_price").isNull()),
    }
    return (
        lines.withColumn("week_start", week_start("order_date"))
        .rollup("supplier_id", "week_start")
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        .select("grain", "supplier_id", "week_start", *metrics)
    )


def excess_per_sku(lines: DataFrame) -> DataFrame:
    """Split each SKU's ordered units into net demand, pack rounding excess and minimum order quantity excess."""
    order_qty = F.col("order_quantity")
    packed_qty = F.col("packed_quantity")
    net_demand = F.col("net_demand")
    return (
        with_packed_quantity(lines)
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("order_lines"),
            F.sum(net_demand).alias("net_units"),
            F.sum(packed_qty - net_demand).alias("pack_excess"),
            F.sum(order_qty - packed_qty).alias("minimum_excess"),
            F.count_if(order_qty > packed_qty).alias("minimum_lines"),
            F.count_if(order_qty % F.col("pack_size") != 0).alias("broken_pack_lines"),
            line_value(F.max("unit_price"), F.sum(order_qty - net_demand)).alias(
                "excess_value"
            ),
        )
    )


def schedule_deliveries(lines: DataFrame) -> DataFrame:
    """Compute the deliveries due per supplier and day, and the units still in transit after each delivery.

    Each line is exploded into an order event and an arrival event. Pre-aggregating these per supplier
    and day bounds the running balance window by the number of days, regardless of supplier volume.
    """
    due_date = F.date_add("order_date", F.greatest("lead_time_days", F.lit(0)))
    events = lines.select(
        "*", F.posexplode(F.array("order_date", due_date)).alias("event", "due_date")
    )
    is_arrival = F.col("event") == 1
    order_qty = F.col("order_quantity")
    supplier_window = Window.partitionBy("supplier_id").orderBy("due_date")
    return (
        events.groupBy("supplier_id", "due_date")
        .agg(
            F.count_if(is_arrival).alias("lines_due"),
            total(F.when(is_arrival, order_qty)).alias("units_due"),
            sum_known_amounts(F.when(is_arrival, F.col("total_price"))).alias(
                "value_due"
            ),
            total(F.when(~is_arrival, order_qty)).alias("units_ordered"),
        )
        .withColumn(
            "units_in_transit",
            F.sum(F.col("units_ordered") - F.col("units_due")).over(supplier_window),
        )
        .filter(F.col("lines_due") > 0)
        .drop("units_ordered")
    )


def outage_exposure(
    lines: DataFrame,
    links: DataFrame,
    suppliers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each supplier's purchase volume that is sole-sourced or has only slower alternative suppliers."""
    volumes = lines.groupBy("sku_id", "supplier_id", "lead_time_days").agg(
        F.sum("order_quantity").alias("units"),
        sum_known_amounts("total_price").alias("value"),
    )
    offers = (
        get_valid_supplier_links(links, suppliers)
        .fillna({"lead_time_days": policy.lead_time_days})
        .selectExpr(
            "sku_id", "supplier_id AS offered_by", "lead_time_days AS offered_lead_time"
        )
    )
    alternative_lead_time = F.when(
        F.col("offered_by") != F.col("supplier_id"), F.col("offered_lead_time")
    )
    is_sole_source = F.col("fastest_other").isNull()
    return (
        skew_join(offers, volumes.hint("merge"), "sku_id")
        .groupBy(*volumes.columns)
        .agg(F.min(alternative_lead_time).alias("fastest_other"))
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("ordered_skus"),
            F.sum("units").alias("total_units"),
            F.count_if(is_sole_source).alias("sole_source_skus"),
            total(F.when(is_sole_source, F.col("units"))).alias("sole_source_units"),
            sum_known_amounts(F.when(is_sole_source, F.col("value"))).alias(
                "sole_source_value"
            ),
            total(
                F.when(F.col("fastest_other") > F.col("lead_time_days"), F.col("units"))
            ).alias("slower_units"),
        )
    )


def group_competitors(suppliers: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each supplier to a connected component of suppliers that share SKUs, directly or transitively.

    Each supplier of a SKU gets an edge to that SKU's lowest supplier ID. This yields the same components
    as connecting every pair, with only one edge per link.
    """
    valid_links = get_valid_supplier_links(links, suppliers)
    anchors = materialize(
        valid_links.groupBy("sku_id").agg(F.min("supplier_id").alias("anchor"))
    )
    components = connected_components(
        valid_links.join(anchors, "sku_id").select("supplier_id", "anchor")
    )
    anchor_sku_counts = anchors.groupBy(F.col("anchor").alias("supplier_id")).count()
    members = (
        suppliers.join(
            components.withColumnRenamed("node", "supplier_id"), "supplier_id", "left"
        )
        .join(anchor_sku_counts, "supplier_id", "left")
        .withColumn("group_id", F.coalesce("component", "supplier_id"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_suppliers"), total("count").alias("group_skus")
    )
    return skew_join(members, groups, "group_id").select(
        "supplier_id", "group_id", "group_suppliers", "group_skus"
    )


def supplier_spend_rollup(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report planned spend per supplier and week, with supplier subtotals and a grand total."""
    return roll_up_spend(replenishment_orders(spark, data_dir, period))


def rounding_excess(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report each SKU's excess over net demand caused by pack sizes and minimum order quantities."""
    return excess_per_sku(replenishment_orders(spark, data_dir, period))


def delivery_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected deliveries per supplier, based on the purchase plan and its lead times."""
    return schedule_deliveries(replenishment_orders(spark, data_dir))


def supplier_outage_exposure(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the purchase volume at risk from an outage at each supplier."""
    links, suppliers = read_tables(spark, data_dir, "product_supplier", "suppliers")
    return outage_exposure(
        replenishment_orders(spark, data_dir, period), links, suppliers
    )


def supplier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of competing suppliers, each of which can be covered by a single tender."""
    return group_competitors(
        *read_tables(spark, data_dir, "suppliers", "product_supplier")
    )
