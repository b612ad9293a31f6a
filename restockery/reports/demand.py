"""Reports on daily demand patterns per SKU.

Each SKU has at most one row per day, so window and array sizes are bounded by the number of days,
regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.functions.aggregates import median_with_zeros
from restockery.operators.demand import daily_demand
from restockery.operators.frames import get_date_range
from restockery.operators.ranking import top_n_per_group
from restockery.sources.tables import Period, read_table


def top_skus_by_demand(orders: DataFrame, count: int = 200) -> DataFrame:
    """Return the top ``count`` SKUs by demand for each day."""
    order_by = [F.desc("demand"), F.asc("sku_id")]
    ranked = top_n_per_group(
        daily_demand(orders), ["order_date"], order_by, count, "demand_rank"
    )
    return ranked.selectExpr(
        "order_date", "demand_rank", "sku_id", "demand AS total_demand"
    )


def find_spikes(
    orders: DataFrame, lookback_days: int = 14, factor: float = 4, min_demand: int = 20
) -> DataFrame:
    """Find days when a SKU's demand is at least ``min_demand`` and exceeds ``factor`` times its baseline.

    The baseline is the median of the previous ``lookback_days``. The earliest days in the lake lack a
    full lookback window and are skipped. ``largest_line`` helps distinguish a data entry error (a single
    very large line) from a promotion.
    """
    start_date, _ = get_date_range(orders, "order_date")
    lookback_window = (
        Window.partitionBy("sku_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-lookback_days, -1)
    )
    has_full_lookback = F.datediff("order_date", F.lit(start_date)) >= lookback_days
    return (
        daily_demand(orders)
        .withColumn("recent", F.collect_list("demand").over(lookback_window))
        .filter(has_full_lookback & (F.col("demand") >= min_demand))
        .withColumn(
            "usual_demand", median_with_zeros(F.sort_array("recent"), lookback_days)
        )
        .filter(F.col("demand") > factor * F.col("usual_demand"))
        .select("order_date", "sku_id", "demand", "usual_demand", "largest_line")
    )


def smooth_intermittent_demand(orders: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate each SKU's daily rate with Croston's method, smoothing demand sizes and intervals separately.

    ``alpha`` is the smoothing factor, the weight given to each new day with demand. A plain moving
    average would decay towards zero between orders of a slow-moving SKU.
    """
    start_date, _ = get_date_range(orders, "order_date")

    def build_state(observation: Column, size: Column, interval: Column) -> Column:
        return F.struct(
            observation["order_date"].alias("last_date"),
            size.cast("double").alias("smoothed_size"),
            interval.cast("double").alias("smoothed_gap"),
        )

    def update_state(state: Column, observation: Column) -> Column:
        interval = F.datediff(observation["order_date"], state["last_date"])
        return build_state(
            observation,
            (1 - alpha) * state["smoothed_size"] + alpha * observation["demand"],
            (1 - alpha) * state["smoothed_gap"] + alpha * interval,
        )

    history = F.sort_array(F.collect_list(F.struct("order_date", "demand")))
    first = F.col("days")[0]
    remaining = F.slice("days", 2, F.size("days"))
    initial_state = build_state(
        first, first["demand"], F.datediff(first["order_date"], F.lit(start_date)) + 1
    )
    return (
        daily_demand(orders)
        .groupBy("sku_id")
        .agg(F.count("*").alias("demand_days"), history.alias("days"))
        .select(
            "sku_id",
            "demand_days",
            F.inline(F.array(F.aggregate(remaining, initial_state, update_state))),
        )
        .withColumn("daily_rate", F.col("smoothed_size") / F.col("smoothed_gap"))
    )


def top_demand(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the top 200 SKUs by demand for each day, as a shortlist for auditing."""
    return top_skus_by_demand(read_table(spark, data_dir, "orders_raw", period=period))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand spikes that should be reviewed before they trigger a purchase."""
    return find_spikes(read_table(spark, data_dir, "orders_raw"))


def intermittent_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the smoothed daily rate of every SKU with demand, using Croston's method to handle slow movers."""
    return smooth_intermittent_demand(read_table(spark, data_dir, "orders_raw"))
