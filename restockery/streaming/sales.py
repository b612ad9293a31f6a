"""Streaming sales totals per category and hour of point-of-sale (POS) event time.

POS clocks can be off by years, and a single such line would advance a watermark past all valid
lines. Each line is instead validated against its own business date, which no other line can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from restockery.functions.aggregates import hour_start, total
from restockery.functions.text import real_date, real_time
from restockery.operators.frames import with_column_evaluated_once
from restockery.schemas import LONG, ORDERS_RAW, TEXT, TIMESTAMP_NTZ, build_schema
from restockery.sinks.keyed_table import KeyedTable
from restockery.sources.tables import read_table, stream_table
from restockery.storage import scratch_folder
from restockery.streaming.runner import run_available_now, start

MAX_DAYS_LATE = 3


def _with_timeliness(orders_df: DataFrame) -> DataFrame:
    """Add ``till_time`` and ``is_timely``: whether it is on the business date or up to ``MAX_DAYS_LATE`` days earlier."""
    days_late = F.datediff(
        real_date(F.col("order_date")), F.col("till_time").cast("date")
    )
    parsed_df = with_column_evaluated_once(
        orders_df, "till_time", real_time(F.col("order_timestamp"))
    )
    return parsed_df.withColumn(
        "is_timely", days_late.isin(*range(MAX_DAYS_LATE + 1)).eqNullSafe(True)
    )


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of totals per hour and category, each with the ID of the last micro-batch that updated it."""
    schema = build_schema(
        hour_start=TIMESTAMP_NTZ,
        category=TEXT,
        line_count=LONG,
        units=LONG,
        last_batch=LONG,
    )
    return KeyedTable(spark, path, schema, key=("hour_start", "category"))


def track_hourly_sales(
    orders_df: DataFrame, products_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a job that adds each micro-batch's on-time lines to the stored totals. Unknown SKUs get a null category.

    Each micro-batch is pre-aggregated by SKU before joining the product master, which a streaming aggregation could
    not do. Totals already tagged with the current batch ID are skipped, so replays are idempotent.
    """
    sum_exprs = [F.sum("line_count").alias("line_count"), F.sum("units").alias("units")]

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            batch_df.groupBy("sku_id", "hour_start")
            .agg(F.count("*").alias("line_count"), total("quantity").alias("units"))
            .join(products_df.select("sku_id", "category"), "sku_id", "left")
        )
        table.upsert(
            batch_totals_df.unionByName(table.read(), allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(
                *sum_exprs,
                F.max("last_batch").alias("last_batch"),
                F.bool_or(F.col("last_batch").isNull()).alias("grew"),
            )
            .filter(F.col("grew") & ~F.col("last_batch").eqNullSafe(batch_id))
            .withColumn("last_batch", F.lit(batch_id))
        )

    on_time_df = _with_timeliness(orders_df).filter("is_timely")
    lines_df = on_time_df.select(
        "sku_id", "quantity", hour_start(F.col("till_time")).alias("hour_start")
    )
    return lines_df.writeStream.foreachBatch(upsert_totals)


def quarantine_untimely_lines(orders_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a job that writes lines that are too late or have invalid timestamps, unchanged, to a quarantine table."""
    quarantined_df = (
        _with_timeliness(orders_df).filter("NOT is_timely").select(*ORDERS_RAW.names)
    )
    return quarantined_df.writeStream.format("parquet").option("path", path)


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream order lines into hourly totals and return them. Lines with late or invalid timestamps are quarantined."""
    work_dir = work_dir or scratch_folder(spark, "stream")
    orders_df = stream_table(spark, data_dir, "orders_raw")
    table = hourly_table(spark, f"{work_dir}/hourly_sales")
    quarantine_query = start(
        spark,
        quarantine_untimely_lines(orders_df, f"{work_dir}/untimely_lines"),
        f"{work_dir}/side_checkpoint",
    )
    try:
        totals_writer = track_hourly_sales(
            orders_df, read_table(spark, data_dir, "products"), table
        )
        run_available_now(spark, totals_writer, f"{work_dir}/checkpoint")
        quarantine_query.awaitTermination()
    finally:
        quarantine_query.stop()
    return table.read().drop("last_batch")
