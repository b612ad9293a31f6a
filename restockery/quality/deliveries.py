"""Data quality checks for delivered and missing store and warehouse files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.functions.aggregates import total
from restockery.functions.json_text import is_json
from restockery.functions.text import real_date
from restockery.operators.frames import (
    conform_to_schema,
    collect_distinct_dates,
    on_days,
    get_date_range,
    union_by_name,
    with_valid_date,
)
from restockery.schemas import ORDERS_RAW, STOCK_RAW
from restockery.sources.order_files import parse_order_files, store_files
from restockery.sources.stock_files import parse_raw_fields
from restockery.sources.tables import read_table, read_tables


def check_json_lines(files: DataFrame) -> DataFrame:
    """Count total and malformed lines (not exactly one JSON value) per ``.json`` file, and locate the first bad one."""
    content = F.col("content")
    lines = F.when(content != "", F.split(F.regexp_replace(content, r"\n\z", ""), "\n"))
    bad_line_no = F.when(~is_json(F.col("line")), F.col("position").cast("long") + 1)
    return (
        files.filter(F.col("file_path").endswith(".json"))
        .select("file_path", F.posexplode_outer(lines).alias("position", "line"))
        .select("file_path", "position", bad_line_no.alias("bad_line_no"))
        .groupBy("file_path")
        .agg(
            F.count("position").alias("line_count"),
            F.count("bad_line_no").alias("bad_lines"),
            F.min("bad_line_no").alias("first_bad_line"),
        )
    )


def find_misaligned_lines(stock_lines: DataFrame) -> DataFrame:
    """Return stock lines that have a SKU in the ``reserved_stock`` column, with their fields as strings."""
    misaligned = parse_raw_fields(stock_lines).filter(
        F.col("reserved_stock").startswith("SKU")
    )
    return misaligned.select("file_path", "line_no", *STOCK_RAW.names)


def _extract_partition_value(pattern: str) -> Column:
    return F.when(
        F.col("file_path").rlike(pattern), F.regexp_extract("file_path", pattern, 1)
    )


def count_files(files: DataFrame) -> DataFrame:
    """Count files and bytes per date and store, per date and overall. Prefers ``file_size`` to avoid reading content."""
    size = (
        F.col("file_size")
        if "file_size" in files.columns
        else F.octet_length("content")
    )
    per_store = files.groupBy(
        _extract_partition_value(r"\Adate=([^/]*)/").alias("folder_date"),
        _extract_partition_value(r"\A[^/]*/store_id=([^/]*)/").alias("store_id"),
    ).agg(F.count("*").alias("file_count"), F.sum(size).alias("total_bytes"))
    sums = [total(name).alias(name) for name in ("file_count", "total_bytes")]
    # Avoid rollup, which omits the grand total row when the input is empty.
    grains = {
        "STORE": per_store,
        "DAY": per_store.groupBy("folder_date").agg(*sums),
        "ALL": per_store.agg(*sums),
    }
    return union_by_name(
        df.select(F.lit(grain).alias("grain"), "*") for grain, df in grains.items()
    )


def find_delivery_gaps(
    df: DataFrame, source_column: str, date_column: str
) -> DataFrame:
    """Return each source's ranges of missing dates, within the date range covered by all sources combined."""
    deliveries = df.select(source_column, date_column).filter(
        F.col(source_column).isNotNull()
    )
    first_day, last_day = (
        F.lit(day).cast("date") for day in get_date_range(deliveries, date_column)
    )
    day = F.col("day")
    source_window = Window.partitionBy(source_column).orderBy("day")

    def build_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("first_date"), end.alias("last_date"))

    before_first_delivery = F.when(
        F.lag(day).over(source_window).isNull(), build_gap(first_day, day - 1)
    )
    until_next_delivery = build_gap(
        day + 1, F.coalesce(F.lead(day).over(source_window) - 1, last_day)
    )
    return (
        with_valid_date(deliveries.distinct(), "day", F.col(date_column))
        .select(
            source_column,
            F.array(before_first_delivery, until_next_delivery).alias("runs"),
        )
        .select(source_column, F.inline("runs"))
        .filter("first_date <= last_date")
        .withColumn("missing_days", F.datediff("last_date", "first_date") + 1)
    )


def with_pending_file_counts(gaps: DataFrame, order_files: DataFrame) -> DataFrame:
    """Add ``files_waiting``: the number of days in each gap for which the store's file has since arrived."""
    path_pattern = r"(?s)\Adate=([^/]+)/store_id=(.*)/orders\.json\z"
    pending_files = order_files.select(
        real_date(F.regexp_extract("file_path", path_pattern, 1)).alias("file_date"),
        F.regexp_extract("file_path", path_pattern, 2).alias("file_store"),
    )
    in_gap = F.expr(
        "file_store = store_id AND file_date BETWEEN first_date AND last_date"
    )
    pending_count = F.count("file_date").cast("int").alias("files_waiting")
    return (
        gaps.join(pending_files, in_gap, "left")
        .groupBy(*gaps.columns)
        .agg(pending_count)
    )


def compare_redeliveries(order_files: DataFrame, orders: DataFrame) -> DataFrame:
    """Count lines found only in the file or only in the lake, per day and store with parseable lines in both.

    Duplicates are counted: a line delivered twice and stored once adds 1 to ``only_in_file``.
    """
    file_orders = conform_to_schema(
        parse_order_files(order_files).filter("NOT is_corrupt"), ORDERS_RAW
    )
    lake_orders = on_days(
        orders,
        "order_date",
        collect_distinct_dates(store_files(order_files), "order_date"),
    )
    count_diff = F.col("in_file") - F.col("in_lake")
    return (
        union_by_name(
            [
                file_orders.withColumn("sent", F.lit(True)),
                lake_orders.withColumn("sent", F.lit(False)),
            ]
        )
        .groupBy(*ORDERS_RAW.names)
        .agg(
            F.count_if("sent").alias("in_file"),
            F.count_if(~F.col("sent")).alias("in_lake"),
        )
        .groupBy(F.col("order_date").cast("date").alias("order_date"), "store_id")
        .agg(
            F.sum("in_file").alias("file_lines"),
            F.sum("in_lake").alias("lake_lines"),
            total(F.when(count_diff > 0, count_diff)).alias("only_in_file"),
            total(F.when(count_diff < 0, -count_diff)).alias("only_in_lake"),
        )
        .filter("file_lines > 0 AND lake_lines > 0")
    )


def malformed_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered files as JSON Lines and report the first malformed line of each."""
    return check_json_lines(read_table(spark, data_dir, "order_files"))


def misaligned_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered stock lines with misaligned columns."""
    return find_misaligned_lines(read_table(spark, data_dir, "stock_file_lines"))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered order files and bytes per date and store, including files at unexpected paths."""
    return count_files(read_table(spark, data_dir, "order_files"))


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a store has no orders in the lake, with counts of pending late files."""
    orders, order_files = read_tables(spark, data_dir, "orders_raw", "order_files")
    return with_pending_file_counts(
        find_delivery_gaps(orders, "store_id", "order_date"), order_files
    )


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a warehouse has no snapshot, so the plan used other or fallback stock."""
    return find_delivery_gaps(
        read_table(spark, data_dir, "stock_raw"), "warehouse_id", "snapshot_date"
    )


def redelivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare redelivered files, which ingestion skips, with the lake's orders for the same day and store."""
    return compare_redeliveries(
        *read_tables(spark, data_dir, "order_files", "orders_raw")
    )
