"""Export supplier purchase orders as ``supplier_<id>_<date>.json`` and ``.csv``.

Lines are serialized in parallel with Spark functions and then assembled into files.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery import storage
from restockery.functions.csv_text import format_csv_record
from restockery.functions.text import time_literal
from restockery.operators.frames import union_by_name
from restockery.plans.inputs import PlanningInputs
from restockery.plans.replenishment import ORDER_LINE_COLUMNS, build_plan, order_lines
from restockery.plans.steps import with_calculation_details
from restockery.plans.summaries import build_order_headers
from restockery.schemas import DATE, LONG, MONEY, TEXT, build_schema
from restockery.sinks.named_files import write_named_files
from restockery.sources.text_files import read_numbered_lines

# Maps the CSV headers that suppliers expect to order line columns.
CSV_COLUMNS = {
    "SKU": "sku_id",
    "PRODUIT": "product_name",
    "DEMANDE": "demand",
    "STOCK_DISPONIBLE": "available_stock",
    "STOCK_SECURITE": "safety_stock",
    "BESOIN_NET": "net_demand",
    "QUANTITE_COMMANDEE": "order_quantity",
    "TAILLE_PACK": "pack_size",
    "PRIX_UNITAIRE": "unit_price",
    "TOTAL": "total_price",
}

_ORDER_KEY = ["order_date", "supplier_id"]
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_JSON_HEADER_SCHEMA = build_schema(
    supplier_id=TEXT,
    supplier_name=TEXT,
    order_date=DATE,
    total_items=LONG,
    total_value=MONEY,
)
_JSON_ITEM_SCHEMA = build_schema(
    sku_id=TEXT,
    product_name=TEXT,
    order_quantity=LONG,
    total_price=MONEY,
    calculation_details=build_schema(calculation=TEXT),
)


def build_headers_with_paths(
    lines_df: DataFrame, issued_df: DataFrame | None = None
) -> DataFrame:
    """Build purchase order headers with ``last_sku`` and ``file_stem``, the file path without its extension.

    Previously issued orders in ``issued_df`` that no longer have any lines get a header with zero items.

    A ``/`` in a supplier ID is replaced with ``_``, so ``A/B`` and ``A_B`` collide. The lowest ID keeps
    the default path and each of the others gets its own subdirectory, so no order overwrites another.
    """
    stem = F.concat_ws(
        "_",
        F.lit("supplier"),
        F.translate("supplier_id", "/", "_"),
        F.col("order_date").cast("string"),
    )
    is_first = F.col("supplier_id") == F.min("supplier_id").over(
        Window.partitionBy(stem)
    )
    collision_stem = F.concat(
        F.lit("same-name-"), F.md5("supplier_id"), F.lit("/"), stem
    )
    headers_df = build_order_headers(lines_df, F.max("sku_id").alias("last_sku"))
    if issued_df is not None:
        canceled_df = (
            issued_df.select(*_ORDER_KEY)
            .distinct()
            .join(headers_df, _ORDER_KEY, "left_anti")
        )
        headers_df = union_by_name(
            [
                headers_df,
                canceled_df.withColumns(
                    {"total_items": F.lit(0), "total_value": F.lit(0)}
                ),
            ]
        )
    return headers_df.withColumn(
        "file_stem", F.when(is_first, stem).otherwise(collision_stem)
    )


def _build_file_fragments(
    lines_df: DataFrame,
    headers_df: DataFrame,
    extension: str,
    header_text: Column,
    item_text: Column,
) -> DataFrame:
    """Build input for ``write_named_files``: each file's ``header_text``, then ``item_text`` per line in SKU order."""
    file_cols = [
        *_ORDER_KEY,
        F.concat("file_stem", F.lit(extension)).alias("file_path"),
    ]
    items_df = lines_df.join(
        headers_df.select(*_ORDER_KEY, "file_stem", "last_sku"), _ORDER_KEY
    )
    return headers_df.select(
        *file_cols, F.lit("").alias("position"), header_text.alias("text")
    ).unionByName(
        items_df.select(
            *file_cols, F.col("sku_id").alias("position"), item_text.alias("text")
        )
    )


def build_csv_fragments(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Serialize orders as CSV records. Available stock is reported before deducting reservations."""
    record = format_csv_record(*map(F.col, CSV_COLUMNS.values()))
    return _build_file_fragments(
        lines_df,
        headers_df,
        ".csv",
        F.lit(",".join(CSV_COLUMNS) + "\r\n"),
        F.concat(record, F.lit("\r\n")),
    )


def build_json_fragments(
    lines_df: DataFrame, headers_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Serialize orders as JSON fragments: one document per file, with the header on line 1, then one item per line."""
    header = F.struct(
        *_JSON_HEADER_SCHEMA.names, time_literal(run_at).alias("generated_at")
    )
    items_start = F.when(F.col("total_items") > 0, ',"items":[\n').otherwise(
        ',"items":[\n]}\n'
    )
    header_text = F.regexp_replace(
        F.to_json(header, _JSON_OPTIONS), F.lit(r"\}\z"), items_start
    )
    item_text = F.to_json(
        F.struct(*ORDER_LINE_COLUMNS, "calculated_at", "calculation_details"),
        _JSON_OPTIONS,
    )
    suffix = F.when(F.col("sku_id") == F.col("last_sku"), "\n]}\n").otherwise(",\n")
    return _build_file_fragments(
        with_calculation_details(lines_df, run_at),
        headers_df,
        ".json",
        header_text,
        F.concat(item_text, suffix),
    )


def issue_purchase_orders(
    lines_df: DataFrame,
    folder: str,
    run_at: datetime,
    issued_df: DataFrame | None = None,
) -> int:
    """Write JSON and CSV orders for each supplier and date, overwriting existing files, and return the file count.

    ``issued_df`` holds the dates and suppliers of previously issued orders. Those with no remaining
    lines are overwritten with an empty order, so stale files do not request unwanted goods.
    """
    headers_df = build_headers_with_paths(lines_df, issued_df)
    return write_named_files(
        build_json_fragments(lines_df, headers_df, run_at).unionByName(
            build_csv_fragments(lines_df, headers_df)
        ),
        folder,
    )


def read_json_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON orders in ``folder`` as one row per item. Parsing line by line supports documents of any size."""
    raw_df = read_numbered_lines(spark, folder, names="*.json")
    line = F.col("line_text")
    is_header = F.col("line_no") == 1
    headers_df = raw_df.filter(is_header).select(
        "file_path",
        F.from_json(F.concat(line, F.lit("]}")), _JSON_HEADER_SCHEMA).alias("header"),
    )
    items_df = raw_df.filter(~is_header & line.startswith("{")).select(
        "file_path",
        "line_no",
        F.from_json(F.rtrim(line, F.lit(",")), _JSON_ITEM_SCHEMA).alias("item"),
    )
    return items_df.join(headers_df, "file_path").select(
        "header.supplier_id",
        (F.col("line_no") - 1).cast("int").alias("item_no"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "header.supplier_name",
        "header.order_date",
        "header.total_items",
        "header.total_value",
        "item.sku_id",
        "item.product_name",
        "item.order_quantity",
        "item.total_price",
        "item.calculation_details.calculation",
    )


def _materialize_daily_order_lines(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    return storage.materialize(
        order_lines(
            build_plan(PlanningInputs.load(spark, data_dir).on_days([run_date]))
        )
    )


def write_supplier_json(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 12, 2),
    folder: str | None = None,
) -> DataFrame:
    """Write the JSON orders for ``run_date`` and read back their items. ``folder`` defaults to a scratch directory."""
    folder = folder or storage.scratch_folder(spark, "json-orders")
    lines_df = _materialize_daily_order_lines(spark, data_dir, run_date)
    write_named_files(
        build_json_fragments(
            lines_df, build_headers_with_paths(lines_df), datetime.now()
        ),
        folder,
    )
    return read_json_orders(spark, folder).filter(F.col("order_date") == run_date)


def write_supplier_csv(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 12, 2),
    folder: str | None = None,
) -> DataFrame:
    """Write the CSV orders for ``run_date`` and return their records. ``folder`` defaults to a scratch directory."""
    lines_df = _materialize_daily_order_lines(spark, data_dir, run_date)
    records_df = build_csv_fragments(lines_df, build_headers_with_paths(lines_df))
    write_named_files(records_df, folder or storage.scratch_folder(spark, "csv-orders"))
    return records_df.select(
        "supplier_id",
        F.row_number()
        .over(Window.partitionBy("file_path").orderBy("position"))
        .alias("record_no"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        F.left("text", F.length("text") - 2).alias("record_text"),
    )
