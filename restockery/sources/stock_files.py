"""Read warehouse stock snapshots, delivered as ``date=D/stock_W.csv`` with one header line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.csv_text import split_csv_line, get_csv_field
from restockery.functions.text import is_non_empty, plain_int, real_date
from restockery.operators.frames import with_column_evaluated_once
from restockery.schemas import STOCK_RAW
from restockery.sources.tables import read_table
from restockery.sources.text_files import read_numbered_lines

STOCK_HEADER = ",".join(STOCK_RAW.names)
_STOCK_FILE_PATTERN = r"\Adate=([^/]+)/stock_[^/]*\.csv\z"


def extract_snapshot_date(file_path: Column) -> Column:
    """Extract the snapshot date from a file path, or null if the path does not match the expected layout."""
    return real_date(F.regexp_extract(file_path, _STOCK_FILE_PATTERN, 1))


def parse_raw_fields(lines_df: DataFrame) -> DataFrame:
    """Parse the first five CSV fields into string columns by position, skipping the header and empty lines."""
    data_df = lines_df.filter((F.col("line_no") > 1) & is_non_empty("line_text"))
    fields = {
        name: get_csv_field(F.col("cells"), position)
        for position, name in enumerate(STOCK_RAW.names)
    }
    return (
        with_column_evaluated_once(data_df, "cells", split_csv_line(F.col("line_text")))
        .withColumns(fields)
        .drop("cells")
    )


def parse_stock_lines(lines_df: DataFrame) -> DataFrame:
    """Apply ``parse_raw_fields`` and cast the quantities. Invalid quantities become null; other fields are kept."""
    return parse_raw_fields(lines_df).withColumns(
        {name: plain_int(F.col(name)) for name in ("available_stock", "reserved_stock")}
    )


def read_stock_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read stock rows from all CSV files in a directory tree partitioned by ``date=D``."""
    return parse_stock_lines(read_numbered_lines(spark, root, names="*.csv")).select(
        "file_path", *STOCK_RAW.names
    )


def scan_stock_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots with external table semantics: skip one header line and map columns by position."""
    return parse_stock_lines(read_table(spark, data_dir, "stock_file_lines")).select(
        "file_path", *STOCK_RAW.names
    )
