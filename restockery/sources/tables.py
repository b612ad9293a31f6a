"""Read input tables from a data directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restockery.schemas import DAY_COLUMNS, INPUT_TABLES


class Period(NamedTuple):
    """An inclusive range of business dates."""

    first: date = date.min
    last: date = date.max


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Read an input table, using its declared schema unless ``schema`` is given.

    ``period`` filters order lines and stock rows on their raw date column, so the predicate is pushed down to the scan.
    """
    df = spark.read.schema(schema or INPUT_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    if period and table_name in DAY_COLUMNS:
        return df.filter(
            F.col(DAY_COLUMNS[table_name]).between(*map(date.isoformat, period))
        )
    return df


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str, period: Period | None = None
) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [
        read_table(spark, data_dir, table_name, period=period)
        for table_name in table_names
    ]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream that also picks up files added later."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path, but accepts a glob that matches a file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
