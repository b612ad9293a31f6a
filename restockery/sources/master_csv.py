"""CSV import and export for master tables, each stored as a file or directory named ``<table>.csv``."""

from pyspark.sql import DataFrame, SparkSession

from restockery.schemas import MASTER_TABLES

# Standard CSV: quotes are escaped by doubling, values may span lines and whitespace is preserved. With
# `enforceSchema` off, a header that differs from the schema fails the read instead of shifting columns.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def read_master_csv(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a master table using its declared schema. Both nulls and empty strings are read as null."""
    reader = spark.read.schema(MASTER_TABLES[table]).options(
        **CSV_OPTIONS, mode="FAILFAST"
    )
    return reader.csv(f"{input_dir}/{table}.csv")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory in the CSV dialect that the readers expect."""
    df.write.options(**CSV_OPTIONS, emptyValue="").csv(path)


def write_master_csv(df: DataFrame, output_dir: str, table: str) -> None:
    """Export a master table, excluding surrogate keys and load timestamps."""
    write_csv(df.select(*MASTER_TABLES[table].names), f"{output_dir}/{table}.csv")
