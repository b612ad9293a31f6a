"""Catalog helpers for schemas, external tables, views and partitions. Data files are never modified."""

from collections.abc import Collection, Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restockery import storage
from restockery.operators.cleaning import preview_rows
from restockery.operators.frames import union_by_name

_PARTITIONS_PER_STATEMENT = 500

Partition = tuple[str, ...]


def identifier(name: str) -> str:
    """Quote each part of a dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_sql_properties(values: Mapping[str, str]) -> str:
    return (
        "("
        + ", ".join(
            f"{quote_sql_literal(key)} = {quote_sql_literal(value)}"
            for key, value in values.items()
        )
        + ")"
    )


def ensure_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog schema if it does not exist."""
    location_clause = (
        f"LOCATION {quote_sql_literal(storage.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(name)} {location_clause}")


def create_external_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    source: str = "parquet",
    options: Mapping[str, str] | None = None,
    partitions: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an external table if it does not exist. A partitioned table is empty until partitions are registered."""
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {identifier(table)} ({schema.toDDL()}) USING {source}",
        f"OPTIONS {_format_sql_properties(options)}" if options else "",
        (
            f"PARTITIONED BY ({', '.join(map(identifier, partitions))})"
            if partitions
            else ""
        ),
        f"LOCATION {quote_sql_literal(storage.qualify_path(spark, location))}",
        f"TBLPROPERTIES {_format_sql_properties(properties)}" if properties else "",
    ]
    spark.sql(" ".join(clauses))


def create_or_replace_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a persistent view."""
    spark.sql(f"CREATE OR REPLACE VIEW {identifier(view)} AS {query}")


def get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's properties from the catalog."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {identifier(table)}").collect())


def set_table_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Add or update table properties."""
    spark.sql(
        f"ALTER TABLE {identifier(table)} SET TBLPROPERTIES {_format_sql_properties(properties)}"
    )


def set_partitions(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    locations: Mapping[Partition, str],
    relocated: Collection[Partition] = (),
    within: Collection[str] | None = None,
) -> None:
    """Sync an external table's partitions with ``locations``, adding new ones and dropping stale ones.

    If ``within`` is given, stale partitions are dropped only if their first value is in it.
    Existing partitions keep their location unless they are listed in ``relocated``.
    """

    def format_spec(partition: Partition) -> str:
        values = ", ".join(
            f"{identifier(name)} = {quote_sql_literal(value)}"
            for name, value in zip(columns, partition)
        )
        return f"PARTITION ({values})"

    partition_rows = spark.sql(f"SHOW PARTITIONS {identifier(table)}").collect()
    existing = {
        tuple(unquote(part.partition("=")[2]) for part in text.split("/"))
        for (text,) in partition_rows
    }
    stale = [
        partition
        for partition in existing - locations.keys()
        if within is None or partition[0] in within
    ]
    if stale and spark.catalog.getTable(identifier(table)).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is a managed table, so dropping a partition would delete its files."
        )
    alter_table = f"ALTER TABLE {identifier(table)}"
    for batch in batched(locations.keys() - existing, _PARTITIONS_PER_STATEMENT):
        spark.sql(
            f"{alter_table} ADD {' '.join(f'{format_spec(partition)} LOCATION {quote_sql_literal(locations[partition])}' for partition in batch)}"
        )
    for partition in existing.intersection(relocated):
        spark.sql(
            f"{alter_table} {format_spec(partition)} SET LOCATION {quote_sql_literal(locations[partition])}"
        )
    for batch in batched(stale, _PARTITIONS_PER_STATEMENT):
        spark.sql(f"{alter_table} DROP {', '.join(map(format_spec, batch))}")
    spark.catalog.refreshTable(identifier(table))


def sync_day_partitions(spark: SparkSession, table: str) -> None:
    """Register new date partitions and drop those whose directory no longer exists. Data files are not modified."""
    spark.sql(f"MSCK REPAIR TABLE {identifier(table)} SYNC PARTITIONS")


def count_rows_per_partition(spark: SparkSession, table: str) -> DataFrame:
    """Return the row count of each date partition registered in the catalog, including empty ones."""
    df = spark.table(table)
    day_column = df.columns[-1]
    partitions_df = spark.sql(f"SHOW PARTITIONS {identifier(table)}").select(
        F.substring_index("partition", "=", -1).alias(day_column)
    )
    return partitions_df.join(
        df.groupBy(day_column).count(), day_column, "left"
    ).select(
        F.lit(table.rpartition(".")[2]).alias("table_name"),
        F.col(day_column).try_cast("date").alias("partition_date"),
        F.coalesce("count", F.lit(0)).alias("row_count"),
    )


def describe_shape(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Return a one-row summary of the row count, columns and count of ``predicate`` matches, using a single scan."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(",".join(sorted(df.columns))).alias("column_names"),
        (F.lit(None) if predicate is None else F.count_if(predicate))
        .cast("long")
        .alias("probe_count"),
    )


def describe_schema(
    spark: SparkSession,
    schema_name: str,
    predicates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """List the tables and views in a catalog schema, each with its ``describe_shape`` summary."""
    return union_by_name(
        describe_shape(
            spark.table(f"{schema_name}.{table.name}"),
            (predicates or {}).get(table.name),
        ).select(
            F.lit(table.name).alias("object_name"),
            F.lit("VIEW" if table.tableType == "VIEW" else "TABLE").alias(
                "object_type"
            ),
            "*",
        )
        for table in spark.catalog.listTables(schema_name)
        if not table.isTemporary
    )


def preview_table(
    spark: SparkSession,
    table: str,
    count: int = 3,
    where: Column | str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``count`` rows of a catalog table or view, optionally filtered."""
    return preview_rows(spark.table(table), count, where, columns)
