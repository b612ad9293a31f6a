"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from restockery.functions.text import real_date

_COALESCE_MAX_PARTITIONS = 2**24


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few control records, with size statistics available to the optimizer."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    df: DataFrame,
    aggregated: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed on the join key, to a DataFrame already ``aggregated`` by that key.

    Adaptive query execution splits skewed partitions only when both sides come directly from a
    shuffle, but the join would reuse the aggregate's partitioning. A no-op coalesce discards
    that partitioning. An aggregate that is small at runtime is still broadcast.
    """
    return df.join(aggregated.coalesce(_COALESCE_MAX_PARTITIONS), on, how)


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column without re-evaluating its expensive expression in downstream filters.

    Predicate pushdown would inline the expression into each filter. Exploding a single-element
    array gives the same rows and stops filters on the result from being pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def with_valid_date(df: DataFrame, name: str, raw_date: Column) -> DataFrame:
    """Parse ``raw_date`` into column ``name``, dropping rows where it is not a valid YYYY-MM-DD date."""
    return with_column_evaluated_once(df, name, real_date(raw_date)).where(
        F.col(name).isNotNull()
    )


def on_days(df: DataFrame, date_column: str, days: Iterable[date]) -> DataFrame:
    """Filter to the given days. The predicate is pushed down to the scan for both date and string columns."""
    column_type = df.schema[date_column].dataType.simpleString()
    date_literals = ", ".join(
        f"CAST('{day.isoformat()}' AS {column_type})" for day in days
    )
    return df.where(f"{date_column} IN ({date_literals})" if date_literals else "false")


def collect_distinct_dates(df: DataFrame, date_column: str) -> list[date]:
    """Collect a column's distinct dates in ascending order. The result is bounded by the date range, not the row count."""
    days = df.select(date_column).distinct().select(F.col(date_column).cast("date"))
    return sorted(day for (day,) in days.collect() if day)


def get_date_range(
    df: DataFrame, date_column: str
) -> tuple[date, date] | tuple[None, None]:
    """Return the earliest and latest valid dates in a raw string column."""
    parsed_date = real_date(F.col(date_column))
    return tuple(
        df.select(date_column)
        .distinct()
        .agg(F.min(parsed_date), F.max(parsed_date))
        .first()
    )
