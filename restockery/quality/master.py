"""Primary key, foreign key and length constraint checks for the master data."""

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.operators.frames import skew_join, union_by_name
from restockery.schemas import INPUT_TABLES, MASTER_TABLES, MAX_LENGTHS
from restockery.sources.tables import read_table

MASTER_KEYS = {
    "products": ("sku_id",),
    "suppliers": ("supplier_id",),
    "product_supplier": ("sku_id", "supplier_id"),
    "safety_stock": ("sku_id", "warehouse_id"),
}

# Foreign key column -> (parent table, rule violated when the ID is missing from the parent).
_FOREIGN_KEYS = {
    "sku_id": ("products", "ORPHAN_SKU"),
    "supplier_id": ("suppliers", "ORPHAN_SUPPLIER"),
}


def exceeds_max_length(df: DataFrame) -> Column:
    """Return a condition that is true when any string in the row exceeds its column's maximum length."""
    return reduce(
        or_,
        [
            F.length(name) > MAX_LENGTHS[name]
            for name in df.columns
            if name in MAX_LENGTHS
        ],
    )


def with_orphan_flag(
    df: DataFrame, parent_df: DataFrame, id_column: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true when the row's ID is missing from ``parent_df``. Null IDs are not orphans."""
    parent_ids = (
        parent_df.select(id_column).distinct().withColumn(flag_column, F.lit(False))
    )
    return skew_join(df, parent_ids, id_column, "left").withColumn(
        flag_column, F.coalesce(flag_column, F.col(id_column).isNotNull())
    )


def _find_table_violations(
    table_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one table's violations. Rows are aggregated by key first, so a duplicated key is one row in each join."""
    key_columns = MASTER_KEYS[table_name]
    key_counts = (
        tables[table_name]
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("held"),
            F.count_if(exceeds_max_length(tables[table_name])).alias("long"),
        )
    )
    row_count = F.col("held")
    key_not_null = reduce(and_, [F.col(column).isNotNull() for column in key_columns])
    violation_counts = {
        "TOO_LONG": F.col("long"),
        "DUPLICATE_KEY": F.when(key_not_null & (row_count > 1), row_count),
    }
    for column, (parent_table, rule) in _FOREIGN_KEYS.items():
        if parent_table == table_name:
            violation_counts["NULL_KEY"] = F.when(~key_not_null, row_count)
        elif column in key_columns:
            key_counts = with_orphan_flag(
                key_counts, tables[parent_table], column, rule
            )
            violation_counts[rule] = F.when(F.col(rule), row_count)

    violation_structs = [
        F.struct(F.lit(rule).alias("rule_name"), count.alias("row_count"))
        for rule, count in violation_counts.items()
    ]
    return key_counts.select(
        F.lit(table_name).alias("table_name"),
        *key_columns,
        F.inline(F.array(*violation_structs)),
    ).filter("row_count > 0")


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per master table, violated rule and key value, with the number of violating rows."""
    return union_by_name(
        _find_table_violations(name, tables) for name in MASTER_KEYS
    ).select(
        "table_name", "rule_name", "sku_id", "supplier_id", "warehouse_id", "row_count"
    )


def master_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations the master data would have if the pending feeds were appended without validation."""

    def read_with_feed(name: str) -> DataFrame:
        sources = [
            source for source in (name, f"{name}_feed") if source in INPUT_TABLES
        ]
        return union_by_name(
            read_table(spark, data_dir, source).select(*MASTER_TABLES[name].names)
            for source in sources
        )

    return find_violations({name: read_with_feed(name) for name in MASTER_KEYS})
