"""Load feeds into the master tables, enforcing primary key, foreign key and length constraints.

Both jobs read the master from one location and write the result to a different folder. All tables are written
to a hidden staging directory before being moved into place, so an interrupted job can safely be rerun.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery import storage
from restockery.functions.text import time_literal
from restockery.operators.frames import (
    conform_to_schema,
    empty_dataframe,
    skew_join,
    union_by_name,
)
from restockery.operators.ranking import with_running_totals
from restockery.quality.master import exceeds_max_length, with_orphan_flag
from restockery.schemas import INPUT_TABLES, MASTER_TABLES, STORED_MASTER_TABLES
from restockery.session import run_concurrently
from restockery.sources.master import MasterSource, ParquetMasterSource
from restockery.sources.tables import read_table, read_tables, table_path
from restockery.storage import materialize, scratch_folder

_LOADED_FILTER = "verdict = 'LOADED'"
_PRODUCT_ATTRIBUTES = [
    name for name in MASTER_TABLES["products"].names if name != "sku_id"
]


def _key_or_length_error(feed: DataFrame, key_col: str) -> Column:
    return F.when(F.col(key_col).isNull(), "NULL_KEY").when(
        exceeds_max_length(feed), "TOO_LONG"
    )


def _with_verdict(
    feed: DataFrame, error: Column, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``verdict``: the row's ``error`` if any, LOADED for the first valid row of a new key, else DUPLICATE.

    Keys containing a null never match in the join, so they are never flagged as duplicates.
    """
    all_keys = union_by_name(
        [
            feed.filter(error.isNull()).select(
                *key_cols, "feed_id", F.lit(False).alias("stored")
            ),
            existing.select(*key_cols, F.lit(True).alias("stored")),
        ]
    )
    key_stats = all_keys.groupBy(*key_cols).agg(
        F.min("feed_id").alias("first_id"), F.bool_or("stored").alias("stored")
    )
    is_duplicate = F.col("stored") | (F.col("feed_id") > F.col("first_id"))
    verdict = F.coalesce(error, F.when(is_duplicate, "DUPLICATE").otherwise("LOADED"))
    return skew_join(feed, key_stats, list(key_cols), "left").select(
        *feed.columns, verdict.alias("verdict")
    )


def validate_entities(feed: DataFrame, existing: DataFrame, key_col: str) -> DataFrame:
    """Add a ``verdict`` column to a product or supplier feed: NULL_KEY, TOO_LONG, DUPLICATE or LOADED."""
    return _with_verdict(feed, _key_or_length_error(feed, key_col), existing, [key_col])


def validate_links(
    feed: DataFrame, existing: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column to the product-supplier link feed: TOO_LONG, ORPHAN, DUPLICATE or LOADED."""
    flagged = with_orphan_flag(feed, products, "sku_id", "no_product")
    flagged = with_orphan_flag(flagged, suppliers, "supplier_id", "no_supplier")
    error = F.when(exceeds_max_length(feed), "TOO_LONG").when(
        F.col("no_product") | F.col("no_supplier"), "ORPHAN"
    )
    return _with_verdict(flagged, error, existing, ["sku_id", "supplier_id"]).drop(
        "no_product", "no_supplier"
    )


def _build_new_links(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign ids to loaded links in feed order, after the max existing id. ``is_primary`` defaults to false."""
    max_id = existing.agg(F.max("id")).first()[0] or 0
    numbered = with_running_totals(
        validated.filter(_LOADED_FILTER), [], [F.asc("feed_id")], number=F.lit(1)
    )
    return numbered.withColumn("id", F.col("number") + max_id).fillna(
        {"is_primary": False}
    )


def _write_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Stage all tables, then move them into place. Previous versions are archived in ``_superseded``."""
    run_id = f"{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{output_dir}/_staged/{run_id}"
    archive_dir = f"{output_dir}/_superseded/{run_id}"
    run_concurrently(
        spark,
        *[
            partial(df.write.parquet, table_path(staging_dir, name))
            for name, df in tables.items()
        ],
    )
    for name in tables:
        if storage.exists(spark, table_path(output_dir, name)):
            storage.move(
                spark, table_path(output_dir, name), table_path(archive_dir, name)
            )
        storage.move(spark, table_path(staging_dir, name), table_path(output_dir, name))


def _resolve_output_dir(
    spark: SparkSession, source: MasterSource, output_dir: str | None
) -> str:
    """Return the output folder. It must differ from the source folder so that reruns read the same master."""
    if output_dir and isinstance(source, ParquetMasterSource):
        if storage.qualify_path(spark, source.folder) == storage.qualify_path(
            spark, output_dir
        ):
            raise FileExistsError(
                f"The new master needs another folder than the one it is read from: {output_dir}"
            )
    return output_dir or scratch_folder(spark, "master")


def _read_with_stored_schema(
    spark: SparkSession, source: MasterSource, table: str
) -> DataFrame:
    """Read a table with all columns of its stored schema, generating surrogate ids if the source has none."""
    df, schema = source.read(spark, table), STORED_MASTER_TABLES[table]
    if "id" in schema.names and "id" not in df.columns:
        df = with_running_totals(
            df, [], [F.asc(name) for name in df.columns], id=F.lit(1)
        )
    return union_by_name([empty_dataframe(spark, schema), df])


def load_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
    source: MasterSource | None = None,
) -> DataFrame:
    """Append the three feeds in ``data_dir`` to the master tables and return each feed row's verdict.

    The master is read from ``source``, or from ``data_dir`` by default. Existing rows are never updated.
    Links are loaded last so that they can reference products and suppliers from the same run. All four
    tables are written to ``output_dir`` (a scratch folder by default) in the layout that
    ``ParquetMasterSource`` reads, with rejected rows under ``quarantine``.
    """
    source = source or ParquetMasterSource(data_dir)
    output_dir = _resolve_output_dir(spark, source, output_dir)
    created_at = time_literal(loaded_at or datetime.now())

    def load_entities(
        existing: DataFrame, feed_name: str, key_col: str
    ) -> tuple[DataFrame, DataFrame]:
        validated = materialize(
            validate_entities(read_table(spark, data_dir, feed_name), existing, key_col)
        )
        loaded = validated.filter(_LOADED_FILTER).withColumn("created_at", created_at)
        return (
            existing.unionByName(conform_to_schema(loaded, existing.schema)),
            validated,
        )

    products, suppliers, links, safety_stock = (
        _read_with_stored_schema(spark, source, name) for name in MASTER_TABLES
    )
    link_feed = read_table(spark, data_dir, "product_supplier_feed")
    (products, validated_products), (suppliers, validated_suppliers) = run_concurrently(
        spark,
        partial(load_entities, products, "products_feed", "sku_id"),
        partial(load_entities, suppliers, "suppliers_feed", "supplier_id"),
    )
    validated_links = materialize(validate_links(link_feed, links, products, suppliers))
    links = links.unionByName(
        conform_to_schema(_build_new_links(validated_links, links), links.schema)
    )

    tables = {"products": products, "suppliers": suppliers, "product_supplier": links}
    validated = dict(
        zip(tables, (validated_products, validated_suppliers, validated_links))
    )
    rejected = {
        f"quarantine/{name}": df.filter(f"NOT {_LOADED_FILTER}")
        for name, df in validated.items()
    }
    _write_tables(spark, output_dir, tables | rejected | {"safety_stock": safety_stock})

    is_loaded_link = (F.col("table_name") == "product_supplier") & F.expr(
        _LOADED_FILTER
    )
    return union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in validated.items()
    ).select(
        "table_name",
        "feed_id",
        "verdict",
        F.when(is_loaded_link, F.coalesce("is_primary", F.lit(False))).alias(
            "is_primary"
        ),
    )


def upsert_products(
    products: DataFrame, feed: DataFrame, merged_at: datetime
) -> DataFrame:
    """Upsert the latest feed row for each SKU into the product master and add a ``change_type`` column.

    A feed row overwrites all attributes, even with nulls. Existing products keep their ``created_at``.
    """
    attributes = F.struct(*_PRODUCT_ATTRIBUTES)
    existing = products.select("sku_id", attributes.alias("old"), "created_at")
    latest = feed.groupBy("sku_id").agg(F.max_by(attributes, "feed_id").alias("new"))
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "INSERTED")
        .when(new != old, "UPDATED")
        .otherwise("UNCHANGED")
    )
    return existing.join(latest, "sku_id", "full").select(
        "sku_id",
        *[F.coalesce(new, old)[name].alias(name) for name in _PRODUCT_ATTRIBUTES],
        F.when(old.isNull(), time_literal(merged_at))
        .otherwise(F.col("created_at"))
        .alias("created_at"),
        change_type.alias("change_type"),
    )


def merge_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merged_at: datetime | None = None,
) -> DataFrame:
    """Merge the product feed into the product master and return the result with each product's ``change_type``.

    Feed rows with a null key or text over the length limit are written to ``quarantine`` in ``output_dir``
    (a scratch folder by default). Products are never deleted.
    """
    products, feed = read_tables(spark, data_dir, "products", "products_feed")
    validated = feed.withColumn("verdict", _key_or_length_error(feed, "sku_id"))
    merged = materialize(
        upsert_products(
            products, validated.filter("verdict IS NULL"), merged_at or datetime.now()
        )
    )
    tables = {
        "products": conform_to_schema(merged, INPUT_TABLES["products"]),
        "quarantine/products": validated.filter("verdict IS NOT NULL"),
    }
    _write_tables(
        spark,
        _resolve_output_dir(spark, ParquetMasterSource(data_dir), output_dir),
        tables,
    )
    return merged.drop("created_at")
