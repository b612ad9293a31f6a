"""Supplier selection and ordering terms for each product.

Master tables grow with the product catalogue, so none has a broadcast hint. Spark broadcasts a join
side automatically if its measured size is below the threshold, and shuffles it otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.functions.text import is_non_empty
from restockery.operators.frames import skew_join
from restockery.policy import DEFAULT_POLICY, Policy
from restockery.sources.tables import read_tables

_SOURCING_TABLES = ("products", "product_supplier", "suppliers")


def get_valid_supplier_links(links: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return all links, primary or not, from a non-null SKU to an existing supplier, with the supplier's name.

    Supplier ids are already unique, but the optimizer only knows that after deduplication. Otherwise it
    estimates this join's size as a Cartesian product and prefers to broadcast the demand table.
    """
    supplier_names = suppliers.select("supplier_id", "supplier_name").dropDuplicates(
        ["supplier_id"]
    )
    return skew_join(
        links.filter(F.col("sku_id").isNotNull()), supplier_names, "supplier_id"
    )


def join_primary_suppliers(
    products: DataFrame, links: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return one row per primary link between an existing product and supplier, without applying defaults."""
    return get_valid_supplier_links(links.filter("is_primary"), suppliers).join(
        products, "sku_id"
    )


def with_default_terms(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fill null pack sizes, minimum order quantities and lead times from the policy. Price has no default."""
    return df.fillna(
        {
            "pack_size": policy.pack_size,
            "min_order_quantity": policy.min_order_quantity,
            "lead_time_days": policy.lead_time_days,
        }
    )


def resolve_ordering_terms(
    products: DataFrame,
    links: DataFrame,
    suppliers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per product with its selected supplier (null if it has none) and ordering terms.

    Among multiple primary suppliers, the highest id is selected; ``primary_links`` counts the candidates.
    Pack size is clamped to a minimum of 1.
    """
    selected_suppliers = (
        get_valid_supplier_links(links.filter("is_primary"), suppliers)
        .groupBy("sku_id")
        .agg(
            F.max(F.struct("supplier_id", "lead_time_days", "supplier_name")).alias(
                "link"
            ),
            F.count("*").alias("primary_links"),
        )
        .select("sku_id", "link.*", "primary_links")
    )
    catalogue = products.filter(is_non_empty("sku_id")).select(
        "sku_id", "product_name", "unit_price", "pack_size", "min_order_quantity"
    )
    terms = with_default_terms(
        catalogue.join(selected_suppliers, "sku_id", "left"), policy
    )
    return terms.fillna({"primary_links": 0}).withColumn(
        "pack_size", F.greatest("pack_size", F.lit(1))
    )


def products_with_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orderable products with each primary supplier and its ordering terms, with defaults applied."""
    return with_default_terms(
        join_primary_suppliers(*read_tables(spark, data_dir, *_SOURCING_TABLES))
    ).select(
        "sku_id",
        "supplier_id",
        "product_name",
        "unit_price",
        "pack_size",
        "min_order_quantity",
        "lead_time_days",
        "supplier_name",
    )


def primary_supplier_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's primary suppliers and lead times without defaults, to expose missing master data."""
    return join_primary_suppliers(
        *read_tables(spark, data_dir, *_SOURCING_TABLES)
    ).select("sku_id", "supplier_id", "product_name", "supplier_name", "lead_time_days")


def product_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordering terms of each primary link with defaults applied, flagging the defaulted values."""
    term_columns = ("pack_size", "min_order_quantity", "lead_time_days")
    defaulted_flags = [
        F.col(name).isNull().alias(f"{name}_defaulted") for name in term_columns
    ]
    primary_links = join_primary_suppliers(
        *read_tables(spark, data_dir, *_SOURCING_TABLES)
    )
    return with_default_terms(
        primary_links.select("sku_id", "supplier_id", *term_columns, *defaulted_flags)
    )
