"""Schema validation and reconciliation of the result tables, using only the stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restockery.functions.aggregates import total
from restockery.operators.frames import union_by_name
from restockery.sinks.keyed_table import KeyedTable
from restockery.sinks.results import ResultStore


class ResultSchemaError(RuntimeError):
    """Raised when result tables are missing or do not match their declared schemas. ``problems`` lists every error."""

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems


def _find_table_schema_errors(table: KeyedTable) -> set[str]:
    if not table.exists():
        return {"the table is missing"}
    declared_types = {
        field.name: field.dataType.simpleString() for field in table.schema
    }
    errors = set()
    for schema in table.stored_schemas():
        stored_types = {field.name: field.dataType.simpleString() for field in schema}
        errors |= {
            f"column {name} is missing"
            for name in declared_types.keys() - stored_types.keys()
        }
        errors |= {
            f"column {name} is not declared"
            for name in stored_types.keys() - declared_types.keys()
        }
        errors |= {
            f"column {name} is {stored_types[name]}, not {declared_types[name]}"
            for name in declared_types.keys() & stored_types.keys()
            if stored_types[name] != declared_types[name]
        }
    return errors


def find_schema_errors(results: ResultStore) -> list[str]:
    """List missing result tables and any stored columns or types that differ from the declared schema."""
    tables = {
        "supplier_orders": results.supplier_orders,
        "demand_calculations": results.demand_calculations,
        "exceptions": results.exceptions,
    }
    return [
        f"{name}: {error}"
        for name, table in tables.items()
        for error in sorted(_find_table_schema_errors(table))
    ]


def reconcile(orders: DataFrame, audit: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Count each day's rows and the SKUs whose ordered and audited quantities differ. A missing row counts as 0."""
    ordered = orders.selectExpr(
        "order_date AS business_date",
        "sku_id",
        "true AS is_order",
        "quantity AS ordered",
    )
    audited = audit.selectExpr(
        "calculation_date AS business_date",
        "sku_id",
        "false AS is_order",
        "final_order_quantity AS audited",
    )
    per_sku = (
        union_by_name([ordered, audited])
        .groupBy("sku_id", "business_date")
        .agg(
            F.count_if("is_order").alias("order_rows"),
            F.count_if(~F.col("is_order")).alias("audit_rows"),
            (total("ordered") != total("audited"))
            .cast("long")
            .alias("mismatched_skus"),
        )
    )
    count_columns = ("order_rows", "audit_rows", "exception_rows", "mismatched_skus")
    return (
        union_by_name(
            [
                per_sku,
                exceptions.selectExpr(
                    "exception_date AS business_date", "1 AS exception_rows"
                ),
            ]
        )
        .groupBy("business_date")
        .agg(*[total(name).alias(name) for name in count_columns])
        .withColumn("integrity", F.col("mismatched_skus") == 0)
    )


def check_results(results: ResultStore) -> DataFrame:
    """Reconcile the stored tables, raising ``ResultSchemaError`` if any is missing or has the wrong schema."""
    if errors := find_schema_errors(results):
        raise ResultSchemaError(errors)
    return reconcile(
        results.supplier_orders.read(),
        results.demand_calculations.read(),
        results.exceptions.read(),
    )
