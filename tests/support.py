"""Helpers for building small test datasets and comparing results."""

import itertools
import math
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from restockery.schemas import INPUT_TABLES

DAY = "2025-12-02"


def line(sku="A", quantity=1, day=DAY, store="S1", order="O1", time=None):
    return (order, sku, quantity, time, day, store)


def count(sku="A", available=0, reserved=0, day=DAY, warehouse="W1"):
    return (day, warehouse, sku, available, reserved)


def product(sku="A", price="1.00", pack=1, minimum=1, name=None, category="Pantry"):
    return (sku, name, category, price and Decimal(price), pack, minimum, None)


def supplier(supplier_id="V1", name=None):
    return (supplier_id, name, None)


def link(sku="A", supplier_id="V1", lead_time=3, primary=True):
    return (sku, supplier_id, lead_time, primary)


def safety_level(sku="A", units=10, warehouse="W1"):
    return (sku, warehouse, units, None)


def purchase(sku="A", quantity=10, day="2025-11-20", supplier_id="V1", lead_time=3):
    return (supplier_id, sku, day, quantity, lead_time)


def receipt(
    sku="A",
    quantity=10,
    received="2025-11-23",
    ordered="2025-11-20",
    supplier_id="V1",
    warehouse="W1",
):
    return (supplier_id, sku, ordered, received, warehouse, quantity)


def order_file(content, day=DAY, store="S1", name="orders.json"):
    return (f"date={day}/store_id={store}/{name}", 0, content)


def stock_file(*lines, day=DAY, warehouse="W1"):
    return [
        (f"date={day}/stock_{warehouse}.csv", line_number, text)
        for line_number, text in enumerate(lines, 1)
    ]


def sourced_master_data(*skus):
    """Return master data with a product for each SKU and V1 as its primary supplier."""
    return {
        "products": map(product, skus),
        "suppliers": [supplier()],
        "product_supplier": map(link, skus),
    }


def add_rows(folder, name, rows):
    """Append rows to a table as one Parquet file, generating the leading surrogate key if omitted."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    rows = [
        row if len(row) == len(schema) else (row_id, *row)
        for row_id, row in enumerate(rows, 1)
    ]
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(arrow_table, table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def create_data_folder(folder, **tables):
    """Create a data folder with the given rows and return its path. All other input tables are empty."""
    assert tables.keys() <= INPUT_TABLES.keys()
    for name in INPUT_TABLES:
        add_rows(folder, name, tables.get(name, []))
    return str(folder)


def read_table_rows(data_dir, name):
    """Read an input table as a list of tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_delivery_files(data_dir, inbox):
    """Write a data folder's raw files under ``orders`` and ``stock``, skipping paths that are already directories."""
    files = {
        f"orders/{path}": content
        for path, _, content in read_table_rows(data_dir, "order_files")
    }
    for path, _, text in sorted(read_table_rows(data_dir, "stock_file_lines")):
        files[f"stock/{path}"] = files.get(f"stock/{path}", "") + text + "\n"
    for path, content in sorted(files.items(), reverse=True):
        Path(inbox, path).parent.mkdir(parents=True, exist_ok=True)
        if not Path(inbox, path).is_dir():
            Path(inbox, path).write_bytes(content.encode())
    return str(inbox)


def get_parquet_mtimes(folder):
    """Return the modification time of every Parquet file under a folder, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def to_multiset(*rows):
    return Counter(rows)


@contextmanager
def settings(spark, **values):
    """Temporarily override ``spark.sql`` options. ``__`` in an option name is replaced with a dot."""
    values = {
        "spark.sql." + name.replace("__", "."): value for name, value in values.items()
    }
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(target, name, call=1, after=False):
    """Inject and expect a job failure just before (or ``after``) invocation number ``call`` of a function or method."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped("stopped by the test")

    with mock.patch.object(target, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _sort_rows(table):
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: repr([row[name] for name in non_float_columns]),
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    expected_dtypes = [
        (field.name, from_arrow_type(field.type, True).simpleString())
        for field in expected.schema
    ]
    assert df.dtypes == expected_dtypes
    actual_rows = _sort_rows(df.toArrow())
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows)
