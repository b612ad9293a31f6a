"""Brute-force reference implementations of the file ingestion rules in plain Python, used to verify the Spark jobs."""

import csv
import json
import re
from datetime import date

from tests.support import read_table_rows

HEADER = "snapshot_date,warehouse_id,sku_id,available_stock,reserved_stock"
INVALID = object()


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def parse_date(text):
    try:
        day = date.fromisoformat(text)
    except ValueError:
        return None
    return day if day.isoformat() == text else None


def parse_int(text):
    if text and re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def _parse_order_fields(record):
    def get_string(name):
        value = record.get(name)
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    return (
        get_string("order_id"),
        get_string("sku_id"),
        parse_int(get_string("quantity")),
        get_string("order_timestamp"),
    )


def order_files(data_dir):
    """Yield (day, store, is_array, records) for each file with a valid partition path. Malformed records are None."""
    for path, _, content in read_table_rows(data_dir, "order_files"):
        match = re.fullmatch(r"date=([^/]+)/store_id=([^/]+)/orders\.json", path)
        if not match or not parse_date(match[1]):
            continue
        is_array = content.lstrip().startswith("[")
        if is_array:
            values = parse_strict_json(content)
            if values is INVALID or not all(
                isinstance(value, dict) for value in values
            ):
                values = [INVALID]
        else:
            values = [
                parse_strict_json(line) for line in content.split("\n") if line.strip()
            ]
        records = [
            _parse_order_fields(value) if isinstance(value, dict) else None
            for value in values
        ]
        yield parse_date(match[1]), match[2], is_array, records


def expected_landed_order_files(data_dir):
    """Yield the expected (day, store, status, added records) for each order file."""
    existing_partitions = {
        (day, store) for *_, day, store in read_table_rows(data_dir, "orders_raw")
    }
    for day, store, _, records in order_files(data_dir):
        if (str(day), store) in existing_partitions:
            yield day, store, "PRESENT", []
        elif None in records:
            yield day, store, "REJECTED", []
        else:
            yield day, store, "LANDED" if records else "EMPTY", records


def landed_orders(data_dir):
    """Return the rows that landing appends to ``orders_raw``."""
    return [
        (*record, str(day), store)
        for day, store, _, records in expected_landed_order_files(data_dir)
        for record in records
    ]


def stock_lines(data_dir):
    """Yield (path, line number, fields) for each CSV line, skipping headers and empty lines."""
    for path, line_number, line in read_table_rows(data_dir, "stock_file_lines"):
        if line_number > 1 and line:
            yield path, line_number, [
                field or None for field in next(csv.reader([line]))
            ]


def pad_to_five_fields(fields):
    return (fields + [None] * 5)[:5]


def parse_stock_row(fields):
    day, warehouse, sku, available, reserved = pad_to_five_fields(fields)
    return day, warehouse, sku, parse_int(available), parse_int(reserved)


def expected_landed_stock_files(data_dir):
    """Yield (path, status, added rows, quarantined line count) for each file with a valid partition path."""
    rows = read_table_rows(data_dir, "stock_file_lines")
    lines = list(stock_lines(data_dir))
    for path in {path for path, _, _ in rows}:
        match = re.fullmatch(r"date=([^/]+)/stock_[^/]*\.csv", path)
        if match and parse_date(match[1]):
            header_ok = (path, 1, HEADER) in rows
            records = [fields for line_path, _, fields in lines if line_path == path]
            added_rows = [
                parse_stock_row(fields)
                for fields in records
                if header_ok and len(fields) == 5 and fields[0] == match[1]
            ]
            yield path, "LANDED" if header_ok else "REJECTED", added_rows, len(
                records
            ) - len(added_rows)


def landed_stock(data_dir):
    """Return the rows that landing appends to ``stock_raw``."""
    return [
        row
        for _, _, added_rows, _ in expected_landed_stock_files(data_dir)
        for row in added_rows
    ]


def expected_tables_after_landing(data_dir, first="", last="9"):
    """Return the expected planning tables after landing the files dated ``first`` to ``last``, inclusive."""
    table_names = (
        "orders_raw",
        "stock_raw",
        "products",
        "suppliers",
        "product_supplier",
        "safety_stock",
    )
    tables = {name: read_table_rows(data_dir, name) for name in table_names}
    tables["orders_raw"] += [
        row for row in landed_orders(data_dir) if first <= row[4] <= last
    ]
    tables["stock_raw"] += [
        row for row in landed_stock(data_dir) if first <= row[0] <= last
    ]
    return tables
