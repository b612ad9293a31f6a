"""Tests for parsing and validating store JSON files and warehouse CSV files."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from restockery.quality.deliveries import (
    landing_inventory,
    malformed_json_lines,
    misaligned_stock,
    redelivered_orders,
)
from restockery.sources.stock_files import scan_stock_csv
from restockery.sources.text_files import read_numbered_lines
from tests import brute_force
from tests.support import (
    to_multiset,
    create_data_folder,
    order_file,
    collect_rows,
    settings,
    read_table_rows,
)


@pytest.fixture(scope="module")
def mangled_dir(tmp_path_factory):
    """Create fuzzed order files with up to two characters deleted, duplicated or replaced with JSON punctuation."""
    rng = random.Random(1)
    record = {
        "order_id": "O\\1",
        "sku_id": 'é"',
        "quantity": 12,
        "note": {"tags": [True, None, -1.5]},
    }

    def corrupt_text(text):
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(text))
            text = (
                text[:index]
                + rng.choice(["", text[index] * 2, *"{}[],:\"\\'0- \t\r\n/"])
                + text[index + 1 :]
            )
        return text

    contents = [
        corrupt_text(json.dumps(rng.choice([record, [record, {}]]), ensure_ascii=False))
        for _ in range(3000)
    ]
    files = [
        order_file(content, store=f"S{store_number}")
        for store_number, content in enumerate(contents)
    ]
    return create_data_folder(tmp_path_factory.mktemp("mangled"), order_files=files)


@pytest.fixture(params=["small_dir", "awkward_dir", "mangled_dir"])
def json_dir(request):
    return request.getfixturevalue(request.param)


def expected_order_lines(data_dir, layouts):
    return to_multiset(
        *[
            (day, store, *(record or [None] * 4), record is None)
            for day, store, is_array, records in brute_force.order_files(data_dir)
            if is_array in layouts
            for record in records
        ]
    )


def expected_stock_rows(data_dir):
    return to_multiset(
        *[
            (path, *brute_force.parse_stock_row(fields))
            for path, _, fields in brute_force.stock_lines(data_dir)
        ]
    )


def test_reports_first_malformed_line_per_file(spark, json_dir):
    expected = []
    for path, _, content in read_table_rows(json_dir, "order_files"):
        lines = content.removesuffix("\n").split("\n") if content else []
        malformed_line_numbers = [
            line_number
            for line_number, text in enumerate(lines, 1)
            if brute_force.parse_strict_json(text) is brute_force.INVALID
        ]
        if path.endswith(".json"):
            expected.append(
                (
                    path,
                    len(lines),
                    len(malformed_line_numbers),
                    min(malformed_line_numbers, default=None),
                )
            )
    assert collect_rows(malformed_json_lines(spark, json_dir)) == to_multiset(*expected)


def test_maps_stock_columns_by_position(spark, any_dir):
    assert collect_rows(scan_stock_csv(spark, any_dir)) == expected_stock_rows(any_dir)


def test_detects_misaligned_stock_rows(spark, any_dir):
    rows = [
        (path, line_number, *brute_force.pad_to_five_fields(fields))
        for path, line_number, fields in brute_force.stock_lines(any_dir)
    ]
    misaligned_rows = [row for row in rows if (row[-1] or "").startswith("SKU")]
    assert misaligned_rows and collect_rows(
        misaligned_stock(spark, any_dir)
    ) == to_multiset(*misaligned_rows)


def test_reconciles_redelivered_orders_with_lake(spark, any_dir):
    lake_orders, expected = defaultdict(Counter), []
    for *fields, day, store in read_table_rows(any_dir, "orders_raw"):
        lake_orders[day, store][tuple(fields)] += 1
    for day, store, _, records in brute_force.order_files(any_dir):
        incoming = Counter(filter(None, records))
        existing = lake_orders[str(day), store]
        if incoming and existing:
            expected.append(
                (
                    day,
                    store,
                    incoming.total(),
                    existing.total(),
                    (incoming - existing).total(),
                    (existing - incoming).total(),
                )
            )
    assert expected and collect_rows(redelivered_orders(spark, any_dir)) == to_multiset(
        *expected
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        Path(tmp_path, name).write_text(
            "".join(f"{line_number}\r\n" for line_number in range(1, 3001))
        )
    with settings(spark, files__maxPartitionBytes="2000"):
        lines = collect_rows(read_numbered_lines(spark, str(tmp_path)))
    assert lines == to_multiset(
        *[
            (name, line_number, str(line_number))
            for name in ("a.csv", "b.csv")
            for line_number in range(1, 3001)
        ]
    )
