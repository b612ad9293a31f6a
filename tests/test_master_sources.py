"""Tests for master data sources and the raw file catalog."""

import csv
import json
import uuid

import pytest
from restockery.schemas import MASTER_TABLES, ORDERS_RAW, STOCK_RAW
from restockery.sources import catalog
from restockery.sources.master_csv import read_master_csv, write_master_csv
from restockery.sources.tables import read_table
from tests.awkward import NAMES
from tests.support import (
    to_multiset,
    create_data_folder,
    line,
    product,
    collect_rows,
    supplier,
    read_table_rows,
)


def generate_unique_name():
    return f"test_{uuid.uuid4().hex}"


def write_csv(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


@pytest.mark.parametrize("table", MASTER_TABLES)
def test_csv_round_trip_preserves_schema_and_rows(spark, awkward_dir, tmp_path, table):
    source_df = read_table(spark, awkward_dir, table).select(
        *MASTER_TABLES[table].names
    )
    write_master_csv(source_df, str(tmp_path), table)
    reloaded_df = read_master_csv(spark, str(tmp_path), table)
    assert reloaded_df.schema == MASTER_TABLES[table]
    assert collect_rows(reloaded_df) == collect_rows(source_df.replace("", None))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        *NAMES,
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "ends\r",
        "\\N",
        "null",
        "\ufeffmark",
    ]
    expected = [(name or "id", name or None) for name in names]
    suppliers_df = read_table(
        spark,
        create_data_folder(tmp_path, suppliers=[supplier(*pair) for pair in expected]),
        "suppliers",
    )
    write_master_csv(suppliers_df, str(tmp_path), "suppliers")
    assert collect_rows(
        read_master_csv(spark, str(tmp_path), "suppliers")
    ) == to_multiset(*expected)


def test_reads_externally_written_csv(spark, tmp_path):
    rows = [("V1", 'L\'Épicier, "Père" & Fils'), ("V2", " two\nlines ")]
    write_csv(tmp_path / "suppliers.csv", ["supplier_id", "supplier_name"], rows)
    assert collect_rows(
        read_master_csv(spark, str(tmp_path), "suppliers")
    ) == to_multiset(*rows)


def test_csv_read_fails_on_header_mismatch(spark, tmp_path):
    write_csv(
        tmp_path / "suppliers.csv", ["supplier_name", "supplier_id"], [("Acme", "V1")]
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_master_csv(spark, str(tmp_path), "suppliers").collect()


@pytest.fixture(scope="module")
def raw_root(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    (root / "orders").mkdir()
    records = [
        json.dumps(dict(zip(ORDERS_RAW.names, row)))
        for row in read_table_rows(awkward_dir, "orders_raw")
    ]
    (root / "orders" / "orders.json").write_text("\n".join(records))
    write_csv(
        root / "stock" / "date=all" / "stock.csv",
        STOCK_RAW.names,
        read_table_rows(awkward_dir, "stock_raw"),
    )
    for table in MASTER_TABLES:
        write_master_csv(read_table(spark, awkward_dir, table), f"{root}/master", table)
    return str(root)


def test_catalog_partitions_sync_with_directories(spark, tmp_path):
    lines = [line(day=f"2025-12-0{day}") for day in (1, 2, 2)]
    orders_df = read_table(
        spark, create_data_folder(tmp_path, orders_raw=lines), "orders_raw"
    )
    table_dir = tmp_path / "by_day"
    orders_df.write.partitionBy("order_date").parquet(str(table_dir))
    table = f"default.{generate_unique_name()}"
    catalog.create_external_table(
        spark, table, ORDERS_RAW, str(table_dir), partitions=["order_date"]
    )

    def sync_and_count_rows():
        mtimes_before = {
            path: path.stat().st_mtime_ns for path in table_dir.rglob("*.parquet")
        }
        catalog.sync_day_partitions(spark, table)
        assert mtimes_before == {
            path: path.stat().st_mtime_ns for path in table_dir.rglob("*.parquet")
        }
        return {
            row.partition_date.day: row.row_count
            for row in catalog.count_rows_per_partition(spark, table).collect()
        }

    assert sync_and_count_rows() == {1: 1, 2: 2}
    (table_dir / "order_date=2025-12-01").rename(table_dir / "order_date=2025-12-03")
    assert sync_and_count_rows() == sync_and_count_rows() == {2: 2, 3: 1}
