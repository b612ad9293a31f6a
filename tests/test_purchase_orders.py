"""Tests for supplier purchase order files, verified with the standard library parsers."""

import csv
import json
from datetime import datetime
from decimal import Decimal

from restockery.plans.replenishment import replenishment_orders
from restockery.sinks.named_files import write_named_files
from restockery.sinks.purchase_orders import (
    issue_purchase_orders,
    write_supplier_csv,
    write_supplier_json,
)
from tests.support import (
    count,
    create_data_folder,
    line,
    link,
    product,
    settings,
    sourced_master_data,
    supplier,
)

RUN_AT = datetime(2025, 12, 3, 1, 2, 3, 4)


def test_purchase_order_is_written_as_csv_and_json(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path / "data",
        orders_raw=[line("B", 43), line("A", 1)],
        stock_raw=[count("A", 10, 30)],
        products=[
            product("A", "1234.50", pack=6, name='Crème, "fraîche"\n'),
            product("B", "13.78", minimum=10),
        ],
        suppliers=[supplier("V/1", "Père & Fils")],
        product_supplier=[link("A", "V/1"), link("B", "V/1", lead_time=None)],
    )
    output_dir = tmp_path / "out box"
    assert (
        issue_purchase_orders(
            replenishment_orders(spark, data_dir), str(output_dir), RUN_AT
        )
        == 2
    )
    assert {path.name for path in output_dir.iterdir()} == {
        "supplier_V_1_2025-12-02.csv",
        "supplier_V_1_2025-12-02.json",
    }

    assert (output_dir / "supplier_V_1_2025-12-02.csv").read_bytes().decode() == (
        "SKU,PRODUIT,DEMANDE,STOCK_DISPONIBLE,STOCK_SECURITE,BESOIN_NET,QUANTITE_COMMANDEE,TAILLE_PACK,"
        "PRIX_UNITAIRE,TOTAL\r\n"
        'A,"Crème, ""fraîche""\n",1,10,10,31,36,6,1234.50,44442.00\r\n'
        "B,,43,50,10,3,10,1,13.78,137.80\r\n"
    )
    document = json.loads(
        (output_dir / "supplier_V_1_2025-12-02.json").read_bytes(), parse_float=Decimal
    )
    first_item, second_item = document.pop("items")
    assert document == {
        "supplier_id": "V/1",
        "supplier_name": "Père & Fils",
        "order_date": "2025-12-02",
        "total_items": 2,
        "total_value": Decimal("44579.80"),
        "generated_at": "2025-12-03T01:02:03.000004",
    }
    assert first_item["calculation_details"] == {
        "formula": "max(0, demand + safety_stock - available_stock)",
        "demand": 1,
        "safety_stock": 10,
        "available_stock": -20,
        "calculation": "max(0, 1 + 10 - -20) = 31",
    }
    assert second_item.keys() == {
        *replenishment_orders(spark, data_dir).columns,
        "calculated_at",
        "calculation_details",
    }
    assert (
        second_item["product_name"],
        second_item["lead_time_days"],
        second_item["calculated_at"],
    ) == (None, 7, RUN_AT.isoformat())


def test_returned_records_match_file_contents(spark, any_dir, tmp_path):
    expected = {}
    for supplier_id, _, name, text in sorted(
        write_supplier_csv(spark, any_dir, folder=str(tmp_path)).collect()
    ):
        expected[supplier_id, name] = (
            expected.get((supplier_id, name), "") + text + "\r\n"
        )
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert sorted((path.name, path.read_bytes().decode()) for path in files) == sorted(
        (name, text) for (_, name), text in expected.items()
    )
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            assert {len(record) for record in csv.reader(file)} == {10}


def test_rerun_overwrites_existing_file(spark, tmp_path):
    for quantity in (90, 45):
        data_dir = create_data_folder(
            tmp_path / f"data{quantity}",
            orders_raw=[line("A", quantity)],
            **sourced_master_data("A"),
        )
        (item,) = write_supplier_json(
            spark, data_dir, folder=str(tmp_path / "out")
        ).collect()
        assert item.order_quantity == quantity - 40
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "supplier_V1_2025-12-02.json"
    ]


def test_empty_input_writes_no_files(spark, empty_dir, tmp_path):
    assert write_supplier_json(spark, empty_dir, folder=str(tmp_path)).isEmpty()
    assert write_supplier_csv(spark, empty_dir, folder=str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())


def test_large_file_preserves_order_across_tasks(spark, tmp_path):
    chunks_df = spark.range(60_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, concat('small', id % 20), 'long') AS file_path",
        "-id AS position",
        "concat(id, 'é') AS text",
    )
    with settings(
        spark,
        adaptive__coalescePartitions__enabled="false",
        execution__arrow__maxRecordsPerBatch="700",
    ):
        assert write_named_files(chunks_df, str(tmp_path)) == 21
    expected = "".join(f"{row_id}é" for row_id in range(59_999, 0, -1) if row_id % 3)
    assert (tmp_path / "long").read_text("utf-8") == expected


def test_file_writer_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    chunks_df = spark.range(200).selectExpr(
        "concat('file', id) AS file_path", "0 AS position", "repeat('x', 1e5) AS text"
    )
    original_map_in_arrow = type(chunks_df).mapInArrow

    def map_with_size_check(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(chunks_df), "mapInArrow", map_with_size_check)
    with settings(spark, shuffle__partitions="1"):
        assert write_named_files(chunks_df, str(tmp_path)) == 200
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [100_000] * 200
