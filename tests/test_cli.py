"""End-to-end CLI tests that run on real files and check exit codes and output."""

import json
from datetime import date, timedelta

import pytest

from restockery.cli import main
from restockery.sources.stock_files import STOCK_HEADER
from tests.support import (
    DAY,
    create_data_folder,
    line,
    order_file,
    sourced_master_data,
    stock_file,
    write_delivery_files,
)


@pytest.fixture
def places(spark, tmp_path):
    source_dir = create_data_folder(
        tmp_path / "delivered",
        order_files=[order_file('[{"sku_id": "A", "quantity": 7}]')],
        stock_file_lines=stock_file(STOCK_HEADER, f"{DAY},W1,A,5,1"),
    )
    return {
        "inbox": ["--inbox", write_delivery_files(source_dir, tmp_path / "inbox")],
        "lake": [
            *[
                "--data",
                create_data_folder(
                    tmp_path / "data",
                    orders_raw=[line("A", 45, "2025-12-01")],
                    **sourced_master_data("A"),
                ),
            ],
            *["--lake", str(tmp_path / "lake")],
        ],
        "results": ["--results", str(tmp_path / "results")],
    }


def test_daily_pipeline_end_to_end(places, capsys):
    common_args = [*places["lake"], *places["results"], "--date", DAY]
    assert main(["daily", *common_args, *places["inbox"]]) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["outcome"], report["total_units"]) == ("ORDERED", 13)

    assert main(["check-results", *places["results"]]) == 1
    assert "exceptions: the table is missing" in capsys.readouterr().err
    assert main(["exceptions", *common_args]) == 0
    assert main(["check-results", *places["results"]]) == 0
    assert main(["publish", *places["results"], "--schema", "from_command_line"]) == 0
    assert "supplier_orders,TABLE,1," in capsys.readouterr().out


def test_daily_run_fails_without_input_files(places, capsys):
    assert (
        main(
            [
                "daily",
                *places["lake"],
                *places["results"],
                *places["inbox"],
                "--date",
                "2026-01-01",
            ]
        )
        == 1
    )
    assert "NO_FILES" in capsys.readouterr().err


def test_applies_late_files_after_backfill(places, capsys):
    assert main(["backfill", *places["lake"], *places["results"]]) == 0
    assert "ORDERED" in capsys.readouterr().out
    assert (
        main(
            [
                "late-files",
                *places["lake"],
                *places["results"],
                *places["inbox"],
                "--through",
                DAY,
            ]
        )
        == 0
    )
    assert "ADDED" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "destination", "shown"),
    [
        ("check-files", None, "stock_W1.csv"),
        ("profile", None, "distinct_skus"),
        ("ingest", "--lake", "REJECTED"),
        ("receive", "--results", "NO_PURCHASE_LINE"),
        ("load-master", "--output", "ORPHAN"),
        ("merge-products", "--output", "INSERTED"),
    ],
)
def test_job_prints_summary(
    spark, awkward_dir, tmp_path, capsys, job, destination, shown
):
    assert (
        main(
            [
                job,
                "--data",
                awkward_dir,
                *([destination, str(tmp_path)] if destination else []),
            ]
        )
        == 0
    )
    assert shown in capsys.readouterr().out


def test_long_report_is_not_truncated(spark, tmp_path, capsys):
    days = [str(date(2024, 1, 1) + timedelta(offset)) for offset in range(450)]
    data_dir = create_data_folder(
        tmp_path, order_files=[order_file("[]", day) for day in days]
    )
    assert main(["check-files", "--data", data_dir]) == 0
    stdout = capsys.readouterr().out
    assert all(day in stdout for day in days)
