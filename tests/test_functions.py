"""Unit tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime
from itertools import product
from statistics import median

import pytest
from pyspark.sql import functions as F

from restockery.functions.aggregates import median_with_zeros
from restockery.functions.csv_text import (
    split_csv_line,
    get_csv_field,
    format_csv_record,
    is_csv_record,
)
from restockery.functions.ordering import quantity_to_order
from restockery.functions.text import plain_int, real_date, real_time
from restockery.operators.frames import from_records
from restockery.schemas import LONG, TEXT, build_schema


def evaluate_column_function(spark, function, texts):
    df = from_records(
        spark, [{"text": text} for text in texts], build_schema(text=TEXT)
    )
    return dict(df.select("text", function(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            real_date,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            [
                "2025-02-29",
                "2025-1-02",
                " 2025-01-02",
                "2025-01-02\n",
                "2025-01-02T",
                "0000-01-01",
                "２０２５-01-02",
            ],
        ),
        (
            real_time,
            {"2025-12-02 23:59:59.5": datetime(2025, 12, 2, 23, 59, 59, 500_000)},
            [
                f"2025-12-02{time_suffix}"
                for time_suffix in (
                    "",
                    "T24:00:00",
                    "T10:60:00",
                    "T23:59:60",
                    "T10:00:00.",
                    "T10:00:00Z",
                )
            ],
        ),
        (
            plain_int,
            {"-0": 0, "0" * 20 + "7": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", "1 ", "1.0", "1e3", "1,204", "-", "", "٣"],
        ),
    ],
)
def test_strict_conversions(spark, function, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert evaluate_column_function(spark, function, expected) == expected


def test_csv_records_match_python_csv_writer_and_round_trip(spark):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product('a ,"\r\n', repeat=size)
    ]

    def round_trip(text):
        record = format_csv_record(text, F.lit(None), text)
        return F.struct(
            record, is_csv_record(record, 3), get_csv_field(split_csv_line(record), 2)
        )

    for text, (record, is_valid, field) in evaluate_column_function(
        spark, round_trip, texts
    ).items():
        buffer = io.StringIO()
        csv.writer(buffer).writerow([text, None, text])
        assert (record + "\r\n", is_valid, field) == (
            buffer.getvalue(),
            True,
            text or None,
        )


def test_order_quantity_rounds_up_to_pack_size_and_applies_minimum(spark):
    columns = ("need", "pack", "minimum")
    cases = [
        dict(zip(columns, case))
        for case in product([*range(-2, 30), 2**40], range(1, 8), (-1, 0, 1, 10, 24))
    ]
    cases_df = from_records(spark, cases, build_schema(**dict.fromkeys(columns, LONG)))
    for net_demand, pack_size, min_quantity, quantity in cases_df.select(
        "*", quantity_to_order(*map(F.col, columns))
    ).collect():
        if net_demand <= 0:
            assert quantity == 0
        else:
            assert quantity >= max(net_demand, min_quantity)
            assert quantity == min_quantity or (
                quantity % pack_size == 0 and quantity - pack_size < net_demand
            )


@pytest.mark.parametrize("length", [5, 6])
def test_median_treats_missing_days_as_zero(spark, length):
    values = [1, 2, 4, 8, 16]
    medians = [
        median_with_zeros(F.slice(F.lit(values), 1, size), length) for size in range(6)
    ]
    expected = [median(values[:size] + [0] * (length - size)) for size in range(6)]
    assert list(spark.range(1).select(*medians).first()) == expected
