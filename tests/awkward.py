"""Generate small synthetic test tables dominated by edge cases: ties, nulls and malformed values."""

import json
import random
from datetime import date, timedelta

from restockery.sources.stock_files import STOCK_HEADER
from tests.support import (
    count,
    safety_level,
    line,
    link,
    order_file,
    product,
    purchase,
    receipt,
    stock_file,
    supplier,
)

INT_MAX = 2**31 - 1
DAYS = [
    str(date(2025, 12, 2) - timedelta(days_ago))
    for days_ago in (*range(12), 14, 15, 16, 20, 31, 32, 33)
]
INVALID_DATES = [
    None,
    "",
    "2025-11-31",
    "2025-12-2",
    "2025-12-02 ",
    "2025-12-02\n",
    "2025-12-02T00",
    "0000-01-01",
    "n/a",
]
# The last two sort differently by code point than by UTF-16 code unit.
SKUS = ["A", "a", "A ", "B", "C", "D", "E,1", 'F"1', "", "\uff21", "\U0001f34e"]
SUPPLIERS = ["V1", "V2", "V/3", "V_3", "V 4+%20é", "v1", ""]
WAREHOUSES = ["W1", "W2", "W3", "W10", ""]
STORES = ["ST0000", "S1", "S2", "S3", "s1", ""]
NAMES = [
    None,
    "",
    " padded ",
    '"hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    "Crème 🍮",
    "#1",
]
CATEGORIES = [None, "", "Pantry", "pantry", "Drinks"]

# Synthetic, deliberately malformed JSON.
MALFORMED_JSON = [
    '{"sku_id": "A"},',
    '{"sku_id": "A"}]',
    '{"sku_id": "A"} {"sku_id": "B"}',
    '{"sku_id": "A"}, {"sku_id": "B"}',
    '{"sku_id": "A",}',
    "{'sku_id': 'A'}",
    '{sku_id: "A"}',
    '{"quantity": NaN}',
    '{"quantity": 01}',
    '{"sku_id": "a\tb"}',
    '{"sku_id": "\\x}',
    '{"note": {"deep": [1,]}}',
    '{"sku_id": "A"',
    '{"sku_id": "A"} // till 4',
    "WARN till 4: link lost",
    "1, 2",
    "+1",
    "-Infinity",
    '"key": "value"',
]
SCALAR_JSON = ["null", "true", "-0.5e+3", '"text"', '"{\\"sku_id\\": \\"A\\"}"', '""']
QUANTITIES = [
    1,
    2,
    -3,
    0,
    "4",
    "-5",
    "007",
    "+3",
    " 3",
    "3\n",
    "3.0",
    2.5,
    3.0,
    "deux",
    "",
    None,
    True,
    [1],
    2**31,
]
UNEXPECTED_FILE_NAMES = ["orders.json.tmp", "old/orders.json", "orders.json\n"]

# Synthetic, deliberately malformed CSV; {} is a placeholder for the file's date.
STOCK_LINES = [
    "{},W1,A,5,1",
    "{},W1,A,5,1",
    "{},W9,B,-5,007",
    '"{}","W9","C","12","0"',
    '{},W1,"E,1",7,""',
    '{},W1,"F""1",2147483647,2147483648',
    "{},,,,",
    "{}, W1 , A , 5,+1",
    '{},W1,A,"1,204",3.0',
    "{},W1,A,n/a,2",
    "{},W1,4,2,SKU9",
    '{},W1,4,,"SKU,9",extra',
    "{},W1,4,2, SKU9",
    "{},W1,4,2,sku9",
    "{},W1,A,5",
    "{},W1,A,5,1,",
    "{};W1;A;5;1",
    "1999-01-01,W1,A,5,1",
    ",W1,A,5,1",
    "",
    " ",
    STOCK_HEADER,
]


def _generate_orders(rng):
    def generate_timestamp(day):
        event_date = rng.choice([day, day, day, rng.choice(DAYS)])
        time_suffix = rng.choice(
            [
                "T10:15:00.123456",
                " 23:59:59",
                "T00:00:00.5",
                "T24:00:00",
                "T10:15:00.1234567",
                "T10:15",
            ]
        )
        return rng.choice(
            [f"{event_date}{time_suffix}"] * 6 + [None, f"{event_date}T10:15:00Z"]
        )

    rows = []
    for _ in range(900):
        day = rng.choice(DAYS * 4 + DAYS[:1] * 8 + INVALID_DATES)
        store_id, order_id = rng.choice([*STORES, None]), rng.choice(
            [None, *(f"O{index}" for index in range(30))]
        )
        for sku in rng.choices(
            [*SKUS, "UNKNOWN", None], [9, 9, 9] + [1] * 10, k=rng.randint(1, 5)
        ):
            quantity = rng.choice([1, 1, 2, 2, 3, 45, 0, -2, None])
            rows += [
                line(sku, quantity, day, store_id, order_id, generate_timestamp(day))
            ] * rng.choice([1] * 9 + [2])
    return rows + [
        *[
            line("B", INT_MAX, DAYS[3], store_id)
            for store_id in ("S1", "S1", "S1", "S2")
        ],
        line("A", -4, "2025-11-05"),
        line("", 9, "2025-11-06"),
        line("UNKNOWN", 9, "2025-11-07"),
        line("UNPRICED", 90, DAYS[2]),
        line("UNSOURCED", 90, DAYS[0]),
        line(None, 1, "2025-10-28", store=None),
    ]


def _generate_stock(rng):
    quantities = [None, -3, 0, 0, 2, 5, 5, 12, 20, 20, 60, 200]
    rows = [
        count(
            rng.choice([*SKUS, None]),
            rng.choice(quantities),
            rng.choice(quantities[:8]),
            rng.choice(DAYS * 4 + INVALID_DATES),
            rng.choice([*WAREHOUSES, None]),
        )
        for _ in range(1100)
    ]
    boundary_rows = [
        count("B", INT_MAX, -INT_MAX - 1, DAYS[3], "W3"),
        count("C", -INT_MAX - 1, INT_MAX, DAYS[4], "W4"),
    ]
    return rows + rows[:40] + boundary_rows + [count(day="2025-12-09")]


def _generate_order_files(rng):
    def generate_records():
        return [
            {
                "order_id": rng.choice(["O1", 7, None, {"till": [4]}]),
                "sku_id": rng.choice(SKUS),
                "quantity": quantity,
            }
            | rng.choice(
                [
                    {},
                    {
                        "store_id": "ELSEWHERE",
                        "order_timestamp": "n/a",
                        "note": {"text": "é\u2028\n]"},
                    },
                ]
            )
            for quantity in [60, *rng.sample(QUANTITIES, 12)]
        ]

    def generate_jsonl(line_ending="\n"):
        return line_ending.join(
            json.dumps(record, ensure_ascii=False) for record in generate_records()
        )

    valid_contents = [
        json.dumps(generate_records(), indent=2),
        " \r\n"
        + json.dumps(generate_records(), indent=1).replace("\n", "\r\n")
        + "\n\n",
        json.dumps(generate_records()),
        generate_jsonl(),
        generate_jsonl("\r\n") + "\r\n",
        "\n" + generate_jsonl("\n \t\n") + "\n\n",
        '{}\n{"sku_id": "A", "sku_id": "B"}',
    ]
    empty_contents = ["", "\n", " \r\n", "[]", " [ ]\n"]
    malformed_contents = [
        *[
            f"{generate_jsonl()}\n{text}\n{generate_jsonl()}"
            for text in [*MALFORMED_JSON, *SCALAR_JSON, "[{}]"]
        ],
        *[
            f'[{{"sku_id": "A"}}, {text}]'
            for text in [*MALFORMED_JSON, *SCALAR_JSON, "[{}]"]
        ],
        json.dumps(generate_records(), indent=2)[:-9],
        "[{}]\n[{}]",
        "[{}],",
    ]
    contents = [*valid_contents, *empty_contents, *malformed_contents]
    return [
        *[
            order_file(text, "2025-12-03", f"N{index}")
            for index, text in enumerate(contents)
        ],
        *[order_file(text, day, "LATE") for text, day in zip(valid_contents, DAYS)],
        order_file('{"sku_id": "A", "quantity": -9999}', DAYS[8], "LATE"),
        order_file(valid_contents[0], "2025-10-01", "é +%"),
        order_file(malformed_contents[0], DAYS[0], "S1"),
        order_file(valid_contents[0], DAYS[0], "S2"),
        *[
            order_file(valid_contents[0], day)
            for day in ("2025-11-31", "2025-12-3", "")
        ],
        *[
            order_file(valid_contents[3], "2025-12-03", name=name)
            for name in UNEXPECTED_FILE_NAMES
        ],
        order_file(valid_contents[3], "2025-12-03", store=""),
        *[
            (path, 0, valid_contents[3])
            for path in (
                "orders.json",
                "date=2025-12-03",
                "old/store_id=S1/orders.json",
            )
        ],
    ]


def _generate_stock_files():
    def build_file(header, day, warehouse_id):
        return stock_file(
            header,
            *[template.format(day) for template in STOCK_LINES],
            day=day,
            warehouse=warehouse_id,
        )

    return [
        *build_file(STOCK_HEADER, "2025-12-03", "W1"),
        *build_file(STOCK_HEADER, DAYS[9], ""),
        *build_file(STOCK_HEADER + " ", "2025-12-03", "W2"),
        *build_file(STOCK_HEADER, "2025-12-03", "HEADLESS")[1:],
        *build_file(STOCK_HEADER, "2025-11-31", "W1"),
        *build_file(STOCK_HEADER, "2025-12-03", "old/W1"),
        *stock_file(STOCK_HEADER, day="2025-12-04"),
    ]


def _generate_master_tables(rng):
    def generate_product(sku):
        price = rng.choice(["0.00", "0.05", "13.78", "1234.50"])
        pack_size = rng.choice([None, -1, 0, 1, 6, 6, 24])
        return product(
            sku,
            price,
            pack_size,
            rng.choice([None, -1, 0, 10, 48]),
            rng.choice(NAMES),
            rng.choice(CATEGORIES),
        )

    def generate_link(sku, supplier_id):
        return link(
            sku,
            supplier_id,
            rng.choice([None, -2, 0, 1, 3, 21]),
            rng.choice([True, True, False, None]),
        )

    products = [
        *map(generate_product, [*SKUS, "UNSOLD", "UNSOURCED"]),
        product("UNPRICED", None),
    ]
    supplier_ids = [*SUPPLIERS, "ZZ", None]
    emails = [None, "a@example.org"]
    new_skus = ["N1", "N2", "🍎" * 50, "x" * 51, None]
    new_suppliers = ["NV", "NV ", "🍎" * 20, "x" * 21, None]
    return {
        "products": products,
        "suppliers": [
            supplier(supplier_id, rng.choice(NAMES))
            for supplier_id in [*SUPPLIERS, "IDLE"]
        ],
        "product_supplier": [
            *[
                generate_link(sku, supplier_id)
                for sku in [*SKUS[3:], "GONE", None]
                for supplier_id in rng.sample(supplier_ids, 3)
            ],
            *map(
                link,
                ["A", "a", "A ", "UNPRICED", "UNSOLD"],
                ["V/3", "V_3", "V 4+%20é", "V1", "V2"],
            ),
        ],
        "safety_stock": [
            safety_level(sku, rng.choice([None, 0, 4, 30]), warehouse_id)
            for sku in [*SKUS, "GONE", None]
            for warehouse_id in rng.sample([*WAREHOUSES, "x" * 21, None], 4)
        ],
        "products_feed": [
            product("N1", name="x" * 256),
            *[generate_product(rng.choice(SKUS[:4] + new_skus)) for _ in range(25)],
            product("N2", category="x" * 101),
            *products[5:9],
        ],
        "suppliers_feed": [
            (
                rng.choice(SUPPLIERS[:2] + new_suppliers),
                rng.choice([*NAMES, "x" * 256]),
                rng.choice(emails),
            )
            for _ in range(25)
        ],
        "product_supplier_feed": [
            generate_link(
                rng.choice(["A", "B", "NOWHERE", *new_skus]),
                rng.choice(["V/3", "V1", "NOBODY", *new_suppliers]),
            )
            for _ in range(150)
        ],
    }


def _generate_purchasing_tables(rng):
    def generate_key():
        return map(
            rng.choice,
            (
                [*SKUS[:4], "", None],
                DAYS[:9] * 2 + INVALID_DATES,
                ["V1", "V9", "", None],
            ),
        )

    quantities = [None, -1, 0, 1, 2, 5, 5, 20]
    receipt_dates = [*DAYS[:9] * 3, "2025-12-03", *INVALID_DATES]
    purchases = [
        purchase(
            sku,
            rng.choice(quantities),
            day,
            supplier_id,
            rng.choice([None, -1, 0, 2, 5, INT_MAX]),
        )
        for sku, day, supplier_id in (generate_key() for _ in range(700))
    ]
    receipts = [
        (
            receipt_id,
            *receipt(
                sku,
                rng.choice([*quantities, INT_MAX]),
                rng.choice(receipt_dates),
                day,
                supplier_id,
            ),
        )
        for receipt_id, (sku, day, supplier_id) in enumerate(
            generate_key() for _ in range(2000)
        )
    ]
    return {"purchase_lines": purchases, "goods_receipts": receipts + receipts[:500]}


def generate_edge_case_tables(seed=0):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = _generate_master_tables(rng)
    tables["products_feed"] = [row[:-1] for row in tables["products_feed"]]
    return tables | {
        "orders_raw": _generate_orders(rng),
        "stock_raw": _generate_stock(rng),
        "order_files": _generate_order_files(rng),
        "stock_file_lines": _generate_stock_files(),
        **_generate_purchasing_tables(rng),
    }
