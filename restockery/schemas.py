"""Explicit schemas for all input and stored tables. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(10, 2)
MONEY = DecimalType(18, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_LINE_FIELDS = dict(
    order_id=TEXT, sku_id=TEXT, quantity=INT, order_timestamp=TEXT
)
_STOCK_FIELDS = dict(
    snapshot_date=TEXT,
    warehouse_id=TEXT,
    sku_id=TEXT,
    available_stock=INT,
    reserved_stock=INT,
)
_PRODUCT_FIELDS = dict(
    sku_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    unit_price=PRICE,
    pack_size=INT,
    min_order_quantity=INT,
)
_SUPPLIER_FIELDS = dict(supplier_id=TEXT, supplier_name=TEXT)
_PRODUCT_SUPPLIER_FIELDS = dict(
    sku_id=TEXT, supplier_id=TEXT, lead_time_days=INT, is_primary=BOOLEAN
)
_SAFETY_STOCK_FIELDS = dict(sku_id=TEXT, warehouse_id=TEXT, safety_stock_level=INT)
_PURCHASE_KEY_FIELDS = dict(supplier_id=TEXT, sku_id=TEXT, order_date=TEXT)
_RECEIPT_FIELDS = dict(
    receipt_id=LONG,
    **_PURCHASE_KEY_FIELDS,
    received_date=TEXT,
    warehouse_id=TEXT,
    quantity=INT
)

# The lake stores dates and timestamps as raw strings, exactly as received.
ORDERS_RAW = build_schema(**_ORDER_LINE_FIELDS, order_date=TEXT, store_id=TEXT)
STOCK_RAW = build_schema(**_STOCK_FIELDS)
DAY_COLUMNS = {"orders_raw": "order_date", "stock_raw": "snapshot_date"}

INPUT_TABLES = {
    "orders_raw": ORDERS_RAW,
    "stock_raw": STOCK_RAW,
    "order_files": build_schema(
        file_path=TEXT, modified_at=TIMESTAMP_NTZ, content=TEXT
    ),
    "stock_file_lines": build_schema(file_path=TEXT, line_no=LONG, line_text=TEXT),
    "products": build_schema(**_PRODUCT_FIELDS, created_at=TIMESTAMP_NTZ),
    "suppliers": build_schema(**_SUPPLIER_FIELDS, created_at=TIMESTAMP_NTZ),
    "product_supplier": build_schema(id=LONG, **_PRODUCT_SUPPLIER_FIELDS),
    "safety_stock": build_schema(
        id=LONG, **_SAFETY_STOCK_FIELDS, created_at=TIMESTAMP_NTZ
    ),
    "products_feed": build_schema(feed_id=LONG, **_PRODUCT_FIELDS),
    "suppliers_feed": build_schema(
        feed_id=LONG, **_SUPPLIER_FIELDS, contact_email=TEXT
    ),
    "product_supplier_feed": build_schema(feed_id=LONG, **_PRODUCT_SUPPLIER_FIELDS),
    "purchase_lines": build_schema(
        line_id=LONG, **_PURCHASE_KEY_FIELDS, quantity=INT, lead_time_days=INT
    ),
    "goods_receipts": build_schema(**_RECEIPT_FIELDS),
}

# Exchange schemas for master tables, without surrogate keys or load timestamps.
MASTER_TABLES = {
    "products": build_schema(**_PRODUCT_FIELDS),
    "suppliers": build_schema(**_SUPPLIER_FIELDS),
    "product_supplier": build_schema(**_PRODUCT_SUPPLIER_FIELDS),
    "safety_stock": build_schema(**_SAFETY_STOCK_FIELDS),
}

# Storage schemas for master tables. Supplier tables written before the first feed load have no `contact_email`.
STORED_MASTER_TABLES = {name: INPUT_TABLES[name] for name in MASTER_TABLES} | {
    "suppliers": build_schema(
        **_SUPPLIER_FIELDS, contact_email=TEXT, created_at=TIMESTAMP_NTZ
    )
}

# Maximum string length of each master data column, in code points.
MAX_LENGTHS = {
    "sku_id": 50,
    "product_name": 255,
    "category": 100,
    "supplier_id": 20,
    "supplier_name": 255,
    "warehouse_id": 20,
}

LANDED_STOCK = build_schema(**_STOCK_FIELDS, file_path=TEXT, line_no=LONG)
REJECTED_ORDER_FILES = build_schema(
    folder_date=TEXT, file_path=TEXT, reason=TEXT, content_hash=TEXT, content=TEXT
)
QUARANTINED_STOCK_LINES = build_schema(
    folder_date=TEXT, file_path=TEXT, line_no=LONG, reason=TEXT, line_text=TEXT
)

SUPPLIER_ORDERS = build_schema(
    supplier_id=TEXT,
    order_date=DATE,
    sku_id=TEXT,
    order_id=TEXT,
    quantity=LONG,
    status=TEXT,
    generated_at=TIMESTAMP_NTZ,
)
DEMAND_CALCULATIONS = build_schema(
    calculation_date=DATE,
    sku_id=TEXT,
    total_demand=LONG,
    available_stock=LONG,
    net_demand=LONG,
    final_order_quantity=LONG,
    calculated_at=TIMESTAMP_NTZ,
)
EXCEPTIONS = build_schema(
    exception_date=DATE,
    sku_id=TEXT,
    exception_type=TEXT,
    severity=TEXT,
    supplier_id=TEXT,
    exception_id=TEXT,
    message=TEXT,
    created_at=TIMESTAMP_NTZ,
)
DAY_OUTCOMES = build_schema(
    run_date=DATE,
    outcome=TEXT,
    lake_lines=LONG,
    stock_rows=LONG,
    stock_checksum=LONG,
    audit_rows=LONG,
    order_lines=LONG,
    supplier_count=LONG,
    total_units=LONG,
    total_value=MONEY,
    files_written=LONG,
)
ISSUED_ORDERS = build_schema(order_date=DATE, supplier_id=TEXT)

LINE_STATES = build_schema(
    supplier_id=TEXT,
    order_date=DATE,
    sku_id=TEXT,
    ordered_quantity=LONG,
    lead_time_days=INT,
    received_quantity=LONG,
    open_quantity=LONG,
    closed_date=DATE,
    status=TEXT,
    overdue=BOOLEAN,
)
QUARANTINED_RECEIPTS = build_schema(**_RECEIPT_FIELDS, reason=TEXT)
