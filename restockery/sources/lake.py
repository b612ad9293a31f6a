"""Data lake tables and incoming files awaiting ingestion."""

import hashlib
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery import schemas, storage
from restockery.operators.frames import collect_distinct_dates, on_days
from restockery.plans.inputs import PlanningInputs
from restockery.sinks.append_table import AppendTable
from restockery.sinks.keyed_table import KeyedTable
from restockery.sources import catalog
from restockery.sources.master import MasterSource, ParquetMasterSource
from restockery.sources.order_files import store_files
from restockery.sources.stock_files import extract_snapshot_date
from restockery.sources.tables import read_table, read_tables
from restockery.sources.text_files import read_numbered_lines, read_whole_files


@dataclass(frozen=True)
class IncomingFiles:
    """Files awaiting ingestion: store orders (one row per file) and warehouse stock (one row per line)."""

    order_files: DataFrame
    stock_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load incoming files from the tables in ``data_dir``."""
        return cls(*read_tables(spark, data_dir, "order_files", "stock_file_lines"))

    @classmethod
    def from_inbox(
        cls, spark: SparkSession, inbox_dir: str, day: date | None = None
    ) -> Self:
        """Read the ``orders`` and ``stock`` subdirectories. If ``day`` is given, only that partition is listed."""
        partition_dir = f"date={day}" if day else ""
        return cls(
            read_whole_files(spark, f"{inbox_dir}/orders", partition_dir),
            read_numbered_lines(spark, f"{inbox_dir}/stock", partition_dir),
        )

    def between(self, first: date = date.min, last: date = date.max) -> Self:
        """Filter files to an inclusive date range, expressed as a path range to allow data skipping."""
        path = F.col("file_path")
        in_range = (path >= f"date={first}/") & (
            (path < f"date={last}/") | path.startswith(f"date={last}/")
        )
        return replace(
            self,
            order_files=self.order_files.filter(in_range),
            stock_lines=self.stock_lines.filter(in_range),
        )

    def days(self) -> list[date]:
        """Return the distinct dates of files whose paths match the expected layout."""
        stock_dates_df = (
            self.stock_lines.select("file_path")
            .distinct()
            .select(extract_snapshot_date(F.col("file_path")))
        )
        return collect_distinct_dates(
            store_files(self.order_files).select("order_date").union(stock_dates_df),
            "order_date",
        )


class Lake:
    """A data lake combining read-only history in ``data_dir`` with data ingested under ``root``.

    Master data is read from ``master``, which defaults to the tables in ``data_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        schema_name: str | None = None,
        master: MasterSource | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root
        self.schema_name = (
            schema_name or f"lake_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        )
        self.master = master or ParquetMasterSource(data_dir)
        self.landed_orders = AppendTable(
            spark,
            f"{root}/landed_orders",
            schemas.ORDERS_RAW,
            "order_date",
            ["store_id"],
        )
        self.landed_stock = KeyedTable(
            spark,
            f"{root}/landed_stock",
            schemas.LANDED_STOCK,
            ("file_path", "line_no"),
            "snapshot_date",
        )
        self.rejected_files = AppendTable(
            spark, f"{root}/rejected_files", schemas.REJECTED_ORDER_FILES, "folder_date"
        )
        self.quarantined_lines = AppendTable(
            spark,
            f"{root}/quarantined_lines",
            schemas.QUARANTINED_STOCK_LINES,
            "folder_date",
        )

    def orders(self, days: Collection[date] | None = None) -> DataFrame:
        """Read historical and landed order lines. If ``days`` is given, other landed partitions are not listed."""
        return self._with_history(self.landed_orders.read(days), "orders_raw", days)

    def stock(self, days: Collection[date] | None = None) -> DataFrame:
        """Read historical and landed stock rows, optionally limited to ``days``."""
        return self._with_history(self.landed_stock.read(days), "stock_raw", days)

    def planning_inputs(self, days: Collection[date] | None = None) -> PlanningInputs:
        """Load master data along with current orders and stock, optionally limited to ``days``."""
        master_dfs = [
            self.master.read(self.spark, table) for table in schemas.MASTER_TABLES
        ]
        return PlanningInputs(self.orders(days), self.stock(days), *master_dfs)

    def publish_orders(self, days: Collection[date]) -> None:
        """Make ``days`` visible in the catalog's ``<schema_name>.landed_orders``; all days if that table is new."""
        table = self.landed_orders
        table_name = self._catalog_name("landed_orders")
        if not self.spark.catalog.tableExists(table_name):
            table.create()
            catalog.create_external_table(
                self.spark,
                table_name,
                table.schema,
                table.path,
                partitions=[table.day_column],
            )
            days = None
        locations = {
            (str(day),): storage.qualify_path(self.spark, table.folder(day))
            for day in table.days(days)
        }
        catalog.set_partitions(
            self.spark, table_name, [table.day_column], locations, within=()
        )

    def publish_stock(self) -> None:
        """Make the landed stock visible in the catalog as ``<schema_name>.landed_stock``."""
        self.landed_stock.publish_as(self._catalog_name("landed_stock"))

    def _catalog_name(self, table_name: str) -> str:
        catalog.ensure_schema(self.spark, self.schema_name, f"{self.root}/_catalog")
        return f"{self.schema_name}.{table_name}"

    def _with_history(
        self, landed_df: DataFrame, table_name: str, days: Collection[date] | None
    ) -> DataFrame:
        history_df = read_table(self.spark, self.data_dir, table_name)
        history_df = (
            history_df
            if days is None
            else on_days(history_df, schemas.DAY_COLUMNS[table_name], days)
        )
        return history_df.unionByName(landed_df.select(*history_df.columns))
