"""The six input tables for replenishment planning."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.operators.frames import on_days
from restockery.sources.tables import Period, read_tables

PLANNING_TABLES = (
    "orders_raw",
    "stock_raw",
    "products",
    "suppliers",
    "product_supplier",
    "safety_stock",
)


@dataclass(frozen=True)
class PlanningInputs:
    """Raw order lines, stock snapshots and master data, independent of their source."""

    orders: DataFrame
    stock: DataFrame
    products: DataFrame
    suppliers: DataFrame
    links: DataFrame
    safety_levels: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, period: Period | None = None
    ) -> Self:
        """Load the inputs from ``data_dir``, optionally limited to ``period``."""
        return cls(*read_tables(spark, data_dir, *PLANNING_TABLES, period=period))

    def on_days(self, days: Collection[date]) -> Self:
        """Filter orders and stock to ``days`` so that other partitions are pruned."""
        return replace(
            self,
            orders=on_days(self.orders, "order_date", days),
            stock=on_days(self.stock, "snapshot_date", days),
        )

    def between(self, first: date = date.min, last: date = date.max) -> Self:
        """Filter orders and stock to an inclusive date range."""
        bounds = first.isoformat(), last.isoformat()
        return replace(
            self,
            orders=self.orders.filter(F.col("order_date").between(*bounds)),
            stock=self.stock.filter(F.col("snapshot_date").between(*bounds)),
        )
