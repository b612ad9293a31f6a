"""Master data sources. Planning jobs accept any of these or a ``MasterDatabase``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from restockery.schemas import STORED_MASTER_TABLES
from restockery.sources.master_csv import read_master_csv
from restockery.sources.tables import read_table


class MasterSource(Protocol):
    """Interface for reading the four master tables."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a master table with at least the columns defined in ``MASTER_TABLES``."""


@dataclass(frozen=True)
class ParquetMasterSource:
    """Master data stored as Parquet tables in a data directory or in the output of ``load_master``."""

    folder: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a master table, including surrogate keys and load timestamps."""
        return read_table(spark, self.folder, table, STORED_MASTER_TABLES[table])


@dataclass(frozen=True)
class CsvMasterSource:
    """Master data stored as ``<table>.csv`` files with header rows."""

    folder: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a master table. Empty strings are read as null."""
        return read_master_csv(spark, self.folder, table)
