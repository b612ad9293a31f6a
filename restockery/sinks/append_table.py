"""Append-only Parquet tables partitioned by date."""

import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restockery import storage
from restockery.operators.frames import conform_to_schema, empty_dataframe


@dataclass(frozen=True)
class AppendTable:
    """An append-only, date-partitioned table. Concurrent writers are not supported.

    Rows are sorted by ``cluster_by`` within each file so lookups can skip data using Parquet
    statistics. Partitioning by both store and date would create millions of small files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str
    cluster_by: Sequence[str] = ()

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        storage.make_folder(self.spark, self.path)

    def days(self, candidate_days: Collection[date] | None = None) -> list[date]:
        """Return existing partition dates. Pass ``candidate_days`` to check only those and avoid a full listing."""
        if candidate_days is not None:
            return [
                day
                for day in candidate_days
                if storage.exists(self.spark, self.folder(day))
            ]
        partition_dirs = storage.list_child_names(
            self.spark, self.path, f"{self.day_column}="
        )
        return [date.fromisoformat(name.partition("=")[2]) for name in partition_dirs]

    def folder(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/{self.day_column}={day}"

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``days``. Returns an empty DataFrame before the first write."""
        if not (partition_paths := [self.folder(day) for day in self.days(days)]):
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without a shuffle. Each task writes one file per date, so those rows appear atomically.

        Each write uses its own attempt ID. With the shared default, Hadoop's committer would also
        commit any files left in the temporary directory by a previously killed write.
        """
        (
            conform_to_schema(df, self.schema)
            .sortWithinPartitions(self.day_column, *self.cluster_by)
            .write.mode("append")
            .option("maxRecordsPerFile", 0)
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
            .partitionBy(self.day_column)
            .parquet(self.path)
        )

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose ``key`` is not already in the table, using null-safe equality.

        ``key`` must include ``cluster_by``. The lookup is pruned to the input's date partitions and
        its min/max range for each ``cluster_by`` column. ``df`` is evaluated twice.
        """
        if storage.exists(self.spark, self.path):
            min_max_exprs = [
                F.array(F.min(name), F.max(name)) for name in self.cluster_by
            ]
            days, *bounds = df.agg(
                F.collect_set(F.col(self.day_column).cast("date")), *min_max_exprs
            ).first()
            existing_df = self.read(days)
            for name, (lower, upper) in zip(self.cluster_by, bounds):
                existing_df = existing_df.filter(
                    F.col(name).between(lower, upper) | F.col(name).isNull()
                )
            df = df.join(
                existing_df,
                [df[name].eqNullSafe(existing_df[name]) for name in key],
                "left_anti",
            )
        self.append(df)
