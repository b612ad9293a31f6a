"""Parquet tables that support partition overwrites and upserts by key.

Overwriting Parquet in place loses data if a job fails between the delete and the write, and cannot
truncate a partition. Instead, each change is written to a new directory and committed by a small
index file that references it:

    <table>/write=<id>/<day column>=2025-12-02/part-....parquet
    <table>/_index/0000000007.json      {"2025-12-02": ["<id>", ...], ...}

Commits are therefore atomic, and existing files are never deleted. For SQL access, a table can be
registered in the catalog, with its date partitions pointing to the current directories.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restockery import storage
from restockery.operators.frames import conform_to_schema, empty_dataframe
from restockery.schemas import BOOLEAN, TEXT, build_schema
from restockery.sources import catalog

_UNPARTITIONED_KEY = ""
_PATH_PROPERTY = "restockery.path"
_VERSION_PROPERTY = "restockery.version"

PartitionIndex = dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``. Concurrent writers are not supported.

    ``day_column`` is the date partition column and must be determined by the key. If omitted, the
    table is unpartitioned. Partitions with more than ``max_writes`` writes are compacted to limit
    read amplification.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    day_column: str | None = None
    max_writes: int = 8

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._latest_index()[0] > 0

    def days(self) -> set[date]:
        """Return the partition dates in the latest index."""
        return set(map(date.fromisoformat, self._latest_index()[1]))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``days``. Later commits do not affect the result."""
        _, index = self._latest_index()
        if days is not None:
            index = {
                day: index[day] for day in map(date.isoformat, days) if day in index
            }
        return self._current_rows(index)

    def replace(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Overwrite the table, or only ``days``, with ``df``. Target partitions with no new rows are truncated."""
        self._replace(
            df,
            (
                self._latest_index()[1]
                if days is None
                else {day.isoformat() for day in days}
            ),
        )

    def upsert(self, df: DataFrame, delete_when: Column | None = None) -> None:
        """Upsert ``df``, which must have unique keys. Changes are written as a delta, regardless of partition size.

        Rows matching ``delete_when`` delete their key instead. The condition must never evaluate to null.
        """
        version, index = self._latest_index()
        if delete_when is not None:
            df = df.filter(~delete_when | self._is_stored_day(index))
        delta_index = self._write(df, version + 1, delete_when)
        for day, new_write_ids in delta_index.items():
            index[day] = index.get(day, []) + new_write_ids
        # A catalog partition exposes every row of a single directory, so published tables are always compacted.
        compaction_threshold = 0 if self._catalog_name() else self.max_writes
        to_compact = {
            day: index[day]
            for day in delta_index
            if len(index[day]) > compaction_threshold
        }
        self._commit(version + 1, self._compacted(index, to_compact, version + 1))

    def publish_as(self, name: str) -> None:
        """Register the current snapshot in the catalog as the date-partitioned table ``name``. Idempotent.

        The latest name is persisted in the table metadata, so later writes from any job also update the catalog.
        """
        if self._catalog_name() != name:
            version, index = self._latest_index()
            if to_compact := {
                day: write_ids for day, write_ids in index.items() if len(write_ids) > 1
            }:
                self._commit(
                    version + 1, self._compacted(index, to_compact, version + 1)
                )
        self._show_in_catalog(name)
        version, metadata = self._names.latest()
        if metadata.get("name") != name:
            self._names.write(version + 1, {"name": name})

    def stored_schemas(self) -> list[StructType]:
        """Return the physical schema of each active write, which may differ from the declared schema."""
        _, index = self._latest_index()
        paths = {
            write_id: self._folder(write_id, day)
            for day, write_ids in index.items()
            for write_id in write_ids
        }
        reader = self.spark.read.option("basePath", self.path)
        return [
            reader.parquet(path).drop("write", "deleted").schema
            for path in paths.values()
        ]

    def unused_folders(self) -> list[str]:
        """List directories of superseded or aborted writes, which can be deleted once no reader needs them.

        Writes that may still be in progress are excluded.
        """
        version, index = self._latest_index()
        active_ids = {
            write_id for write_ids in index.values() for write_id in write_ids
        }
        all_ids = [
            name.removeprefix("write=")
            for name in storage.list_child_names(self.spark, self.path, "write=")
        ]
        unused_ids = [
            id_
            for id_ in all_ids
            if id_ not in active_ids and int(id_.partition("-")[0]) <= version
        ]
        return [self._folder(write_id, _UNPARTITIONED_KEY) for write_id in unused_ids]

    def _is_stored_day(self, index: PartitionIndex) -> Column:
        """Return a predicate for whether a row's partition exists. If it does not, there is nothing to delete."""
        return (
            F.col(self.day_column).isin(list(index))
            if self.day_column
            else F.lit(bool(index))
        )

    def _replace(self, df: DataFrame, days: Collection[str]) -> None:
        version, index = self._latest_index()
        retained_index = {
            day: write_ids for day, write_ids in index.items() if day not in days
        }
        self._commit(version + 1, retained_index | self._write(df, version + 1))

    def _compacted(
        self, index: PartitionIndex, days: PartitionIndex, version: int
    ) -> PartitionIndex:
        """Compact each partition in ``days`` into a single directory and return the updated index."""
        retained_index = {
            day: write_ids for day, write_ids in index.items() if day not in days
        }
        return (
            retained_index | self._write(self._current_rows(days), version)
            if days
            else index
        )

    def _write(
        self, df: DataFrame, version: int, delete_when: Column | None = None
    ) -> PartitionIndex:
        """Write ``df`` to a new directory and return an index of only that write. Write IDs sort by version."""
        write_id = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        write_path = self._folder(write_id, _UNPARTITIONED_KEY)
        flagged_df = df.withColumn(
            "deleted", F.lit(False) if delete_when is None else delete_when
        )
        output_df = conform_to_schema(
            flagged_df, StructType([*self.schema, *build_schema(deleted=BOOLEAN)])
        )
        if self.day_column is None:
            output_df.write.parquet(write_path)
            return {_UNPARTITIONED_KEY: [write_id]}
        # Rebalance to avoid small files while still splitting partitions that are too large for one task.
        output_df.hint("rebalance", self.day_column).write.partitionBy(
            self.day_column
        ).parquet(write_path)
        partition_dirs = storage.list_child_names(
            self.spark, write_path, f"{self.day_column}="
        )
        return {name.partition("=")[2]: [write_id] for name in partition_dirs}

    def _current_rows(self, index: PartitionIndex) -> DataFrame:
        """Return the latest row per key, excluding deletes. Only partitions with multiple writes need a shuffle."""
        single_write_df = self._scan(
            {day: write_ids for day, write_ids in index.items() if len(write_ids) == 1}
        )
        multi_write_df = self._scan(
            {day: write_ids for day, write_ids in index.items() if len(write_ids) > 1}
        )
        values = F.struct(
            *[name for name in multi_write_df.columns if name not in self.key]
        )
        latest_df = (
            multi_write_df.groupBy(*self.key)
            .agg(F.max_by(values, "write").alias("row"))
            .select(*self.key, "row.*")
        )
        return (
            single_write_df.unionByName(latest_df)
            .filter(~F.col("deleted"))
            .select(*self.schema.names)
        )

    def _scan(self, index: PartitionIndex) -> DataFrame:
        schema = StructType([*self.schema, *build_schema(deleted=BOOLEAN, write=TEXT)])
        paths = [
            self._folder(write_id, day)
            for day, write_ids in index.items()
            for write_id in write_ids
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _folder(self, write_id: str, day: str) -> str:
        return f"{self.path}/write={write_id}" + (
            f"/{self.day_column}={day}" if day else ""
        )

    @property
    def _indexes(self) -> storage.VersionedMetadata:
        return storage.VersionedMetadata(self.spark, f"{self.path}/_index")

    @property
    def _names(self) -> storage.VersionedMetadata:
        return storage.VersionedMetadata(self.spark, f"{self.path}/_name")

    def _latest_index(self) -> tuple[int, PartitionIndex]:
        return self._indexes.latest()

    def _catalog_name(self) -> str | None:
        return self._names.latest()[1].get("name")

    def _commit(self, version: int, index: PartitionIndex) -> None:
        self._indexes.write(version, index)
        if (name := self._catalog_name()) and self.spark.catalog.tableExists(name):
            self._show_in_catalog(name)

    def _show_in_catalog(self, name: str) -> None:
        """Sync partitions changed since the version recorded in the catalog. Safe to retry after a failure."""
        path = storage.qualify_path(self.spark, self.path)
        initial_props = {_PATH_PROPERTY: path}
        catalog.create_external_table(
            self.spark,
            name,
            self.schema,
            path,
            partitions=[self.day_column],
            properties=initial_props,
        )
        props = catalog.get_table_properties(self.spark, name)
        if props.get(_PATH_PROPERTY) != path:
            raise FileExistsError(
                f"The catalog already has another table called {name}."
            )
        (version, index), published_index = self._latest_index(), self._indexes.read(
            int(props.get(_VERSION_PROPERTY, 0))
        )
        locations = {
            (day,): replace(self, path=path)._folder(write_id, day)
            for day, (write_id,) in index.items()
        }
        relocated = [(day,) for day in index if index[day] != published_index.get(day)]
        catalog.set_partitions(
            self.spark, name, [self.day_column], locations, relocated
        )
        catalog.set_table_properties(
            self.spark, name, {_VERSION_PROPERTY: str(version)}
        )
