"""Test result tables, lake tables and scratch storage under reruns and interrupted writes."""

import shutil
import uuid
from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from restockery import storage
from restockery.operators.frames import from_records
from restockery.schemas import DATE, LONG, TEXT, build_schema
from restockery.session import run_concurrently
from restockery.sinks.append_table import AppendTable
from restockery.sinks.keyed_table import KeyedTable
from restockery.sources import catalog
from tests.support import (
    Stopped,
    to_multiset,
    get_parquet_mtimes,
    collect_rows,
    stopping_at,
)

SCHEMA = build_schema(day=DATE, sku=TEXT, units=LONG)
MON, TUE = date(2025, 12, 1), date(2025, 12, 2)


@pytest.fixture
def frame(spark):
    return lambda *rows: from_records(
        spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )


@pytest.fixture(params=["day", None])
def any_table(request, spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ("day", "sku"), request.param, max_writes=2
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ("day", "sku"), "day")


def test_unwritten_table_does_not_exist_and_reads_as_empty(table):
    assert not table.exists()
    assert table.read().schema == SCHEMA and table.read().isEmpty()


def test_upsert_overwrites_matching_keys_and_preserves_other_rows(any_table, frame):
    any_table.upsert(frame((MON, "A", 1), (MON, None, 2), (TUE, "A", 3)))
    any_table.upsert(frame((MON, "A", None), (MON, None, 5), (MON, "C", 6)))
    assert collect_rows(any_table.read()) == to_multiset(
        (MON, "A", None), (MON, None, 5), (MON, "C", 6), (TUE, "A", 3)
    )


def test_deleted_keys_stay_deleted_after_compaction_and_can_be_reinserted(
    any_table, frame
):
    delete_condition = F.col("units") == 0
    any_table.upsert(frame((MON, "A", 1), (MON, "B", 2)), delete_condition)
    any_table.upsert(frame((MON, "A", 0), (MON, "NEVER", 0)), delete_condition)
    assert collect_rows(any_table.read()) == to_multiset((MON, "B", 2))
    any_table.upsert(frame((MON, "B", 0), (MON, "C", 3)), delete_condition)
    assert (
        collect_rows(any_table.read()) == to_multiset((MON, "C", 3))
        and len(any_table.unused_folders()) == 3
    )
    any_table.upsert(frame((MON, "A", 4)), delete_condition)
    assert collect_rows(any_table.read()) == to_multiset((MON, "A", 4), (MON, "C", 3))


def test_replace_overwrites_partition_without_deleting_files(table, frame):
    table.replace(frame((MON, "A", 1), (MON, "B", 2), (TUE, "A", 3)))
    snapshot_df = table.read()
    original_mtimes = get_parquet_mtimes(table.path)
    table.replace(frame((MON, "B", 9)), [MON])
    assert collect_rows(table.read()) == to_multiset((MON, "B", 9), (TUE, "A", 3))
    table.replace(frame(), [MON])
    assert (
        collect_rows(table.read())
        == collect_rows(table.read([TUE]))
        == to_multiset((TUE, "A", 3))
    )
    assert (
        snapshot_df.count() == 3
        and original_mtimes.items() <= get_parquet_mtimes(table.path).items()
    )


def test_interrupted_upsert_is_not_visible_and_can_be_retried(table, frame):
    table.upsert(frame((MON, "A", 1), (MON, "B", 2)))
    with stopping_at(storage, "publish_file"):
        table.upsert(frame((MON, "A", 7)))
    assert (
        collect_rows(table.read()) == to_multiset((MON, "A", 1), (MON, "B", 2))
        and not table.unused_folders()
    )
    table.upsert(frame((MON, "A", 7)))
    assert collect_rows(table.read()) == to_multiset((MON, "A", 7), (MON, "B", 2))
    assert len(table.unused_folders()) == 1


def test_append_new_prunes_partitions_and_pushes_down_range_filter(
    spark, tmp_path, frame, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "day", ["sku"])
    appended_dfs = []
    table.append(frame((MON, "A", 1), (TUE, "A", 2), (TUE, "M", 3), (TUE, None, 4)))
    monkeypatch.setattr(AppendTable, "append", lambda _, df: appended_dfs.append(df))
    table.append_new(frame((TUE, "M", 3), (TUE, "N", 5), (TUE, None, 4)), SCHEMA.names)
    (df,) = appended_dfs
    assert collect_rows(df) == to_multiset((TUE, "N", 5)) and all(
        str(TUE) in path for path in df.inputFiles()
    )
    assert "GreaterThanOrEqual(sku,M)" in df._jdf.queryExecution().toString()


def test_published_table_exposes_only_current_rows_across_writers(spark, table, frame):
    def read_published_rows():
        return collect_rows(spark.sql(f"SELECT day, sku, units FROM {table_name}"))

    table_name = f"default.published_{uuid.uuid4().hex}"
    table.upsert(frame((MON, "A", 1), (MON, "B", 2), (TUE, "A", 3)))
    table.upsert(frame((MON, "A", 4)))
    table.publish_as(table_name)
    table.publish_as(table_name)
    assert read_published_rows() == to_multiset(
        (MON, "A", 4), (MON, "B", 2), (TUE, "A", 3)
    )

    other_writer = KeyedTable(spark, table.path, SCHEMA, table.key, "day")
    other_writer.upsert(frame((MON, "A", 5), (MON, "B", 0)), F.col("units") == 0)
    assert read_published_rows() == to_multiset((MON, "A", 5), (TUE, "A", 3))
    with stopping_at(catalog, "set_partitions"):
        other_writer.replace(frame((MON, "C", 6)), [MON])
    other_writer.replace(frame(), [TUE])
    assert (
        read_published_rows()
        == collect_rows(table.read())
        == to_multiset((MON, "C", 6))
    )


def test_publish_rejects_name_used_by_another_table(spark, table, tmp_path):
    table_name = f"default.taken_{uuid.uuid4().hex}"
    catalog.create_external_table(
        spark, table_name, SCHEMA, str(tmp_path / "other"), partitions=["day"]
    )
    with pytest.raises(FileExistsError):
        table.publish_as(table_name)


def test_versioned_metadata_returns_latest_version(spark, tmp_path):
    metadata = storage.VersionedMetadata(spark, str(tmp_path))
    assert metadata.latest() == (0, {})
    for version in range(1, 12):
        metadata.write(version, {"number": version})
        assert metadata.latest() == (version, {"number": version})


def test_control_file_is_never_overwritten(spark, tmp_path):
    storage.publish_file(spark, f"{tmp_path}/1.json", "première")
    with pytest.raises(FileExistsError):
        storage.publish_file(spark, f"{tmp_path}/1.json", "second")
    assert storage.read_text(spark, f"{tmp_path}/1.json") == "première"


def test_only_new_keys_are_appended(spark, tmp_path, frame):
    lake_table = AppendTable(spark, str(tmp_path / "lake"), SCHEMA, "day")
    lake_table.append_new(frame((MON, "A", 1), (MON, None, 2)), ["day", "sku"])
    lake_table.append_new(
        frame((MON, "A", 8), (MON, None, 8), (TUE, "A", 3)), ["day", "sku"]
    )
    assert collect_rows(lake_table.read()) == to_multiset(
        (MON, "A", 1), (MON, None, 2), (TUE, "A", 3)
    )
    assert lake_table.days() == [MON, TUE]


def test_temporary_files_from_aborted_append_are_not_committed(spark, tmp_path, frame):
    lake_table = AppendTable(spark, str(tmp_path), SCHEMA, "day")
    lake_table.append(frame((MON, "A", 1)))
    shutil.copytree(
        tmp_path / f"day={MON}",
        tmp_path / "_temporary/0/task_1_0001_m_000000" / f"day={TUE}",
    )
    lake_table.append(frame((TUE, "A", 1)))
    assert collect_rows(lake_table.read()) == to_multiset((MON, "A", 1), (TUE, "A", 1))


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    create_scratch_dir = partial(storage.scratch_folder, spark, "test")
    unscoped_dir = create_scratch_dir()
    with pytest.raises(Stopped), storage.scratch_scope():
        scoped_dirs = [
            create_scratch_dir(),
            *run_concurrently(spark, create_scratch_dir, create_scratch_dir),
        ]
        assert all(storage.exists(spark, path) for path in scoped_dirs)
        raise Stopped
    assert unscoped_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert storage.exists(spark, unscoped_dir) and not any(
        storage.exists(spark, path) for path in scoped_dirs
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")
