"""Helpers for running vectorized code on executors in bounded batches and materializing intermediate results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context, copy_context
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from restockery.session import default_settings
from restockery.storage import (
    materialize,
    publish_file,
    qualify_path,
    scratch_folder,
    scratch_scope,
)

type Columns = Sequence[pa.Array | np.ndarray | Sequence]

_ROW_OVERHEAD = 64
_MAX_BUCKETS = 100_000
# Shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# For multi-megabyte rows that are already compressed. A reader holds one row group in memory at a time.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Workers constantly allocate and free multi-megabyte arrays. These settings let them reuse that memory;
# with the defaults, the kernel maps and zeroes new huge pages for each array.
_WORKER_ENVIRONMENT = {
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}


@cache
def _prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, so it need not be installed there, and tune their memory allocation."""
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    # An empty context keeps the folder out of any scratch scope: executors that start later need it too.
    path = f"{Context().run(scratch_folder, spark, 'code')}/{package.name}-{uuid.uuid4().hex}.zip"
    publish_file(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))


def _resolve_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    _prepare_workers(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    return (
        pa.table(list(columns), schema=arrow_schema)
        if len(columns)
        else arrow_schema.empty_table()
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields plain lists of columns."""
    arrow_schema = _resolve_arrow_schema(df, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of ``text``, or one longer text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD, dtype=np.int64
        )
        if len(cumulative_bytes):
            target_offsets = np.linspace(
                0, cumulative_bytes[-1], -(-cumulative_bytes[-1] // size) + 1
            )
            bounds = np.unique(
                np.searchsorted(cumulative_bytes, target_offsets, side="right")
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = 2**21,
) -> DataFrame:
    """Apply ``func`` to slices of about ``size`` bytes of the non-null column ``text``, without a shuffle."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches, size)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of rows sharing a ``key``. The caller must ensure group sizes are bounded."""
    arrow_schema = _resolve_arrow_schema(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two cogrouped DataFrames. Either side may be empty for a given key."""
    arrow_schema = _resolve_arrow_schema(left, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: _to_arrow_table(
            func(left_group, right_group), arrow_schema
        ),
        schema,
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up the shuffle files used to compute it."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_result(func: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``func`` and delete its intermediate scratch tables."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(stored, func(*args))


def materialize_bucketed(key: str, *dfs: DataFrame) -> DataFrame:
    """Like ``stored``, but for large binary rows, bucketed by ``key`` so that grouping by it needs no shuffle.

    The ``dfs`` are computed sequentially, so their shuffle files are never on disk at the same time.
    """
    spark = dfs[0].sparkSession
    table_name = f"restockery_scratch_{uuid.uuid4().hex}"
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    path = qualify_path(spark, f"{scratch_folder(spark, 'buckets')}/rows")
    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            for df in dfs:
                df.write.bucketBy(num_buckets, key).saveAsTable(
                    table_name,
                    "parquet",
                    "append",
                    path=path,
                    **_LARGE_ROW_WRITE_OPTIONS,
                )
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it keeps the files, and the DataFrame retains the bucketing metadata.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
