"""Helpers for accessing the cluster's shared storage and materializing intermediate tables to truncate lineage."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
# Spark reports an unknown size as Long.MaxValue, scaled by the selected columns.
_UNKNOWN_SIZE = 2**52


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but percent-encode special characters for non-Hadoop libraries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables in the query plan of ``df``, ignoring those of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if ``folder`` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if name.startswith(prefix))


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within the same file system. Fail if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {path} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Atomically create a small control file. Fail if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


@dataclass(frozen=True)
class VersionedMetadata:
    """A small JSON object stored as one sequentially numbered file per version. Version 0 is empty."""

    spark: SparkSession
    folder: str

    def latest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing a long history."""
        low, high = 0, 1
        while exists(self.spark, self._path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if exists(self.spark, self._path(mid)) else (low, mid)
            )
        return low

    def read(self, version: int) -> dict:
        """Return the content of the given version."""
        return json.loads(read_text(self.spark, self._path(version))) if version else {}

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its content."""
        return (version := self.latest_version()), self.read(version)

    def write(self, version: int, content: dict) -> None:
        """Commit the next version. Fail if a concurrent writer has already committed it."""
        publish_file(
            self.spark, self._path(version), json.dumps(content, sort_keys=True)
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="restockery-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, to last until its ``scratch_scope`` or the JVM ends."""
    scratch_dir = f"{_get_checkpoint_dir(spark)}/restockery-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back in ``spark``, which defaults to the DataFrame's session.

    Unlike a cache, the table survives executor loss, and its size on disk tells the
    optimizer whether it is small enough to broadcast.
    """
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
