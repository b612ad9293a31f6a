"""Read directory trees of text files as DataFrames. A missing directory is treated as empty."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery import storage
from restockery.operators.frames import empty_dataframe
from restockery.schemas import LONG, TEXT, TIMESTAMP_NTZ, build_schema

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_SCHEMA = build_schema(
    file_path=TEXT, modified_at=TIMESTAMP_NTZ, content=TEXT, file_size=LONG
)
_LINE_SCHEMA = build_schema(file_path=TEXT, line_no=LONG, line_text=TEXT)


def _relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return the input file's path relative to ``root``. Spark reports it as a percent-encoded URI."""
    root_depth = len(
        [part for part in storage.qualify_path(spark, root).split("/") if part]
    )
    decoded_uri = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.regexp_replace(decoded_uri, rf"\A(?:[^/]+/+){{{root_depth}}}", "")


def _as_file_rows(binary_files_df: DataFrame, root: str) -> DataFrame:
    return binary_files_df.select(
        _relative_file_path(binary_files_df.sparkSession, root).alias("file_path"),
        F.col("modificationTime").cast(TIMESTAMP_NTZ).alias("modified_at"),
        F.col("content").cast(TEXT),
        F.col("length").alias("file_size"),
    )


def read_whole_files(spark: SparkSession, root: str, subdir: str = "") -> DataFrame:
    """Return one row per file under ``root`` or its ``subdir``, with ``file_path`` relative to ``root``.

    Selecting only ``modified_at`` or ``file_size``, without ``content``, does not open any files.
    """
    if not storage.exists(spark, f"{root}/{subdir}"):
        return empty_dataframe(spark, _FILE_SCHEMA)
    return _as_file_rows(
        spark.read.load(f"{root}/{subdir}", "binaryFile", recursiveFileLookup=True),
        root,
    )


def stream_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ``read_whole_files``. Each path is read once, so producers must move complete files into place."""
    return _as_file_rows(
        spark.readStream.load(
            root, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        ),
        root,
    )


def read_numbered_lines(
    spark: SparkSession, root: str, subdir: str = "", names: str = "*"
) -> DataFrame:
    """Return ``file_path``, 1-based ``line_no`` and ``line_text`` for each line of files matching the ``names`` glob.

    Large files are split into blocks and read by multiple tasks. Lines are numbered within their block, then offset
    by the number of lines in the file's preceding blocks.
    """
    if not storage.exists(spark, f"{root}/{subdir}"):
        return empty_dataframe(spark, _LINE_SCHEMA)
    lines_df = spark.read.text(
        f"{root}/{subdir}", recursiveFileLookup=True, pathGlobFilter=names
    ).select(
        _relative_file_path(spark, root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    block_key = ["file_path", "block"]
    line_offset = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("count")
    offsets_df = (
        lines_df.groupBy(*block_key)
        .count()
        .select(*block_key, line_offset.alias("shift"))
    )
    return (
        lines_df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*block_key).orderBy("read_order")),
        )
        .join(offsets_df, block_key)
        .select(
            "file_path",
            (F.col("shift") + F.col("position")).alias("line_no"),
            "line_text",
        )
    )
