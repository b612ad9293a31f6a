"""Write files with exact names, which Spark's built-in writers do not support."""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restockery import storage
from restockery.functions.aggregates import total
from restockery.session import default_settings

# Limit batches by byte size: a row may contain an entire file, and a worker holds several copies of each batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def write_named_files(fragments_df: DataFrame, output_dir: str) -> int:
    """Write ``text`` in ``position`` order to each ``file_path`` under ``output_dir`` and return the file count.

    Fragments are sorted and concatenated in parallel into chunks of at most one Arrow batch, so the
    task that writes a large file only has to stream its chunks. Each file is written to a hidden
    temporary path and then renamed, so retries and reruns replace it in full and readers never see
    a partial file.
    """
    root_uri = re.sub(
        r"\As3[an]:", "s3:", storage.as_uri(fragments_df.sparkSession, output_dir)
    )

    # Both functions are nested so they are serialized with the task and executors do not need this package installed.
    def concat_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = pa.concat_arrays(
                [
                    pa.array([0], pa.int32()),
                    pc.run_end_encode(batch["file_path"]).run_ends,
                ]
            )
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["text"]),
                pa.scalar(b"", batch["text"].type),
            )
            yield batch.take(offsets[:-1]).set_column(2, "text", chunks)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["file_path"].to_pylist(), batch["text"])
        )
        file_count = 0
        for file_path, file_chunks in groupby(chunks, key=itemgetter(0)):
            parent_dir = f"{root}/{file_path}".rpartition("/")[0]
            temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
            fs.create_dir(parent_dir)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, text in file_chunks:
                    stream.write(text.as_buffer())
            fs.move(temp_path, f"{root}/{file_path}")
            file_count += 1
        yield pa.record_batch({"written": pa.array([file_count], pa.int64())})

    sort_cols = ["file_path", "position"]
    binary_df = fragments_df.select(*sort_cols, F.col("text").cast("binary"))
    chunks_df = (
        binary_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(concat_fragments, binary_df.schema)
    )
    # Write cost depends on file count rather than size, so small partitions must not be coalesced into a few tasks.
    num_writers = fragments_df.sparkSession.sparkContext.defaultParallelism
    counts_df = (
        chunks_df.repartition(num_writers, "file_path")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(write_partition, "written long")
    )
    with default_settings(fragments_df.sparkSession, _ARROW_BATCH_CONF):
        return counts_df.agg(total("written")).first()[0]
