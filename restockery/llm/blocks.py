"""Tokenize documents once and store their words in compact blocks for multi-pass operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restockery.llm.arrays import as_list_array, sizes_to_offsets, distinct_hashes
from restockery.llm.runtime import map_texts, materialize_bucketed
from restockery.llm.shards import pack_entries, unpack_entries
from restockery.llm.tables import sanitize_text
from restockery.llm.words import lower_word_hashes

BLOCK_BYTES = 2**23


class WordBlock(NamedTuple):
    """A document batch's lowercased words, dictionary-encoded as ``codes`` into a ``vocabulary`` of word hashes."""

    number: int
    doc_ids: pa.Array
    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def open(cls, batch: pa.Table | pa.RecordBatch) -> "WordBlock":
        """Deserialize the block in the first row of a batch of ``build_word_blocks`` output."""
        vocabulary, codes, sizes = unpack_entries(batch["words"][0].as_py())
        return cls(
            batch["block"][0].as_py(),
            batch["doc_ids"][0].values,
            vocabulary,
            codes,
            sizes_to_offsets(sizes),
        )


def _encode_block(batch: pa.RecordBatch) -> list:
    hashes, offsets = lower_word_hashes(batch["text"])
    vocabulary, codes, _ = distinct_hashes(hashes)
    # Give frequent words small codes for better compression. Ties stay in ascending hash order.
    order = np.argsort(-np.bincount(codes), kind="stable")
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.arange(len(order))
    packed_words = pack_entries(vocabulary[order], ranks[codes], np.diff(offsets))
    return [
        as_list_array(batch["doc_id"], np.array([0, len(batch)])),
        [len(batch)],
        [len(hashes)],
        [packed_words],
    ]


def build_word_blocks(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode about ``block_bytes`` of text per row, bucketed so that grouping by ``block`` avoids a shuffle."""
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    blocks = map_texts(
        texts,
        _encode_block,
        "doc_ids array<long>, n_docs long, n_words long, words binary",
        block_bytes,
    )
    return materialize_bucketed(
        "block", blocks.withColumn("block", F.monotonically_increasing_id())
    )


def count_docs_and_words(blocks: DataFrame) -> tuple[int, int]:
    """Return the total document and word counts."""
    n_docs, n_words = blocks.agg(F.sum("n_docs"), F.sum("n_words")).first()
    return n_docs or 0, n_words or 0
