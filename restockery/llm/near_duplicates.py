"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts.
2. Weight each shingle by its term frequency times ``1 + ln((1 + number of texts) / (1 + document frequency))``.
3. Prune texts with too much weight in unique shingles to reach the threshold with any other text.
4. Sketch the remaining texts with consistent weighted sampling, and band the sketches into LSH buckets.
5. Verify bucket members by exact weighted Jaccard, and merge the links into classes (``linking``).

A large cluster of near duplicates makes its own shingles frequent, so IDF downweights the common text and
upweights each edit. Steps 3 to 5 therefore also run with plain term frequency weights, which do not depend on
other texts. The final classes combine the links from both weightings.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restockery.llm import shards
from restockery.llm.arrays import (
    sizes_to_offsets,
    distinct_hashes,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from restockery.llm.blocks import WordBlock, count_docs_and_words, build_word_blocks
from restockery.llm.linking import ROUNDING_TOLERANCE, VECTOR_SCHEMA, SimilarityLinker
from restockery.llm.runtime import map_batches, map_cogroups, stored, materialize_result
from restockery.llm.tables import read_corpus_table
from restockery.llm.weighted_sampling import band_keys, weighted_minhash
from restockery.llm.words import window_hashes, count_remaining_words
from restockery.operators.frames import skew_join

# TF runs first because it resolves the large clusters, where TF-IDF would leave many pairs to verify.
_WEIGHTINGS = ("tf", "tf-idf")


def _deduplicate_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row for each id in ``ids``, choosing the row with the smallest text hash."""
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        ids.toDF("doc_id"), "doc_id", "left_semi"
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    return rows.withColumn("rank", rank).filter("rank = 1").select("row.*")


def _map_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``original``, the smallest id with identical text."""
    digest = F.min_by(
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), F.xxhash64("text")
    )
    digests = stored(
        documents.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(digest.alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return skew_join(digests, originals, "digest").drop("digest")


def _extract_shingles(
    block: WordBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles, each text's sorted shingle codes, their counts, and the per-text offsets."""
    lengths = np.diff(block.bounds)
    words = np.insert(
        block.vocabulary[block.codes],
        np.repeat(block.bounds[1:], np.maximum(shingle_words - lengths, 0)),
        0,
    )
    offsets = sizes_to_offsets(np.maximum(lengths, shingle_words))
    is_full_window = count_remaining_words(offsets) >= shingle_words
    shingles, codes, _ = distinct_hashes(
        window_hashes(words, range(shingle_words)).compress(is_full_window)
    )
    occurrences = np.sort(
        offsets_to_row_indices(offsets).compress(is_full_window) << 32 | codes
    )
    run_starts = np.flatnonzero(run_start_mask(occurrences))
    text_offsets = np.searchsorted(
        occurrences[run_starts], np.arange(len(offsets)) << 32
    )
    return (
        shingles,
        occurrences[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(occurrences)),
        text_offsets,
    )


def _build_sketches(
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    bands: int,
    rows_per_band: int,
) -> DataFrame:
    """Build ``VECTOR_SCHEMA`` rows for the texts that could have a near duplicate under each ``weighting``."""
    blocks = build_word_blocks(texts)
    n_texts, n_words = count_docs_and_words(blocks)
    n_shards = shards.shard_count(texts.sparkSession, n_texts + n_words)

    def count_doc_freqs(batches):
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = WordBlock.open(row)
            shingles, codes, _, _ = _extract_shingles(block, shingle_words)
            yield shards.build_messages(
                block.number, n_shards, shingles, np.bincount(codes)
            )

    def sketch_block(row: pa.Table, replies: pa.Table) -> list:
        block = WordBlock.open(row)
        shingles, codes, term_freqs, offsets = _extract_shingles(block, shingle_words)
        doc_freqs = shards.unpack_replies(replies)[0][codes]
        idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs))
        sketches = []
        for weighting, factors in zip(_WEIGHTINGS, (1, idf)):
            weights = (term_freqs * factors).astype(np.float32)
            total, shared = (
                row_sums(values.astype(float), offsets)
                for values in (weights, weights * (doc_freqs > 1))
            )
            for i in np.flatnonzero(shared >= (threshold - ROUNDING_TOLERANCE) * total):
                text_slice = slice(offsets[i], offsets[i + 1])
                vector = shingles[codes[text_slice]], weights[text_slice]
                buckets = band_keys(
                    weighted_minhash(*vector, bands * rows_per_band), bands
                )
                shared_vector = [
                    values[doc_freqs[text_slice] > 1].tobytes() for values in vector
                ]
                sketches.append(
                    (
                        weighting,
                        block.doc_ids[i].as_py(),
                        total[i],
                        shared[i],
                        buckets,
                        *shared_vector,
                    )
                )
        return [list(column) for column in zip(*sketches)]

    frequencies = stored(
        shards.extract_replies(
            shards.aggregate_counts(
                map_batches(blocks, count_doc_freqs, shards.MESSAGE_SCHEMA)
            )
        )
    )
    return map_cogroups(
        blocks, frequencies, "block", sketch_block, f"weighting string, {VECTOR_SCHEMA}"
    )


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    rows_per_band: int = 5,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the smallest id in its connected component) and a ``kept`` flag.

    Two texts are linked if the weighted Jaccard similarity of their shingles is at least ``threshold`` under
    TF-IDF or TF weights. With the default bands, LSH misses one in 20,000 pairs at a similarity of 0.8 and one
    in two million at 0.85. ASCII letters are lowercased before words are compared.

    A text shorter than a shingle is treated as one shingle, so null, empty and blank texts form one class.
    Rows with a null id are dropped, and rows with the same id are deduplicated by keeping the smallest text
    hash. Other columns are ignored.
    """
    id_mapping = materialize_result(_map_exact_duplicates, documents)
    texts = _deduplicate_by_id(
        documents.select("doc_id", "text"),
        id_mapping.filter("doc_id = original").select("original"),
    )
    vectors = materialize_result(
        _build_sketches, texts, threshold, shingle_words, bands, rows_per_band
    )
    components = None
    for weighting in _WEIGHTINGS:
        linker = SimilarityLinker(
            vectors.filter(F.col("weighting") == weighting).drop("weighting"), threshold
        )
        components = materialize_result(linker.components, components)
    class_id = F.coalesce("component", "original")
    labelled = id_mapping.join(components, F.col("original") == F.col("node"), "left")
    return labelled.select(
        "doc_id",
        class_id.alias("class_id"),
        (class_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one row per class, with all its columns: the row with the smallest id, breaking ties by text hash."""
    classes = materialize_result(near_duplicate_classes, documents, threshold)
    return _deduplicate_by_id(documents, classes.filter("kept").select("doc_id"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, using five-word shingles and a 0.8 threshold."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
