"""Exact substring deduplication using matching statistics on run-length indexes.

An index of the whole corpus does not fit on one machine, so it is sharded with all matches co-located:

1. Split texts into segments such that identical windows have the same anchor (``segments``).
2. Shuffle only positions and hashes to find duplicate anchors. Segments with a unique anchor cannot match.
3. Deduplicate the remaining segments, keeping their copy counts, and partition them by anchor. Each task
   indexes its segments and streams them through the index (``run_length_index``).
4. Split skewed anchors (too much text for one shard, as with a widely quoted passage) by recursing on
   their segments with a longer anchor. The maximum anchor length is the whole window.

The same steps find repeated word sequences, using words instead of bytes as symbols.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.llm.arrays import as_byte_array, run_start_mask, find_true_runs
from restockery.llm.run_length_index import RunLengthIndex
from restockery.llm.runtime import (
    map_batches,
    map_texts,
    stored,
    materialize_result,
    slice_text_batches,
)
from restockery.llm.segments import split_segments
from restockery.llm.tables import read_corpus_table, row_key
from restockery.llm.words import find_word_spans
from restockery.operators.frames import skew_join

type Span = tuple[int, int]

SHARD_BYTES = 2**18

_SEGMENT_SCHEMA = "key binary, copies long, position int, start int, size int, anchor long, recurs boolean, digest binary"
# Each recursion level reduces the number of windows per anchor by this factor.
_NARROWING = 20


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_length: int, by_words: bool
) -> DataFrame:
    """Segment rows of ``key``, ``copies`` and ``text``, keeping segments whose anchor occurs more than once."""

    def segment_batch(batch: pa.RecordBatch) -> list:
        columns = split_segments(batch["text"], window, anchor_length, by_words)
        return columns and [
            batch["key"].take(columns[0]),
            batch["copies"].take(columns[0]),
            *columns[1:],
        ]

    segments = stored(map_texts(texts, segment_batch, _SEGMENT_SCHEMA))
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("uses")
    )
    return skew_join(
        segments.drop("recurs"), anchor_counts.filter("uses > 1"), "anchor", "left_semi"
    )


def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, shard_bytes: int
) -> DataFrame:
    """Return each distinct segment's text, keyed by digest, with its ``anchor`` and the skew flag ``crowded``."""
    distinct_segments = segments.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "size")).alias("place"),
    )
    skewed_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(F.sum("place.size").alias("load"))
        .filter(F.col("load") > shard_bytes)
    )
    segment_locations = skew_join(
        distinct_segments, skewed_anchors, "anchor", "left"
    ).select("*", "place.*")
    return (
        texts.select("key", "text")
        .join(segment_locations, "key")
        .select(
            F.col("digest").alias("key"),
            "copies",
            F.substring("text", F.col("start") + 1, F.col("size")).alias("text"),
            "anchor",
            F.col("load").isNotNull().alias("crowded"),
        )
    )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor into shards, keeping all rows of an anchor in the same shard."""
    pending = []
    for batch in slice_text_batches(batches, shard_bytes):
        rows = pa.concat_batches([*pending, batch])
        last_anchor_start = np.flatnonzero(run_start_mask(rows["anchor"].to_numpy()))[
            -1
        ]
        if last_anchor_start:
            yield rows.slice(0, last_anchor_start)
        # Duplicate input rows produce duplicate segments. Drop them, as the copy count already includes them.
        remainder = rows.slice(last_anchor_start)
        pending = [
            remainder.take(pc.index_in(remainder["key"].unique(), remainder["key"]))
        ]
    yield from pending


def _search_shards(
    segment_texts: DataFrame, window: int, shard_bytes: int, by_words: bool
) -> DataFrame:
    """Return, per ``key``, the ranges [``first``, ``end``) of positions at which a repeated window starts."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in _rebatch_by_anchor(batches, shard_bytes):
            data, bounds = as_byte_array(shard["text"])
            if by_words:
                words = find_word_spans(data, bounds)
                data = words.strings.dictionary_encode().indices.to_numpy()
                bounds = words.bounds
            index = RunLengthIndex.build(data, bounds, shard["copies"].to_numpy())
            starts, ends = find_true_runs(index.matching_statistics() >= window)
            rows = np.searchsorted(bounds, starts, side="right") - 1
            yield [shard["key"].take(rows), starts - bounds[rows], ends - bounds[rows]]

    partitioned = segment_texts.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(partitioned, search_partition, "key binary, first int, end int")


def _find_repeated_windows(
    texts: DataFrame,
    window: int,
    windows_per_anchor: int,
    shard_bytes: int,
    by_words: bool,
) -> DataFrame:
    """Return, per ``key``, the ``firsts`` and ``ends`` of the maximal ranges of repeated-window start positions.

    Up to ``windows_per_anchor`` consecutive windows share an anchor.
    """
    segments = materialize_result(
        _find_shared_segments, texts, window, window - windows_per_anchor + 1, by_words
    )
    segment_texts = stored(_deduplicate_segments(segments, texts, shard_bytes))
    needs_split = F.col("crowded") & F.lit(windows_per_anchor > 1)
    matches = _search_shards(
        segment_texts.filter(~needs_split).drop("crowded"),
        window,
        shard_bytes,
        by_words,
    )
    if not segment_texts.filter(needs_split).isEmpty():
        next_windows_per_anchor = max(1, windows_per_anchor // _NARROWING)
        skewed_matches = materialize_result(
            _find_repeated_windows,
            segment_texts.filter(needs_split),
            window,
            next_windows_per_anchor,
            shard_bytes,
            by_words,
        )
        matches = matches.union(
            skewed_matches.select("key", F.inline(F.arrays_zip("firsts", "ends")))
        )

    matched_segments = segments.join(
        matches.withColumnRenamed("key", "digest"), "digest"
    )
    starts, ends = (
        F.sort_array(F.collect_set(F.col("position") + F.col(boundary)))
        for boundary in ("first", "end")
    )
    # The ranges are disjoint, so dropping boundaries that are both an end and a start merges adjacent ranges.
    merged_bounds = F.array_except(starts, ends).alias("firsts"), F.array_except(
        ends, starts
    ).alias("ends")
    return matched_segments.groupBy("key").agg(*merged_bounds)


def _merged(spans: list[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _get_covered_spans(repeats: pa.Array, window: int) -> list[list[Span]]:
    """Convert each text's ranges of window start positions to the spans those windows cover."""
    ranges_by_text = (
        zip(matches["firsts"], matches["ends"]) if matches else ()
        for matches in repeats.to_pylist()
    )
    return [
        [(start, end + window - 1) for start, end in ranges]
        for ranges in ranges_by_text
    ]


def _split_around_spans(text: bytes, spans: list[Span]) -> list[bytes]:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _decode_parts(parts: list[bytes]) -> str:
    return "".join(part.decode(errors="ignore") for part in parts)


def _remove_repeated_spans(
    batch: pa.RecordBatch, min_bytes: int, min_words: int | None
) -> list:
    texts = batch["text"].to_pylist()
    spans = list(map(_merged, _get_covered_spans(batch["byte_repeats"], min_bytes)))
    retained_parts = list(map(_split_around_spans, texts, spans))
    columns = [
        batch["carried"],
        spans,
        [b"".join(parts) for parts in retained_parts],
        [_decode_parts(parts) for parts in retained_parts],
    ]
    if min_words is None:
        return columns

    data, bounds = as_byte_array(batch["text"])
    words = find_word_spans(data, bounds)
    passage_word_counts = []
    cleaned_texts = []
    for row, passages in enumerate(
        _get_covered_spans(batch["word_repeats"], min_words)
    ):
        starts, ends = (
            words.starts[words.bounds[row] :],
            words.ends[words.bounds[row] :],
        )
        byte_spans = [
            (starts[start] - bounds[row], ends[end - 1] - bounds[row])
            for start, end in passages
        ]
        passage_word_counts.append(sum(end - start for start, end in _merged(passages)))
        cleaned_texts.append(
            _decode_parts(
                _split_around_spans(texts[row], _merged(spans[row] + byte_spans))
            )
        )
    return [*columns, passage_word_counts, cleaned_texts]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    carry: tuple[str, ...] = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the input.

    Returns the ``carry`` columns of every row, the maximal removed ``spans`` (byte offsets, end exclusive),
    ``kept_bytes``, and ``kept_text``, which also drops characters split by a span boundary. All occurrences
    are removed, including overlapping ones and those within one text; matches never cross text boundaries.
    Null text is treated as empty. Rows with null or duplicate ids are processed normally, so a duplicate row
    counts as a repeat of its text. Other columns are ignored.

    If ``min_words`` is set, the same rules also find repeated passages of at least that many words, regardless
    of byte length or the whitespace between words. The columns above are unchanged, and two are appended:
    ``n_passage_words``, the number of input words in such passages, and ``text_without_passages``, the text
    with both these passages and the ``spans`` removed.
    """
    if not 2 <= min_bytes <= shard_bytes <= SHARD_BYTES:
        raise ValueError(f"Expected 2 <= min_bytes <= shard_bytes <= {SHARD_BYTES}.")
    if min_words is not None and not 2 <= min_words <= shard_bytes:
        raise ValueError("Expected 2 <= min_words <= shard_bytes.")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    texts = documents.select(
        row_key().alias("key"),
        F.lit(1).alias("copies"),
        text,
        F.struct(*carry).alias("carried"),
    )

    def find_repeats(column_name: str, window: int, by_words: bool) -> DataFrame:
        windows_per_anchor = window - window // 4
        matches = materialize_result(
            _find_repeated_windows,
            texts.drop("carried"),
            window,
            windows_per_anchor,
            shard_bytes,
            by_words,
        )
        return matches.select("key", F.struct("firsts", "ends").alias(column_name))

    annotated = texts.join(
        find_repeats("byte_repeats", min_bytes, by_words=False), "key", "left"
    )
    carried_type = texts.schema["carried"].dataType.simpleString()
    schema = f"carried {carried_type}, spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"
    if min_words is not None:
        annotated = annotated.join(
            find_repeats("word_repeats", min_words, by_words=True), "key", "left"
        )
        schema += ", n_passage_words long, text_without_passages string"
    deduplicated = map_texts(
        annotated,
        lambda batch: _remove_repeated_spans(batch, min_bytes, min_words),
        schema,
    )
    return deduplicated.select("carried.*", *deduplicated.columns[1:])


def _removal_summary() -> list[Column]:
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return [
        (F.length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    ]


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``repeated_passages`` columns, the deduplicated ``text``, and results for repeats over 50 words.

    The counts and digest are computed on bytes, while the text also drops characters split by a span boundary.
    A 51-word passage is often under 400 bytes, so ``n_passage_words`` counts the words in such repeats,
    and ``text_without_passages`` is the text with those removed as well.
    """
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=51
    )
    text = F.col("kept_text").alias("text")
    return deduplicated.select(
        "doc_id", *_removal_summary(), text, "n_passage_words", "text_without_passages"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated substrings of 400+ bytes, and the SHA-256 of the remaining bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", *_removal_summary()
    )
