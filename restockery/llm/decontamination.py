"""Detect benchmark contamination in training documents, allowing for word substitutions.

Spaced seeds are hashes of the words selected by fixed, gapped masks; see Ma, Tromp and Li, "PatternHunter",
Bioinformatics 2002. The masks are chosen so that every overlap contains a complete seed, as in Kucherov,
Noé and Roytberg, "Multiseed Lossless Filtration", 2005. Matching seeds produce candidate alignments,
which are then verified.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.llm.arrays import as_list_array, hash_strings
from restockery.llm.runtime import map_batches, map_texts, stored
from restockery.llm.tables import read_corpus_table, row_key, sanitize_text
from restockery.llm.words import (
    encode_normalized_words,
    window_hashes,
    count_remaining_words,
)

_PUNCTUATION = r"[^\pL\pN]+"
# The Bloom filter is capped at 2 ** 29 bits (64 MiB). Each probe uses a different bit range of the seed.
_BLOOM_BITS_PER_SEED = 256
_MAX_BLOOM_INDEX_BITS = 29
_PROBE_SHIFTS = (0, 17, 35)


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration.

    An overlap is ``window`` aligned words with at most ``substitutions`` mismatches. Zeros in a mask mark
    skipped positions.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")

    def __post_init__(self):
        shifted_masks = [
            {start + pos for pos in mask}
            for mask in self.places
            for start in range(self.window - mask[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(mask.isdisjoint(mismatches) for mask in shifted_masks):
                raise ValueError(
                    f"No mask finds an overlap with substitutions at {mismatches}."
                )

    @property
    def places(self) -> list[list[int]]:
        """The word positions selected by each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    def matching_words(
        self, text: np.ndarray, item: np.ndarray, shift: int
    ) -> np.ndarray:
        """Return the item positions that match the text within an overlap, with the item aligned at word ``shift``."""
        start = max(0, -shift)
        end = min(len(item), len(text) - shift)
        is_match = text[start + shift : end + shift] == item[start:end]
        kernel = np.ones(self.window, int)
        overlaps = np.convolve(is_match, kernel) >= min(
            len(item), self.window - self.substitutions
        )
        return start + np.flatnonzero(
            is_match & (np.convolve(overlaps, kernel, "valid") > 0)
        )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter as a byte array. An oversized benchmark only sends more false positives to the join."""
    index_bits = min(
        (max(seeds.count(), 1) * _BLOOM_BITS_PER_SEED).bit_length(),
        _MAX_BLOOM_INDEX_BITS,
    )
    probes = F.array(
        *[
            F.shiftrightunsigned("seed", shift).bitwiseAND(2**index_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
    )
    cells = seeds.select(F.explode(probes).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("cell")
    )
    nonzero_cells = cells.agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    ).toArrow()
    bloom_filter = np.zeros(2**index_bits // 64, "<i8")
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter.view(np.uint8)


def _probe_bloom_filter(
    hashes: np.ndarray, starts: np.ndarray, bloom_filter: np.ndarray
) -> np.ndarray:
    for shift in _PROBE_SHIFTS:
        bit_indices = (hashes[starts] >> np.uint64(shift)).view(np.int64) & (
            8 * len(bloom_filter) - 1
        )
        starts = starts.compress(
            bloom_filter[bit_indices >> 3] >> (bit_indices & 7) & 1
        )
    return starts


def _extract_seeds(
    texts: DataFrame, config: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Return the word hashes, seeds and seed positions of each text.

    If ``bloom_filter`` is given, only seeds that pass it are kept. Texts with no seeds are dropped.
    """

    def extract_batch_seeds(batch: pa.RecordBatch) -> list:
        vocabulary, codes, offsets = encode_normalized_words(
            batch["text"], _PUNCTUATION
        )
        word_hashes = hash_strings(vocabulary)[codes]
        n_remaining = count_remaining_words(offsets)
        entries = []
        for positions in config.places:
            hashes = window_hashes(word_hashes, positions)
            starts = np.flatnonzero(n_remaining > positions[-1])
            starts = (
                _probe_bloom_filter(hashes, starts, bloom_filter.value)
                if bloom_filter
                else starts
            )
            entries.append(np.stack([starts, hashes[starts].view(np.int64)]))
        entries = np.concatenate(entries, axis=1)
        starts, hashes = entries[:, np.argsort(entries[0])]
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        rows, seed_offsets = np.unique(row_indices, return_index=True)
        seeds = pa.StructArray.from_arrays(
            [hashes, starts - offsets[row_indices]], ["seed", "place"]
        )
        hashed_texts = [
            word_hashes[offsets[row] : offsets[row + 1]].tobytes() for row in rows
        ]
        seeds_by_text = as_list_array(seeds, np.append(seed_offsets, len(row_indices)))
        return [
            batch["key"].take(rows),
            batch["id"].take(rows),
            hashed_texts,
            seeds_by_text,
        ]

    schema = "key binary, id long, words binary, seeds array<struct<seed: long, place: long>>"
    return stored(map_texts(texts, extract_batch_seeds, schema))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each overlapping ``doc_id`` and ``item_id`` pair with its ``matched_words`` and ``item_words`` counts.

    ``first_word`` is the match's start position in the document, and ``key`` is the document's ``row_key``.
    Matching ignores case and punctuation. Items too short for a window must match exactly and in full, and
    items shorter than every mask are too short to indicate contamination and never match. Only documents that
    pass a Bloom filter of the benchmark's seeds are materialized or shuffled.
    """
    benchmark_docs = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    items, texts = (
        df.select(
            row_key().alias("key"),
            F.col("doc_id").alias("id"),
            sanitize_text().alias("text"),
        )
        for df in (benchmark_docs, documents)
    )
    items = _extract_seeds(items, config).toDF("item", "item_id", "item_words", "seeds")
    item_seeds = items.select("item", F.inline("seeds").alias("seed", "item_place"))
    candidate_docs = _extract_seeds(
        texts,
        config,
        documents.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds)),
    )

    hits = candidate_docs.select("key", F.inline("seeds")).join(item_seeds, "seed")
    alignments = hits.groupBy("key", "item").agg(
        F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")
    )
    candidate_pairs = alignments.join(items.drop("seeds"), "item").join(
        candidate_docs.drop("seeds"), "key"
    )

    def verify_candidates(batches):
        for batch in batches:
            overlaps = []
            for row in batch.to_pylist():
                text, item = (
                    np.frombuffer(row[name], np.uint64)
                    for name in ("words", "item_words")
                )
                matches = {
                    shift: config.matching_words(text, item, shift)
                    for shift in row["shifts"]
                }
                if starts := [
                    shift + positions[0]
                    for shift, positions in matches.items()
                    if len(positions)
                ]:
                    n_matched = len(np.unique(np.concatenate(list(matches.values()))))
                    overlaps.append(
                        (
                            row["key"],
                            row["id"],
                            row["item_id"],
                            n_matched,
                            len(item),
                            min(starts),
                        )
                    )
            yield [list(column) for column in zip(*overlaps)]

    schema = "key binary, doc_id long, item_id long, matched_words long, item_words long, first_word long"
    return map_batches(candidate_pairs, verify_candidates, schema).distinct()


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching item count ``n_items`` and max ``matched_words``.

    Null and empty texts on either side never match, and an empty benchmark flags no rows. Rows with null or
    duplicate ids are evaluated independently on their own text. Other columns are ignored.
    """
    overlaps = find_overlaps(documents, benchmark, config)
    stats = overlaps.groupBy("key").agg(
        F.count("*").alias("n_items"), F.max("matched_words").alias("matched_words")
    )
    joined = documents.select("doc_id", row_key().alias("key")).join(
        stats, "key", "left"
    )
    counts = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("n_items", "matched_words")
    ]
    return joined.select(
        "doc_id", F.col("n_items").isNotNull().alias("contaminated"), *counts
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    contaminated_keys = stored(
        find_overlaps(documents, benchmark, config).select("key")
    )
    return documents.join(
        contaminated_keys, row_key() == contaminated_keys["key"], "left_anti"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 13 consecutive words with a benchmark item, allowing up to two substitutions."""
    return flag_contamination(
        *[
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        ]
    )
