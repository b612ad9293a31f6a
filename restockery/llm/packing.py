"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024.
"""

from array import array
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from restockery.llm.arrays import (
    sizes_to_offsets,
    as_byte_array,
    distinct_hashes,
    enumerate_elements,
    hash_strings,
)
from restockery.llm.runtime import map_groups, map_texts, stored
from restockery.llm.tables import read_corpus_table, sanitize_text, get_tokenizer_path
from restockery.llm.words import split_words

CAPACITY = 4096
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long"
_MAX_CACHE_BYTES = 2**26
_WORDS_PER_CALL = 64


class _CachingEncoder:
    """A tokenizer wrapper with a size-limited cache of token ids, keyed by word hash."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids = pa.array([], pa.large_binary())

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Return each word's token ids. Words are batched to amortize call overhead, then split again by offset."""
        ids = array("I")
        offsets = array("q")
        token_counts = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoding = self.tokenizer.encode(
                " ".join(words[start : start + _WORDS_PER_CALL]),
                add_special_tokens=False,
            )
            ids.extend(encoding.ids)
            offsets.extend(map(itemgetter(0), encoding.offsets))
            token_counts.append(len(encoding))
        word_starts = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        token_starts = np.asarray(offsets) + np.repeat(
            word_starts[:-1:_WORDS_PER_CALL], token_counts
        )
        return _as_binary_array(
            np.asarray(ids), np.searchsorted(token_starts, word_starts)
        )

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text in full, returning the flattened token ids and per-text offsets."""
        ids = [
            np.uint32(self.tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), sizes_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize word by word, encoding only cache misses. Matches ``whole`` if the tokenizer drops whitespace."""
        if self.ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words, text_offsets = split_words(texts)
        hashes, codes, first_indices = distinct_hashes(hash_strings(words))
        positions = np.searchsorted(self.hashes, hashes)
        is_new = (
            self.hashes.take(positions, mode="clip") != hashes
            if len(self.hashes)
            else np.ones(len(hashes), bool)
        )

        self.hashes = np.insert(self.hashes, positions[is_new], hashes[is_new])
        self.rows = np.insert(
            self.rows, positions[is_new], len(self.ids) + np.arange(is_new.sum())
        )
        self.ids = pa.concat_arrays(
            [
                self.ids,
                self._encode_words(words.take(first_indices[is_new]).to_pylist()),
            ]
        )
        data, word_offsets = as_byte_array(
            self.ids.take(self.rows[positions + np.cumsum(is_new) - is_new][codes])
        )
        return data.view("<u4"), word_offsets[text_offsets] // 4


def _as_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str) -> _CachingEncoder:
    return _CachingEncoder(tokenizer_json)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split only rows longer than ``capacity`` into pieces of that size.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``, ``ids`` (little-endian uint32) and
    ``ids_crc32``. ``by_word`` is several times faster, but requires a tokenizer that drops whitespace.
    A null or empty text yields one piece containing only ``end_id``. Null and duplicate document ids pass
    through, and other columns are ignored.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batch(batch):
        encoder = _get_worker_encoder(tokenizer_json.value)
        ids, offsets = (encoder.by_word if by_word else encoder.whole)(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        row, piece = enumerate_elements(-(-token_counts // capacity))
        length = np.minimum(token_counts[row] - piece * capacity, capacity)
        return (
            batch["doc_id"].take(row),
            piece,
            piece * capacity,
            length,
            _as_binary_array(ids, sizes_to_offsets(length)),
        )

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return map_texts(
        texts, tokenize_batch, f"{_PIECE_SCHEMA}, ids binary", size=2**23
    ).withColumn("ids_crc32", F.crc32("ids"))


class OpenBins:
    """Bins indexed by remaining capacity, using a segment tree whose nodes store the maximum of their subtree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most_room = [0] * (2 * self.leaves)
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self.leaves + remaining
        tree = self.most_room
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2

    def add(self, bin_id: int, remaining: int) -> None:
        """Register ``bin_id`` with its ``remaining`` capacity."""
        self.with_room[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``size`` and return its id and remaining capacity, or ``None`` if none fits."""
        node, tree = 1, self.most_room
        if tree[node] < size:
            return None
        while node < self.leaves:
            node = 2 * node + (tree[2 * node] < size)
        remaining = node - self.leaves
        bin_id = self.with_room[remaining].pop()
        if not self.with_room[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining


def pack_best_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Assign items in order to their best-fit bins, opening new bins as needed. Return each bin id and offset."""
    bins = OpenBins(capacity)
    n_bins = 0
    placements = []
    for size in sizes:
        if not 0 < size <= capacity:
            raise ValueError(
                f"A piece of {size} tokens does not fit sequences of {capacity}."
            )
        bin_id, remaining = bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        placements.append((bin_id, capacity - remaining))
        bins.add(bin_id, remaining - size)
    return placements


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, lot_size: int = 2**16
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row from ``tokenize_into_pieces``, dropping the ``ids`` column.

    Pieces are hash-partitioned into lots of about ``lot_size``. Each lot therefore follows the corpus's length
    distribution, and packing lots independently costs about one partially filled sequence per lot. Pieces of
    equal length are ordered by document id and piece, so the result does not depend on input partitioning.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    piece_metadata = stored(pieces.select(*columns))
    n_lots = max(1, -(-piece_metadata.count() // lot_size))

    def pack_lot(lot):
        lot = lot.sort_by(
            [("length", "descending"), *[(name, "ascending") for name in columns]]
        )
        bin_ids, offsets = np.array(
            pack_best_fit(lot["length"].to_pylist(), capacity)
        ).T
        return (
            *lot.select(columns).columns,
            bin_ids * n_lots + lot["lot"].to_numpy(),
            offsets,
        )

    pieces_with_lot = piece_metadata.withColumn(
        "lot", F.pmod(F.xxhash64(*columns), F.lit(n_lots))
    )
    return map_groups(
        pieces_with_lot,
        "lot",
        pack_lot,
        f"{_PIECE_SCHEMA}, ids_crc32 long, sequence_id long, offset long",
    )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for masking."""
    join_key = F.struct("doc_id", "piece", "ids_crc32").alias("key")
    piece_tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    joined = placements.select(
        join_key, "sequence_id", "offset", "doc_id", "length"
    ).join(piece_tokens, "key")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return joined.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize ``documents`` with a public word-level vocabulary and assign the pieces to 4,096-token sequences."""
    return assign_pieces_to_sequences(
        tokenize_into_pieces(
            documents, get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``pack_documents`` on all documents in ``data_dir``."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))
