"""Sharded key-value tables (64-bit keys, numeric values) and their request and reply messages.

Each block of documents sends each distinct key once, so hot keys cause no skew and the shards stay
balanced. A block's keys for one shard are shuffled as a single compressed row, and the reply holds only
values, in request order. This takes about a fifth of the bytes needed for one row per key.
"""

import marshal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.llm.arrays import sizes_to_offsets, distinct_hashes, run_start_mask
from restockery.llm.runtime import map_cogroups, map_groups

MESSAGE_SCHEMA = "shard long, block long, payload binary"
SPECTRUM_LIMIT = 16

_KEYS_PER_SHARD = 2**20
_SHARD_COUNTS_SCHEMA = "shard long, entries binary, spectrum array<long>, replies array<struct<block: long, payload: binary>>"


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays, compressing each byte plane (the nth byte of every value) separately."""
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for values in arrays:
        planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        used_bits = np.bitwise_or.reduce(
            values.view(f"u{values.itemsize}"), keepdims=True
        ).view(np.uint8)
        compressed_planes = {
            int(byte_index): compressor.compress(planes[byte_index].copy())
            for byte_index in np.flatnonzero(used_bits)
        }
        packed.append((values.dtype.str, len(values), compressed_planes))
    return marshal.dumps(packed)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by ``pack``."""
    decompressor = zstandard.ZstdDecompressor()
    arrays = []
    for dtype, length, compressed_planes in marshal.loads(payload):
        values = np.zeros(length, dtype)
        for byte_index, plane in compressed_planes.items():
            values.view(np.uint8)[byte_index :: values.itemsize] = np.frombuffer(
                decompressor.decompress(plane), np.uint8
            )
        arrays.append(values)
    return arrays


def pack_entries(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode ascending keys and ``pack`` them with any value arrays."""
    return pack(np.diff(keys, prepend=np.uint64(0)), *values)


def unpack_entries(payload: bytes) -> list[np.ndarray]:
    """Deserialize the keys and value arrays written by ``pack_entries``."""
    deltas, *values = unpack(payload)
    return [np.cumsum(deltas, out=deltas), *values]


def shard_count(spark: SparkSession, num_keys: int) -> int:
    """Return a shard count that uses all cores and limits each shard to about a million keys."""
    return max(
        2, spark.sparkContext.defaultParallelism, -(-num_keys // _KEYS_PER_SHARD)
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorted keys have sorted shard ids."""
    return (keys // np.uint64(-(-(2**64) // num_shards))).view(np.int64)


def build_messages(
    block: int, num_shards: int, keys: np.ndarray, *values: np.ndarray
) -> list:
    """Build the ``MESSAGE_SCHEMA`` columns that route a block's ascending distinct ``keys`` and values to shards."""
    shard = assign_shards(keys, num_shards)
    bounds = [*np.flatnonzero(run_start_mask(shard)), len(keys)]
    payloads = [
        pack_entries(*[column[start:end] for column in (keys, *values)])
        for start, end in zip(bounds, bounds[1:])
    ]
    return [shard[bounds[:-1]], [block] * len(payloads), payloads]


def unpack_messages(received: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the concatenated keys and values of a shard's messages, and the offsets delimiting each message."""
    messages = [unpack_entries(payload.as_py()) for payload in received["payload"]]
    return [np.concatenate(column) for column in zip(*messages)], sizes_to_offsets(
        [len(keys) for keys, *_ in messages]
    )


def _aggregate_shard(received: pa.Table) -> list:
    received = received.sort_by("block")
    (keys, counts), bounds = unpack_messages(received)
    distinct_keys, codes, first_indices = distinct_hashes(keys)
    totals = np.bincount(codes, counts).astype(np.int64)
    reply_values = totals[codes]
    is_owner = np.zeros(len(keys), bool)
    is_owner[first_indices] = True
    replies = [
        {"block": block, "payload": pack(reply_values[start:end], is_owner[start:end])}
        for block, start, end in zip(received["block"].to_pylist(), bounds, bounds[1:])
    ]
    spectrum = np.bincount(
        np.minimum(totals, SPECTRUM_LIMIT), minlength=SPECTRUM_LIMIT + 1
    )
    return [
        received["shard"][:1],
        [pack_entries(distinct_keys, totals)],
        [spectrum],
        [replies],
    ]


def aggregate_counts(messages: DataFrame) -> DataFrame:
    """Sum the counts in ``messages`` by key, returning one row per ``shard``.

    ``entries`` holds the shard's keys and totals, and ``spectrum`` is a histogram of the totals, clipped at
    ``SPECTRUM_LIMIT``. ``replies`` gives each block the totals of its keys and flags the keys it owns.
    Each key is owned by exactly one block, so the blocks together can process every distinct key once.
    """
    return map_groups(messages, "shard", _aggregate_shard, _SHARD_COUNTS_SCHEMA)


def extract_replies(shard_counts: DataFrame) -> DataFrame:
    """Explode the replies from ``aggregate_counts`` into message rows."""
    return shard_counts.select("shard", F.inline("replies"))


def _look_up_shard(requests: pa.Table, shard: pa.Table) -> list:
    if not requests.num_rows:
        return []
    default_entries = np.zeros(1, np.uint64), np.zeros(1, np.uint8)
    keys, values = (
        unpack_entries(shard["entries"][0].as_py())
        if shard.num_rows
        else default_entries
    )
    (requested_keys,), bounds = unpack_messages(requests)
    distinct_keys, codes, _ = distinct_hashes(requested_keys)
    indices = np.minimum(np.searchsorted(keys, distinct_keys), len(keys) - 1)
    reply_values = (values[indices] * (keys[indices] == distinct_keys))[codes]
    return [
        requests["shard"],
        requests["block"],
        [pack(reply_values[start:end]) for start, end in zip(bounds, bounds[1:])],
    ]


def look_up_keys(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Look up the requested keys in a table of ``shard`` and ``entries`` and return replies. Missing keys map to 0."""
    return map_cogroups(
        requests,
        table.select("shard", "entries"),
        "shard",
        _look_up_shard,
        MESSAGE_SCHEMA,
    )


def unpack_replies(replies: pa.Table) -> list[np.ndarray]:
    """Concatenate the arrays from all replies to one block, aligned with the keys it sent."""
    unpacked = [
        unpack(payload.as_py()) for payload in replies.sort_by("shard")["payload"]
    ]
    return [np.concatenate(column) for column in zip(*unpacked)]
