"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus row ``offsets``."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def extend_hash(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    return mix64(hashes * GOLDEN_RATIO_64 + next_hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def enumerate_elements(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within that row, given the row sizes."""
    offsets = sizes_to_offsets(sizes)
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(len(row_indices)) - offsets[row_indices]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to 0, and booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    if len(non_empty_rows):
        sums[..., non_empty_rows] = np.add.reduceat(
            values, offsets[non_empty_rows], axis=-1, dtype=dtype
        )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, the inverse indices, and the index of one occurrence of each hash."""
    # np.sort is much faster than np.argsort, so pack the index into the low bits of each value.
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_run_start = run_start_mask(sorted_hashes)
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return sorted_hashes.compress(is_run_start), codes, order.compress(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end (exclusive) indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def as_byte_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings or binaries, along with their row offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each string."""
    data, offsets = as_byte_array(strings)
    chunks = sliding_uint64(data)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    long_rows = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_rows] - 1) // 8
    long_row_indices, chunk_indices = enumerate_elements(n_tail_chunks)
    rows = long_rows[long_row_indices]
    byte_offsets = 8 * (chunk_indices + 1)
    tail_hashes = mix64(
        chunks[starts[rows] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[rows] - byte_offsets, 8)]
    )
    hashes[long_rows] += row_sums(
        extend_hash(byte_offsets.view(np.uint64), tail_hashes),
        sizes_to_offsets(n_tail_chunks),
    )
    return extend_hash(sizes.view(np.uint64), hashes)


def as_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
