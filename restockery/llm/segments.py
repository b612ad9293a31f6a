"""Split texts into overlapping segments so that identical windows fall in segments with the same anchor.

A window's anchor (minimizer) is the minimum hash of its fixed-length substrings; see Schleimer, Wilkerson
and Aiken, "Winnowing", SIGMOD 2003. It depends only on the window's contents. A segment is a run of
consecutive windows with the same anchor, so each window belongs to exactly one segment. Window and anchor
lengths are measured in symbols, which are either bytes or words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from restockery.llm.arrays import (
    GOLDEN_RATIO_64,
    as_byte_array,
    sliding_uint64,
    enumerate_elements,
    hash_strings,
    run_start_mask,
)
from restockery.llm.words import find_word_spans

_WINDOWS_PER_STEP = 2**16


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` symbols by repeatedly doubling the hashed length."""
    width = 8 if length >= 8 and data.itemsize == 1 else 1
    hashes = (
        sliding_uint64(data)[: len(data) - 7] if width == 8 else data.astype(np.uint64)
    ) * GOLDEN_RATIO_64
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= GOLDEN_RATIO_64
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk, the positions where the anchor changes, those anchors, and whether each recurs in the chunk."""
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window - 1],
            anchor_length,
        )
        min_hashes = _sliding_minimum(hashes, window - anchor_length + 1)
        change_points = np.flatnonzero(run_start_mask(min_hashes))
        anchors = min_hashes[change_points]
        candidates = np.sort(hashes.compress(hashes <= anchors.max()))
        yield chunk_start + change_points, anchors, np.searchsorted(
            candidates, anchors, side="right"
        ) - np.searchsorted(candidates, anchors) > 1


def split_segments(
    texts: pa.Array, window: int, anchor_length: int, by_words: bool = False
) -> list:
    """Return segments as columns: row index, ``position``, ``start``, ``size``, ``anchor``, ``recurs`` and ``digest``.

    ``start`` and ``size`` are in bytes. The ``position`` in the text and the ``digest`` are based on symbols.
    ``recurs`` is true whenever the anchor occurs twice in the segment, which may then match itself. A
    segment is shorter than two windows, and a text shorter than one window produces no segments.
    """
    data, text_bounds = as_byte_array(texts)
    bounds = text_bounds
    if by_words:
        words = find_word_spans(data, text_bounds)
        data = hash_strings(words.strings)
        bounds = words.bounds
    if len(data) < window:
        return []
    change_points, anchors, recurs = map(
        np.concatenate, zip(*_anchor_runs(data, window, anchor_length))
    )
    run_starts = np.union1d(change_points, bounds[bounds < len(data)])
    rows = np.searchsorted(bounds, run_starts, side="right") - 1
    window_counts = np.maximum(
        np.minimum(np.append(run_starts[1:], len(data)), bounds[rows + 1] - window + 1)
        - run_starts,
        0,
    )

    # Cap the windows per segment. Only periodic text keeps an anchor longer than it takes to slide through a window.
    max_windows = window - anchor_length + 1
    run_index, part_index = enumerate_elements(-(-window_counts // max_windows))
    starts = run_starts[run_index] + part_index * max_windows
    sizes = (
        np.minimum(window_counts[run_index] - part_index * max_windows, max_windows)
        + window
        - 1
    )
    anchor_index = np.searchsorted(change_points, starts, side="right") - 1
    data_view = memoryview(data)
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    digests = [xxhash.xxh3_128_digest(data_view[start:end]) for start, end in spans]
    rows = rows[run_index]
    positions = starts - bounds[rows]
    if by_words:
        starts, sizes = (
            words.starts[starts],
            words.ends[starts + sizes - 1] - words.starts[starts],
        )
    return [
        rows,
        positions,
        starts - text_bounds[rows],
        sizes,
        anchors[anchor_index].view(np.int64),
        recurs[anchor_index],
        digests,
    ]
