"""Run-length Burrows-Wheeler transform (BWT) index for computing matching statistics on one shard of text.

See Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space", SODA 2018, and
Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References", DCC 2021. The index
stores a few integers per BWT run and per text. Duplicate texts only lengthen existing runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from restockery.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)

# A suffix sort key packs two ranks and a position into one integer, using this many bits for each.
_SYMBOL_BITS = 21
MAX_SYMBOLS = 2**_SYMBOL_BITS
_SEPARATOR = 1


def _build_suffix_array(prefixes: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array by prefix doubling, given each suffix's first ``depth`` symbols as a packed integer."""
    suffixes = np.empty(len(prefixes), np.int32)
    ranks = np.empty(len(prefixes), np.int32)
    rows = np.arange(len(prefixes), dtype=np.int32)
    keys = prefixes << _SYMBOL_BITS | rows
    while len(keys):
        keys.sort()
        positions = keys & (MAX_SYMBOLS - 1)
        is_group_start = run_start_mask(keys >> _SYMBOL_BITS)
        suffixes[rows] = positions
        ranks[positions] = group_ranks = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = (
            group_ranks[tied].astype(np.int64) << _SYMBOL_BITS
            | ranks[positions + depth]
        ) << _SYMBOL_BITS | positions
        depth *= 2
    return suffixes


def _longest_common_extensions(
    prefixes: np.ndarray,
    depth: int,
    bit_width: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length of each suffix pair in ``left`` and ``right``. Paired positions must differ."""
    lengths = np.empty(len(left), np.int32)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        difference = prefixes[offset:][left] ^ prefixes[offset:][right]
        # The frexp exponent is the bit length of the XOR, which locates the first mismatching symbol.
        lengths[active] = (
            offset + (depth * bit_width - np.frexp(difference)[1]) // bit_width
        )
        equal = np.flatnonzero(difference == 0)
        active = active[equal]
        left = left[equal]
        right = right[equal]
        offset = offset + depth
    return lengths


def _build_run_lookup(run_bounds: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a constant-time lookup from row to run index, using rank queries on a bit vector of run starts."""
    is_run_start = np.zeros(run_bounds[-1] // 64 * 64 + 64, bool)
    is_run_start[run_bounds] = True
    words = np.packbits(is_run_start, bitorder="little").view("<u8")
    base_ranks = sizes_to_offsets(np.bitwise_count(words)) - 1
    return lambda rows: base_ranks[word_index := rows >> 6] + np.bitwise_count(
        words[word_index] << (~rows & 63).view(np.uint64)
    )


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length BWT index. ``run_bounds`` delimits the runs; ``targets`` is the LF mapping of each run's first row.

    ``above`` and ``below`` are the common prefix lengths, after the LF step, with the nearest suffix from another
    run, computed from the suffix samples at run boundaries. ``end_rows`` is where each text's traversal starts.
    """

    run_bounds: np.ndarray
    targets: np.ndarray
    above: np.ndarray
    below: np.ndarray
    end_rows: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, bounds: np.ndarray, copies: np.ndarray
    ) -> "RunLengthIndex":
        """Index a ragged array of bytes or word codes, where ``copies`` is each text's occurrence count."""
        if len(data) + len(bounds) > MAX_SYMBOLS:
            raise ValueError(f"A shard holds at most {MAX_SYMBOLS} symbols.")
        dtype = np.uint16 if data.itemsize == 1 else np.uint32
        alphabet = (
            np.cumsum(np.bincount(data, minlength=256) > 0) + _SEPARATOR
        ).astype(dtype)
        symbols = np.append(
            np.insert(alphabet[data], bounds[1:], _SEPARATOR), np.uint16(0)
        )
        bit_width = int(alphabet[-1]).bit_length()
        depth = 2 * _SYMBOL_BITS // bit_width
        prefixes = np.zeros(len(symbols), np.int64)
        for offset in range(depth):
            prefixes <<= bit_width
            prefixes[: len(symbols[offset:])] |= symbols[offset:]

        suffixes = _build_suffix_array(prefixes, depth)
        text_ids = np.repeat(
            np.arange(len(bounds), dtype=np.int32), np.append(np.diff(bounds) + 1, 1)
        )[suffixes]
        # Cap the copy count at two, since further copies add no new matches.
        rows = sizes_to_offsets(np.append(np.minimum(copies, 2), 1)[text_ids])
        bwt = symbols[suffixes - 1]
        run_offsets = np.append(np.flatnonzero(run_start_mask(bwt)), len(symbols))

        # The LF mapping concatenates the runs in symbol order and shifts their suffix samples back by one.
        order = np.argsort(bwt[run_offsets[:-1]], kind="stable")
        first_samples = (suffixes[run_offsets[:-1]] - 1)[order] % len(symbols)
        last_samples = (suffixes[run_offsets[1:] - 1] - 1)[order] % len(symbols)
        lcp = np.pad(
            _longest_common_extensions(
                prefixes, depth, bit_width, last_samples[:-1], first_samples[1:]
            ),
            1,
        )
        run_ranks = np.empty(len(order), np.int64)
        run_ranks[order] = np.arange(len(order))
        end_rows = np.empty(len(copies), np.int64)
        end_rows[text_ids[1 : len(bounds)]] = rows[1 : len(bounds)]
        run_bounds = rows[run_offsets]
        targets = sizes_to_offsets(np.diff(run_bounds)[order])[run_ranks]
        return cls(
            run_bounds, targets, lcp[run_ranks], lcp[1:][run_ranks], end_rows, bounds
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        All texts are traversed backward together using LF steps. The longest match is with the suffix in
        the row above or below. It grows by one while that neighbour is in the same run, and at a run
        boundary it resets to the match length with the adjacent run's sample.
        """
        sizes = np.diff(self.text_bounds)
        look_up_runs = _build_run_lookup(self.run_bounds)
        longest_first = np.argsort(-sizes)
        rows = self.end_rows[longest_first]
        ends = self.text_bounds[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        lengths = np.zeros(self.text_bounds[-1], np.int32)
        for step, num_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1], 1
        ):
            rows = rows[:num_active]
            runs = look_up_runs(rows)
            offsets = rows - self.run_bounds[runs]
            lcp_above = np.where(
                offsets == 0, self.above[runs], lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == self.run_bounds[runs + 1],
                self.below[runs],
                lcp_below[:num_active] + 1,
            )
            lengths[ends[:num_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = self.targets[runs] + offsets
        # All texts share one separator symbol, so clip matches that extend into the next text.
        return np.minimum(
            lengths,
            self.text_bounds[1:][offsets_to_row_indices(self.text_bounds)]
            - np.arange(len(lengths)),
        )
