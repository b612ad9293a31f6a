"""Word tokenization for batches of texts. A word is a run of characters other than space and U+0009 to U+000D."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from restockery.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, hash_strings, mix64


class EncodedWords(NamedTuple):
    """Words in text order, encoded as ``codes`` into a ``vocabulary`` so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Words in text order as ``strings``, with their start and end byte offsets (end exclusive)."""

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and the offsets delimiting each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if is_nonempty.all():
        return words, bounds
    return words.filter(is_nonempty), bounds - np.searchsorted(
        np.flatnonzero(~is_nonempty), bounds
    )


def find_word_spans(data: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Find the words in a ragged byte array, which need not be valid UTF-8."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(data[is_word_byte]),
    ]
    strings = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return WordSpans(strings, starts, ends, np.searchsorted(starts, bounds))


def encode_words(texts: pa.Array) -> EncodedWords:
    """Dictionary-encode words without normalization."""
    words, bounds = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def encode_normalized_words(texts: pa.Array, strip_pattern: str) -> EncodedWords:
    """Dictionary-encode words after lowercasing and removing ``strip_pattern`` matches. Words left empty are dropped."""
    vocabulary, codes, bounds = encode_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), strip_pattern, ""
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[codes]
    is_nonempty = (pc.binary_length(normalized.dictionary).to_numpy() > 0)[codes]
    return EncodedWords(
        normalized.dictionary, codes[is_nonempty], sizes_to_offsets(is_nonempty)[bounds]
    )


def lower_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the offsets delimiting each text."""
    words, bounds = split_words(pc.ascii_lower(texts))
    return hash_strings(words), bounds


def count_remaining_words(bounds: np.ndarray) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def window_hashes(word_hashes: np.ndarray, offsets: list[int] | range) -> np.ndarray:
    """Combine the word hashes at the given ``offsets`` from each position into one hash, ignoring text boundaries."""
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in offsets:
        hashes *= GOLDEN_RATIO_64
        hashes[: max(len(word_hashes) - offset, 0)] += word_hashes[offset:]
    return mix64(hashes)
