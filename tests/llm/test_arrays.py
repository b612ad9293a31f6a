"""Tests for the array helpers, word splitting and shard entry serialization."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from restockery.llm.arrays import distinct_hashes, hash_strings, row_sums
from restockery.llm.runtime import slice_text_batches
from restockery.llm.shards import pack_entries, unpack_entries
from restockery.llm.words import split_words
from tests.llm.corpus import words_of

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0\0aé語")))
def test_splits_words_only_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(["sliced off", *texts])[1:])
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == [*map(words_of, texts)]


@hypothesis_settings
@given(st.lists(st.text("ab\0", max_size=30)))
def test_hashes_match_only_for_equal_strings(strings):
    hashes = hash_strings(pa.array(strings, pa.string())).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(strings, hashes)))


@hypothesis_settings
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
def test_distinct_hashes_distinguishes_values_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    keys, codes, indices = distinct_hashes(hashes)
    assert (
        keys.tolist() == sorted(set(values)) == hashes[indices].tolist()
        and keys[codes].tolist() == values
    )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2**64 - 1)), st.lists(st.floats(width=32, allow_nan=False))
)
def test_pack_entries_round_trip(keys, values):
    packed = pack_entries(np.array(keys, np.uint64), np.array(values, np.float32))
    assert [array.tolist() for array in unpack_entries(packed)] == [keys, values]


def test_empty_rows_sum_to_zero():
    assert row_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_batch_slicing_preserves_rows_without_splitting_text():
    texts = ["", "a" * 5000, *["b" * 100] * 40, ""]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})], 1000))
    assert (
        len(slices) > 5
        and [text for batch in slices for text in batch["text"].to_pylist()] == texts
    )
