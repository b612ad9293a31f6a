"""Tests for sequence packing against direct tokenizer output and a linear best-fit search."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from restockery.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    packed_pieces,
    assign_pieces_to_sequences,
    tokenize_into_pieces,
)
from restockery.llm.tables import get_tokenizer_path
from tests.llm.corpus import make_documents, generate_text, sample, table

EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            "",
            " \n",
            "ΟΔΟΣ ΟΔΟΣ. It's é ́x\xa0y\x1cz",
            "a<|endoftext|>b 12.5%",
            generate_text(1, 900),
        ]
    ),
    *[(7, "twice"), (7, "twice"), (None, "no id")],
]


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces[
                doc_id,
                piece_index,
                start,
                len(piece_tokens),
                zlib.crc32(piece_tokens.tobytes()),
            ] += 1
    return pieces


def sequence_lengths(assignments):
    lengths = defaultdict(int)
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 33))
def test_assigns_each_item_to_best_fit_bin(sizes, capacity):
    bin_loads = {}
    for size, (bin_id, offset) in zip(sizes, pack_best_fit(sizes, capacity)):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max(
                [0, *[load for load in bin_loads.values() if load + size <= capacity]]
            )
        )
        bin_loads[bin_id] = offset + size


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packed_sequences(spark, name, by_word):
    pieces_df = tokenize_into_pieces(
        table(spark, "documents", EDGE_CASE_ROWS),
        get_tokenizer_path(name),
        1,
        64,
        by_word,
    )
    assignments_df = assign_pieces_to_sequences(pieces_df, 64, lot_size=10)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(pieces_df, assignments_df).collect()
    }
    rows = assignments_df.collect()
    piece_bytes = [
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        for row in rows
    ]
    unpacked_pieces = Counter(
        (*row[:4], zlib.crc32(token_ids)) for row, token_ids in zip(rows, piece_bytes)
    )
    assert (
        unpacked_pieces
        == Counter(row[:5] for row in rows)
        == expected_pieces(EDGE_CASE_ROWS, name, 64)
    )
    assert max(sequence_lengths(rows)) == 64


def test_splits_only_documents_exceeding_sequence_length(spark):
    rows = pack_documents(make_documents(spark, ["a " * 4095, "a " * 4096])).collect()
    assert sorted(row[:4] for row in rows) == [
        (0, 0, 0, 4096),
        (1, 0, 0, 4096),
        (1, 1, 4096, 1),
    ]


def test_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).isEmpty()


def test_sample_packing_is_near_optimal(spark, small_dir):
    assignments = packed_pieces(spark, small_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in sample(small_dir, "documents")]
    assert Counter(row[:5] for row in assignments) == expected_pieces(
        rows, "word_bpe_49k.json", 4096
    )
    lengths = sequence_lengths(assignments)
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) / 4096 + 2
