"""Tests for token counts against a quadratic-time greedy longest-match tokenizer."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from restockery.llm.tables import get_tokenizer_path
from restockery.llm.token_counts import (
    LongestMatchAutomaton,
    count_word_pieces,
    read_vocabulary,
    word_piece_counts,
)
from tests.llm.corpus import collect_by_id, make_documents, sample, table, words_of


def count_greedy_tokens(word, vocabulary):
    remaining, count = f" {word}", 0
    while remaining:
        match_length = next(
            (
                length
                for length in range(len(remaining), 0, -1)
                if remaining[:length] in vocabulary
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.from_regex(r" ?[ab]{1,5}", fullmatch=True), min_size=5),
    st.lists(st.text("ab", min_size=1)),
)
def test_automaton_counts_match_greedy_tokenizer(vocabulary, words):
    assert [*map(LongestMatchAutomaton(vocabulary).count, words)] == [
        count_greedy_tokens(word, vocabulary) for word in words
    ]


def test_counts_edge_case_rows_with_wordpiece_vocabulary(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    rows = [(1, "abcdz abcdx\tabcd"), (2, None), (2, " "), (None, "a" + "b" * 200_000)]
    actual = Counter(
        map(
            tuple,
            count_word_pieces(table(spark, "documents", rows), vocabulary).collect(),
        )
    )
    assert actual == Counter(
        [(1, 3, 6, 1), (2, 0, 0, 0), (2, 0, 0, 0), (None, 1, 200_001, 0)]
    )
    assert count_word_pieces(make_documents(spark, []), vocabulary).isEmpty()


def test_sample_data_counts_match_greedy_tokenizer(spark, small_dir):
    vocabulary = set(read_vocabulary(get_tokenizer_path("piece_bpe_32k.model")))
    actual = collect_by_id(word_piece_counts(spark, small_dir))
    for row in sample(small_dir, "documents"):
        assert actual[row["doc_id"]].n_tokens == sum(
            count_greedy_tokens(word, vocabulary) or 1 for word in words_of(row["text"])
        )
