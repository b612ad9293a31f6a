"""Tests for substring and passage deduplication against brute-force sliding-window counts."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from restockery.llm.arrays import as_byte_array, find_true_runs
from restockery.llm.run_length_index import RunLengthIndex
from restockery.llm.repeats import (
    remove_repeats,
    repeated_passages,
    texts_without_repeats,
)
from tests.llm.corpus import collect_by_id, make_documents, generate_text, sample, table


def brute_force_deduplicate(texts, window_size):
    """Yield the duplicate byte spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for text, doc_hashes in zip(texts, window_hashes):
        duplicate_mask = np.zeros(len(text), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + window_size] = True
        yield list(zip(*find_true_runs(duplicate_mask))), np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def brute_force_passages(texts, min_bytes, min_words):
    """Yield each text's duplicate-passage word count and its content after byte- and word-level deduplication."""
    encoded = [(text or "").encode() for text in texts]
    ngrams = [
        list(zip(*(words[offset:] for offset in range(min_words))))
        for words in map(bytes.split, encoded)
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for text, doc_ngrams, (spans, _) in zip(
        encoded, ngrams, brute_force_deduplicate(texts, min_bytes)
    ):
        words, keep_mask = list(re.finditer(rb"\S+", text)), np.ones(len(text), bool)
        duplicate_starts = [
            index for index, ngram in enumerate(doc_ngrams) if counts[ngram] > 1
        ]
        for start, end in spans + [
            (words[index].start(), words[index + min_words - 1].end())
            for index in duplicate_starts
        ]:
            keep_mask[start:end] = False
        remaining_text = "".join(
            text[start:end].decode(errors="ignore")
            for start, end in zip(*find_true_runs(keep_mask))
        )
        yield len(
            {
                index + offset
                for index in duplicate_starts
                for offset in range(min_words)
            }
        ), remaining_text


def build_index(texts, copies):
    return RunLengthIndex.build(
        *as_byte_array(pa.array(texts, pa.binary())), np.array(copies)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from(b"ab\0\xff")).map(bytes), st.integers(1, 2)),
        min_size=1,
    )
)
def test_matching_statistics_return_longest_repeated_match_lengths(corpus):
    all_texts = [text for text, copies in corpus for _ in range(copies)]
    counts = Counter(
        text[start:end]
        for text in all_texts
        for end in range(len(text) + 1)
        for start in range(end)
    )
    expected = [
        sum(counts[text[start : end + 1]] > 1 for end in range(start, len(text)))
        for text, _ in corpus
        for start in range(len(text))
    ]
    assert build_index(*zip(*corpus)).matching_statistics().tolist() == expected


def test_index_size_does_not_grow_with_duplicates():
    text = generate_text(1, 100).encode()
    assert (
        len(build_index([text] * 50, [1] * 50).targets)
        <= len(build_index([text], [1]).targets) + 3
    )


def test_index_supports_word_ids_beyond_16_bits():
    word_ids = np.append(np.arange(70_000), [7, 8, 9]).astype(np.int32)
    lengths = RunLengthIndex.build(
        word_ids, np.array([0, 70_000, 70_003]), np.array([1, 1])
    ).matching_statistics()
    assert lengths.tolist() == [0] * 7 + [3, 2, 1] + [0] * 69_990 + [3, 2, 1]


def test_substring_deduplication_matches_brute_force(spark):
    passage = generate_text("passage", 20)
    boundary_text = generate_text("border", 20)[:60]
    texts = [
        *[
            None,
            "",
            "short",
            "short",
            "a" * 60,
            "b" * 61,
            "xyz" * 400,
            generate_text(1, 30),
            generate_text(1, 30),
        ],
        *[
            f"1{boundary_text}2",
            f"3{boundary_text}4",
            f"5{boundary_text[:59]}6",
            boundary_text[:30],
            boundary_text[30:],
        ],
        *[
            "é" + generate_text(2, 20, "dd") + "ä",
            "©" + generate_text(2, 20, "dd") + "ü",
            f"{generate_text(3, 15)} and {generate_text(3, 15)}",
        ],
        f"{generate_text(4, 15_000)} {passage} {generate_text(5, 15_000)}",
        # Repeat one passage enough to exceed the small shard size, which forces longer anchors.
        *[
            f"{generate_text(seed, 6)} {passage[seed % 5 :]} {generate_text(-seed, 6)}"
            for seed in range(10, 90)
        ],
    ]
    actual = collect_by_id(
        remove_repeats(make_documents(spark, texts), min_bytes=60, shard_bytes=600)
    )
    expected = dict(enumerate(brute_force_deduplicate(texts, 60)))
    assert {
        doc_id: ([*map(tuple, row.spans)], row.kept_bytes)
        for doc_id, row in actual.items()
    } == expected
    assert [actual[doc_id].kept_text for doc_id in (0, 4, 5, 9, 14)] == [
        "",
        "a" * 60,
        "",
        "12",
        "",
    ]


def test_passage_deduplication_matches_brute_force(spark):
    passage = generate_text("passage", 30).split()
    letters = "a b c d e f g h i j k l"
    texts = [
        *[
            None,
            "",
            " \n ",
            "x " * 12,
            "y " * 13,
            "u v w " * 200,
            generate_text(1, 90),
            generate_text(1, 90),
            "z" * 900,
        ],
        *[
            f"1 {letters} 2",
            "\t" + letters.replace(" ", " \r\n"),
            f"{letters}m",
            letters[:11],
            letters[12:],
        ],
        *[
            f"é{generate_text(2, 40, 'dd')}ä",
            f"©{generate_text(2, 40, 'dd')}ü",
            f"{generate_text(3, 15)} and {generate_text(3, 15)}",
        ],
        *[
            generate_text(4, 12),
            generate_text(4, 12).replace(" ", "  "),
            generate_text(4, 12).replace(" ", "\xa0"),
        ],
        *[
            " ".join(letter * 300 for letter in "abcdefghijklm") + suffix
            for suffix in (" 3", " 4")
        ],
        *[
            generate_text(7, 12),
            generate_text(8, 12),
            f"{generate_text(7, 12)}\n{generate_text(8, 12)}",
        ],
        " ".join([generate_text(5, 70_000), *passage, generate_text(6, 100)]),
        # Repeat one passage enough to exceed the small shard size, which forces longer anchors.
        *[
            (" " * (1 + n % 3)).join(
                [generate_text(n, 6), *passage[n % 5 :], generate_text(-n, 6)]
            )
            for n in range(10, 90)
        ],
    ]
    actual = collect_by_id(
        remove_repeats(make_documents(spark, texts), shard_bytes=600, min_words=12)
    )
    passage_results = {
        doc_id: (row.n_passage_words, row.text_without_passages)
        for doc_id, row in actual.items()
    }
    assert passage_results == dict(enumerate(brute_force_passages(texts, 400, 12)))
    assert [passage_results[doc_id] for doc_id in (3, 4, 9, 11)] == [
        (0, texts[3]),
        (13, " "),
        (12, "1  2"),
        (0, texts[11]),
    ]
    byte_results = {
        doc_id: ([*map(tuple, row.spans)], row.kept_bytes)
        for doc_id, row in actual.items()
    }
    assert byte_results == dict(enumerate(brute_force_deduplicate(texts, 400)))


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    long_passage, short_passage, duplicate_text = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("xyz", (51, 50, 51))
    )
    rows = [
        (1, f"a {long_passage} b"),
        (None, f"c {long_passage} d"),
        (1, f"e {short_passage} f"),
        (2, f"g {short_passage} h"),
        (3, duplicate_text),
        (3, duplicate_text),
    ]
    table(spark, "documents", rows).write.parquet(str(tmp_path / "documents.parquet"))
    deduplicated_df = texts_without_repeats(spark, str(tmp_path))
    expected = [
        (51, "a  b"),
        (51, "c  d"),
        (0, rows[2][1]),
        (0, rows[3][1]),
        (51, ""),
        (51, ""),
    ]
    actual = deduplicated_df.select(
        "doc_id", "text", "n_passage_words", "text_without_passages"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, *output_fields) for row, output_fields in zip(rows, expected)
    )


def test_distinguishes_rows_by_text_when_ids_are_duplicate_or_null(spark):
    duplicate_text = generate_text(1, 80)
    unique_text = generate_text(2, 80)
    null_id_text = generate_text(3, 80)
    documents_df = table(
        spark,
        "documents",
        [
            (1, duplicate_text),
            (1, duplicate_text),
            (1, unique_text),
            (None, null_id_text),
            (None, None),
        ],
    )
    actual = Counter(
        (row.doc_id, row.kept_text) for row in remove_repeats(documents_df).collect()
    )
    assert actual == Counter(
        [(1, ""), (1, ""), (1, unique_text), (None, null_id_text), (None, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()


def test_sample_data_matches_brute_force(spark, small_dir):
    rows = sample(small_dir, "documents")
    actual = collect_by_id(repeated_passages(spark, small_dir))
    for row, (spans, remaining_bytes) in zip(
        rows, brute_force_deduplicate([row["text"] for row in rows], 400)
    ):
        total_bytes = len(row["text"].encode())
        assert actual[row["doc_id"]][1:] == (
            total_bytes,
            total_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
