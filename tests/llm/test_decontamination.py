"""Tests for benchmark decontamination against a brute-force search over all alignments."""

import random
from collections import Counter
from itertools import combinations

import pytest

from restockery.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.corpus import collect_by_id, make_documents, generate_text, table

BENCHMARK_WORDS = [f"item{index}" for index in range(30)]


def replace_words(words, indices):
    return " ".join(
        "changed" if index in indices else word for index, word in enumerate(words)
    )


def has_fuzzy_overlap(doc_words, item_words):
    """Return whether any alignment has a 13-word window with at least 11 matching words."""
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= index + shift < len(doc_words) and doc_words[index + shift] == word
            for index, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 13]) >= 11 for start in range(len(item_words))
        ):
            return True
    return False


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        SpacedSeeds(masks=("1111111",))


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    substitutions = [
        indices for count in (0, 2, 3) for indices in combinations(range(13), count)
    ]
    texts = [
        f"{generate_text(1, 9)} {replace_words(BENCHMARK_WORDS[5:18], indices)} {generate_text(2, 9)}"
        for indices in substitutions
    ]
    actual = collect_by_id(
        flag_contamination(
            make_documents(spark, texts),
            table(spark, "benchmark", [(1, " ".join(BENCHMARK_WORDS))]),
        )
    )
    expected = [
        (True, 1, 13 - len(indices)) if len(indices) < 3 else (False, 0, 0)
        for indices in substitutions
    ]
    assert [actual[doc_id][1:] for doc_id in range(len(texts))] == expected


def test_small_vocabulary_overlaps_match_brute_force(spark):
    rng = random.Random(4)
    texts, items = (
        [rng.choices("ab", k=rng.randint(11, 40)) for _ in range(count)]
        for count in (40, 6)
    )
    benchmark_df = table(spark, "benchmark", list(enumerate(map(" ".join, items))))
    actual = {
        row[1:3]
        for row in find_overlaps(
            make_documents(spark, map(" ".join, texts)), benchmark_df
        ).collect()
    }
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_fuzzy_overlap(text, item)
    }
    assert actual == expected and 10 < len(expected) < 200


def test_edge_case_rows(spark):
    item = " ".join(BENCHMARK_WORDS)
    uppercase_item = ",\n".join(BENCHMARK_WORDS).upper()
    short_item = generate_text("short", 8)
    benchmark_df = table(
        spark,
        "benchmark",
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "too short"),
            (None, short_item),
        ],
    )
    contaminated_rows = [
        (1, uppercase_item),
        (1, uppercase_item),
        (None, f"{generate_text(1, 200_000)} {item}"),
        (2, f"a {short_item} b"),
    ]
    clean_rows = [
        (1, "too short"),
        (None, None),
        (3, ""),
        (4, " ".join(BENCHMARK_WORDS[:8])),
        (5, " ".join(BENCHMARK_WORDS[8:16])),
    ]
    documents_df = table(spark, "documents", contaminated_rows + clean_rows)
    actual = Counter(
        row[:3] for row in flag_contamination(documents_df, benchmark_df).collect()
    )
    assert actual == Counter(
        [(doc_id, True, 1) for doc_id, _ in contaminated_rows]
        + [(doc_id, False, 0) for doc_id, _ in clean_rows]
    )
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns and Counter(
        row[:2] for row in decontaminated_df.collect()
    ) == Counter(clean_rows)


def test_empty_tables(spark):
    assert flag_contamination(
        make_documents(spark, []),
        table(spark, "benchmark", [(1, " ".join(BENCHMARK_WORDS))]),
    ).isEmpty()
    assert (
        not flag_contamination(
            make_documents(spark, [generate_text(1, 50)]), table(spark, "benchmark", [])
        )
        .first()
        .contaminated
    )
