"""Tests for near-duplicate clustering against brute-force, all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from restockery.llm.linking import SimilarityLinker
from restockery.llm.near_duplicates import (
    drop_near_duplicates,
    duplicate_classes,
    near_duplicate_classes,
)
from restockery.llm.weighted_sampling import weighted_minhash
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    tokenize_lowercase,
    generate_text,
    sample,
    table,
)


def brute_force_clusters(texts):
    """Return each text's cluster ID, defined as the smallest index in its near-duplicate cluster."""
    words_by_text = {text or "": tokenize_lowercase(text) for text in texts}
    shingle_counts = {
        text: Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for text, words in words_by_text.items()
    }
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log((1 + len(shingle_counts)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    shared_shingles = {
        text: {shingle for shingle in counts if doc_freq[shingle] > 1}
        for text, counts in shingle_counts.items()
    }
    cluster_ids = {
        text or "": index for index, text in reversed(list(enumerate(texts)))
    }
    for weights in (idf, dict.fromkeys(idf, 1)):
        totals = {
            text: sum(count * weights[shingle] for shingle, count in counts.items())
            for text, counts in shingle_counts.items()
        }
        for left, right in combinations(shingle_counts, 2):
            intersection = sum(
                min(shingle_counts[left][shingle], shingle_counts[right][shingle])
                * weights[shingle]
                for shingle in shared_shingles[left] & shared_shingles[right]
            )
            if intersection / (totals[left] + totals[right] - intersection) >= 0.8:
                min_id, max_id = sorted([cluster_ids[left], cluster_ids[right]])
                cluster_ids = {
                    text: min_id if cluster_id == max_id else cluster_id
                    for text, cluster_id in cluster_ids.items()
                }
    return [cluster_ids[text or ""] for text in texts]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("features", [3, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(features):
    rng = np.random.default_rng(features)
    keys, (left_weights, right_weights) = rng.integers(
        2**64, size=features, dtype=np.uint64
    ), rng.uniform(0.2, 9, (2, features))
    collision_rate = np.mean(
        weighted_minhash(keys, left_weights, 4000)
        == weighted_minhash(keys[::-1], right_weights[::-1], 4000)
    )
    assert collision_rate == pytest.approx(
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum(),
        abs=0.025,
    )


def test_variant_groups_transitive_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(9)
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    edited_text = apply_random_edits(rng, base_text, 9)
    chain = [
        " ".join(generate_text(3, 400).split()[start : start + 200])
        for start in range(0, 200, 12)
    ]
    texts = [
        None,
        "",
        " ",
        "one two",
        "ONE  two",
        "one three",
        *[base_text] * 20,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    # Two similar variant groups and many texts near the threshold leave many pairs unresolved after the first pivot.
    texts += [
        apply_random_edits(rng, source_text, rng.randint(1, 4))
        for source_text in (base_text, edited_text)
        for _ in range(150)
    ] + chain
    rng.shuffle(texts)
    actual = collect_by_id(near_duplicate_classes(make_documents(spark, texts)))
    expected = brute_force_clusters(texts)
    assert [actual[doc_id][1:] for doc_id in range(len(texts))] == [
        (cluster_id, cluster_id == doc_id) for doc_id, cluster_id in enumerate(expected)
    ]


def test_detects_near_duplicates_in_large_clusters(spark):
    words = generate_text(1, 200).split()

    def make_variant(variant_id, indices):
        return " ".join(
            f"edit{variant_id}" if index in indices else word
            for index, word in enumerate(words)
        )

    # Similarity to the original is 0.81 after four edits and 0.77 after five.
    near_duplicates = [
        make_variant(variant_id, {20, 60, 100, 140}) for variant_id in range(100)
    ]
    texts = [
        " ".join(words),
        *near_duplicates,
        make_variant(100, {20, 60, 100, 140, 180}),
        generate_text(2, 200),
    ]
    actual = collect_by_id(near_duplicate_classes(make_documents(spark, texts)))
    assert [actual[doc_id].class_id for doc_id in range(len(texts))] == [0] * 101 + [
        101,
        102,
    ]


def test_prunes_candidate_pairs_for_variants_with_different_deletions(
    spark, monkeypatch
):
    pair_counts = []
    original_open_pairs = SimilarityLinker._open_pairs

    def spy_open_pairs(linker, members_df):
        pairs_df = original_open_pairs(linker, members_df)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(SimilarityLinker, "_open_pairs", spy_open_pairs)
    rng = random.Random(5)
    words = generate_text(1, 300).split()
    deletions = [set(rng.sample(range(6, 294, 6), 8)) for _ in range(60)]
    texts = [
        " ".join(
            word for index, word in enumerate(words) if index not in deleted_indices
        )
        for deleted_indices in [set(), *deletions]
    ]
    actual = collect_by_id(near_duplicate_classes(make_documents(spark, texts)))
    assert [
        actual[doc_id].class_id for doc_id in range(len(texts))
    ] == brute_force_clusters(texts)
    assert sum(pair_counts) < len(texts)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 50)
    documents_df = table(
        spark,
        "documents",
        [(None, text), (5, text), (5, text), (6, text), (7, "b"), (7, "a"), (8, "a")],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    valid_results = [[(5, text), (7, "b"), (8, "a")], [(5, text), (7, "a")]]
    assert (
        deduplicated_df.columns == documents_df.columns
        and sorted(row[:2] for row in deduplicated_df.collect()) in valid_results
    )


def test_empty_input(spark):
    assert near_duplicate_classes(make_documents(spark, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, small_dir):
    rows = sorted(sample(small_dir, "documents"), key=lambda row: row["doc_id"])
    actual = collect_by_id(duplicate_classes(spark, small_dir))
    expected = brute_force_clusters([row["text"] for row in rows])
    assert [actual[row["doc_id"]].class_id for row in rows] == [
        rows[index]["doc_id"] for index in expected
    ]
