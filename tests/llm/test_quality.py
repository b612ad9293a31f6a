"""Tests for quality filtering: rule counts, the binomial bound and the false rejection guarantee on unlabelled documents."""

import math
import random
from collections import Counter

import pytest

from restockery.llm.quality import (
    binomial_upper_bound,
    calibrate_cutoffs,
    evaluate_quality,
    quality_verdicts,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    generate_text,
    sample,
    table,
    words_of,
)


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


@pytest.mark.parametrize("failures, trials", [(0, 59), (3, 40), (25, 900)])
def test_upper_bound_matches_exact_binomial_cdf(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    cdf = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert cdf == pytest.approx(0.05)


def test_applies_only_base_checks_to_edge_case_rows_without_labels(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a\na\r\na\n\n\n",
        "é語\xa0#|<",
        "x " * 9,
        "x " * 8,
        generate_text(1, 19),
        generate_text(1, 20),
    ]
    texts += [
        f"{generate_text(2, 9)} {generate_text(3, n_filler_words)} {generate_text(2, 9)}"
        for n_filler_words in (41, 42)
    ] + [generate_text(4, 100_000)]
    rows = [*enumerate(texts), (8, texts[8]), (None, "no id")]
    result_df = evaluate_quality(
        table(spark, "documents", rows), table(spark, "labels", [(8, None), (None, 1)])
    )
    expected = Counter(
        (doc_id, *base_counts(text), not base_counts(text)[-1]) for doc_id, text in rows
    )
    assert Counter(row[:8] for row in result_df.collect()) == expected


def test_empty_input(spark):
    assert evaluate_quality(
        make_documents(spark, []), table(spark, "labels", [])
    ).isEmpty()


def test_relaxes_cutoffs_for_stratum_with_symbol_heavy_good_documents(spark):
    # Synthetic low-quality documents are prose with a run of symbols. Good documents in the "code" stratum have some too.
    rng = random.Random(6)
    groups = [
        ("prose", 1, 6000, 0, 6),
        ("code", 1, 400, 0, 40),
        (None, 1, 400, 0, 6),
        ("rare", 1, 30, 0, 6),
    ]
    groups += [
        ("prose", 0, 600, 12, 16),
        ("code", 0, 50, 200, 300),
        (None, 0, 20, 50, 60),
        ("rare", 0, 10, 50, 60),
    ]
    cases = [
        (stratum, label, rng.randint(*symbol_range))
        for stratum, label, count, *symbol_range in groups
        for _ in range(count)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 30) + "#" * n_symbols, stratum)
        for doc_id, (stratum, _, n_symbols) in enumerate(cases)
    ]
    labels = [
        (doc_id, label) for doc_id, (_, label, _) in enumerate(cases) if doc_id % 2
    ] * 2
    actual = collect_by_id(
        evaluate_quality(
            table(spark, "documents", rows), table(spark, "labels", labels)
        )
    )

    def get_retention_rate(*group):
        kept_flags = [
            actual[doc_id].kept
            for doc_id, case in enumerate(cases)
            if case[:2] == group and not doc_id % 2
        ]
        return sum(kept_flags) / len(kept_flags)

    assert all(
        get_retention_rate(stratum, 1) >= 0.95 and get_retention_rate(stratum, 0) <= 0.1
        for stratum in ("prose", "code", None)
    )
    factors = {row.stratum: row.factor for row in actual.values()}
    assert (
        factors["code"] > 2 * factors["prose"]
        and factors["rare"] is None
        and get_retention_rate("rare", 0) == 1
    )


@pytest.mark.parametrize(
    "other_sizes, certified",
    [([1] * 50 + [58], {"main"}), ([59], set()), ([72], {"0"})],
)
def test_splits_significance_level_only_among_strata_large_enough_to_certify(
    spark, other_sizes, certified
):
    # With zero failures, certifying a 5% risk takes 59 examples at a 5% significance level and 72 at half that level.
    stratum_sizes = {
        "main": 60,
        **{str(index): size for index, size in enumerate(other_sizes)},
    }
    rows = [
        (stratum, True, 0, 100)
        for stratum, size in stratum_sizes.items()
        for _ in range(size)
    ]
    holdout_df = spark.createDataFrame(
        rows, "stratum string, good boolean, n_symbols long, word_chars long"
    )
    assert {
        row.stratum
        for row in calibrate_cutoffs(holdout_df, {"symbols": 0.1}, 0.05, 0.05).collect()
    } == certified


def test_sample_counts_match_reference_and_false_rejection_rate_is_bounded(
    spark, small_dir
):
    actual = collect_by_id(quality_verdicts(spark, small_dir))
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        row["doc_id"]: base_counts(row["text"])
        for row in sample(small_dir, "documents")
    }
    good_rows = [
        actual[label["doc_id"]]
        for label in sample(small_dir, "labels")
        if label["quality"]
    ]
    assert sum(not row.kept and not row.base_failed for row in good_rows) <= 0.05 * len(
        good_rows
    )
