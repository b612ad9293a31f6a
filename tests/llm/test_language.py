"""Tests for language mixture estimation on synthetic languages and held-out documents."""

from collections import Counter

import numpy as np
import pytest

from restockery.llm.language import (
    estimate_proportions,
    fit_languages,
    identify_languages,
    predicted_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    generate_text,
    sample,
    table,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, language), language)
        for seed in range(5)
        for language in SYLLABLES
    ]
    return fit_languages(
        table(
            spark,
            "documents",
            [*rows, (None, None, "aa"), (7, "unlabelled"), (8, "12 34", "zz")],
        )
    )


def test_estimated_proportions_maximize_likelihood():
    likelihoods = np.random.default_rng(1).random((2, 500), np.float32) ** np.float32(
        [[2], [3]]
    )
    max_log_likelihood = max(
        np.log([proportion, 1 - proportion] @ likelihoods).sum()
        for proportion in np.linspace(0, 1, 1001)
    )
    _, log_likelihoods = estimate_proportions(
        likelihoods, np.array([500]), np.ones((2, 1), bool)
    )
    assert log_likelihoods[0] == pytest.approx(max_log_likelihood, abs=0.2)


def test_recovers_mixtures_and_ignores_single_foreign_word(spark, model):
    mixtures = [{"bb": 1}, {"aa": 0.7, "cc": 0.3}, {"dd": 0.5, "aa": 0.3, "bb": 0.2}]
    texts = [
        " ".join(
            generate_text("new", int(proportion * 300), language)
            for language, proportion in mixture.items()
        )
        for mixture in mixtures
    ]
    actual = collect_by_id(
        identify_languages(
            make_documents(spark, [*texts, f"{texts[0]} {generate_text(1, 1, 'dd')}"]),
            model,
        )
    )
    for doc_id, mixture in enumerate([*mixtures, mixtures[0]]):
        assert actual[doc_id].proportions == pytest.approx(mixture, abs=0.02)
        assert actual[doc_id].lang_pred == next(iter(mixture))
        assert actual[doc_id].score == pytest.approx(max(mixture.values()), abs=0.02)


def test_edge_case_rows(spark, model):
    long_text = f"{generate_text(1, 40_000)} {generate_text(1, 60_000, 'cc')}"
    rows = [
        (1, None),
        (1, ""),
        (None, "12 + 3 = 15 😀"),
        (2, long_text, "bb"),
        (3, "語"),
        (4, "SCHUNG!"),
    ]
    actual = identify_languages(table(spark, "documents", rows), model).collect()
    predictions = Counter(
        (row.doc_id, row.lang_pred) for row in actual if row.doc_id != 3
    )
    assert predictions == Counter(
        [(1, "und"), (1, "und"), (None, "und"), (2, "cc"), (4, "bb")]
    )
    assert all(
        row.score < 0.5 and row.lang_pred in SYLLABLES
        for row in actual
        if row.doc_id == 3
    )
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in actual
    )


def test_empty_tables(spark, model):
    assert (
        model.languages == list(SYLLABLES)
        and identify_languages(make_documents(spark, []), model).isEmpty()
    )
    untrained_model = fit_languages(make_documents(spark, []))
    assert identify_languages(
        make_documents(spark, ["some text"]), untrained_model
    ).first()[1:] == ("und", 0, {})


def test_holdout_accuracy_on_sample_data(spark, small_dir):
    actual = collect_by_id(predicted_languages(spark, small_dir))
    holdout_rows = [
        row for row in sample(small_dir, "documents") if actual[row["doc_id"]].held_out
    ]
    assert (
        sum(actual[row["doc_id"]].lang_pred == row["lang"] for row in holdout_rows)
        >= 0.98 * len(holdout_rows)
        > 250
    )
