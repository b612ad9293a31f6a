"""Tests for Katz backoff scores against a recursive, dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from restockery.llm.katz import RESERVED_MASS, fit_katz, score_documents, trigram_scores
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    tokenize_lowercase,
    generate_text,
    sample,
    table,
)

START, END = " ", "\n"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        self.totals = {
            context: word_counts.total()
            for context, word_counts in self.followers.items()
        }
        self.spectra = defaultdict(Counter)
        for context, word_counts in self.followers.items():
            self.spectra[len(context)].update(word_counts.values())
        self.weight, self.unknown_words = (
            cache(self.weight),
            len(self.followers[()]) + 1,
        )

    def grams(self, text):
        tokens = [START] * (self.order - 1) + tokenize_lowercase(text) + [END]
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]

    def discount(self, context, count):
        count_of_counts = self.spectra[len(context)]
        if count > 5 or 6 * count_of_counts[6] >= count_of_counts[1]:
            return 1
        correction = 6 * count_of_counts[6] / count_of_counts[1]
        ratio = (
            (count + 1) * count_of_counts[count + 1] / (count * count_of_counts[count])
            - correction
        ) / (1 - correction)
        return ratio if 0 < ratio < 1 else 1

    def weight(self, context):
        seen_words = self.followers.get(context, ())
        leftover_mass = 1 - math.fsum(
            self.probability(context, word) for word in seen_words
        )
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen_words)
            if context
            else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def probability(self, context, word):
        if count := self.followers.get(context, {}).get(word):
            return (
                self.discount(context, count)
                * count
                / (self.totals[context] + RESERVED_MASS)
            )
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1 / self.unknown_words
        )

    def scores(self, text):
        ngrams = self.grams(text)
        unigram_counts = self.followers[()]
        base_score = sum(
            math.log10(
                (unigram_counts[word] + 1) / (self.totals[()] + len(unigram_counts) + 1)
            )
            for _, word in ngrams
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        n_known = sum(word in unigram_counts for _, word in ngrams)
        return (
            len(ngrams),
            n_known,
            pytest.approx(base_score, rel=1e-10),
            pytest.approx(score, rel=1e-6),
        )


def zipf_text(rng, num_words):
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(num_words))


@pytest.mark.parametrize("order", [2, 4])
def test_edge_case_rows_match_normalized_reference_model(spark, order):
    rng = random.Random(order)
    train_texts = [
        None,
        "",
        *["Always this pair"] * 9,
        *[zipf_text(rng, rng.randint(1, 60)) for _ in range(150)],
    ]
    eval_texts = [
        *train_texts[:20],
        "ALWAYS w1 É é",
        "</s> <s>",
        "\t",
        *[zipf_text(rng, size) for size in (1, 5, 30_000)],
    ]
    reference = ReferenceKatzModel(train_texts, order)
    for context in [
        ("always",),
        (START,) * (order - 1),
        ("w1",) * (order - 1),
        ("never",),
        (),
    ]:
        words = [*reference.followers[()], *["unknown"] * reference.unknown_words]
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)

    model = fit_katz(
        table(spark, "documents", [(None, text) for text in train_texts]),
        order,
        block_bytes=4000,
    )
    rows = [*enumerate(eval_texts), (None, eval_texts[-2]), (3, eval_texts[3])]
    actual = score_documents(
        table(spark, "documents", rows), model, block_bytes=1000
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [row[1:] for row in actual] == [
        reference.scores(dict(rows)[row.doc_id]) for row in actual
    ]


def test_out_of_vocabulary_text_scores_below_unseen_in_domain_text(spark):
    rng = random.Random(1)
    model = fit_katz(
        make_documents(spark, [zipf_text(rng, 50) for _ in range(100)]), order=2
    )
    actual = collect_by_id(
        score_documents(
            make_documents(spark, [zipf_text(rng, 100), generate_text(1, 100)]), model
        )
    )
    assert actual[1].n_known == 1 and actual[1].score < 1.5 * actual[0].score


def test_empty_tables(spark):
    model = fit_katz(make_documents(spark, []), order=2)
    assert score_documents(make_documents(spark, [None]), model).first()[1:] == (
        1,
        0,
        0,
        0,
    )
    assert score_documents(make_documents(spark, []), model).isEmpty()


def test_sample_scores_match_reference_and_beat_unigram_baseline_on_holdout(
    spark, small_dir
):
    texts = {row["doc_id"]: row["text"] for row in sample(small_dir, "documents")}
    holdout_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [texts[doc_id] for doc_id in texts.keys() - holdout_ids], 3
    )
    actual = collect_by_id(trigram_scores(spark, small_dir))
    for doc_id, text in texts.items():
        n_tokens, n_known, base_score, score = reference.scores(text)
        assert actual[doc_id][1:] == (
            doc_id in holdout_ids,
            n_tokens,
            n_known,
            reference.totals[()],
            base_score,
            score,
        )
    assert (
        sum(actual[doc_id].score - actual[doc_id].base_score for doc_id in holdout_ids)
        > 0
    )
