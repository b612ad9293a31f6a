"""Language identification with support for multilingual documents.

See Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents",
TACL 2014. Each word comes from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation (EM) estimates each document's language proportions, and languages are added
greedily while the log-likelihood gain exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    as_byte_array,
    sliding_uint64,
    row_sums,
)
from restockery.llm.runtime import map_batches, map_texts, stored, slice_text_batches
from restockery.llm.tables import assign_fold, read_corpus_table, sanitize_text
from restockery.llm.words import encode_normalized_words, count_remaining_words

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)

_NON_LETTER_PATTERN = r"\PL+"
_BUCKET_BITS = 18
# Cap the model at 2 ** _MODEL_BITS parameters. Beyond 128 languages, each gets fewer buckets.
_MODEL_BITS = 25
_SMOOTHING = 0.01
_MAX_ITERATIONS = 100
# EM stops when the log-likelihood is provably within this tolerance of its maximum.
_TOLERANCE = 0.1


class LanguageProfiles(NamedTuple):
    """Per-language log-probabilities of n-gram hash buckets, with a trailing 0 for positions without an n-gram."""

    languages: list[str]
    log_probabilities: np.ndarray


def _ngram_buckets(words: pa.Array, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each order's n-gram hash bucket at every byte of the space-padded words, plus the word offsets."""
    data, offsets = as_byte_array(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    windows = sliding_uint64(data)[:-1].copy()
    remaining_bytes = count_remaining_words(offsets)
    buckets = []
    for order in NGRAM_ORDERS:
        bucket_ids = (
            (windows & np.uint64(256**order - 1)) * GOLDEN_RATIO_64
            >> np.uint64(64 - bits)
        ).view(np.int64)
        bucket_ids[remaining_bytes < order] = 2**bits
        buckets.append(bucket_ids)
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield partial n-gram counts for one task, flushing whenever the buffer reaches the maximum model size."""
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS + 1))

    def flush_counts():
        while counts:
            language, bucket_counts = counts.popitem()
            nonzero_buckets = np.flatnonzero(bucket_counts[:-1])
            yield [
                pa.repeat(language, len(nonzero_buckets)),
                nonzero_buckets,
                bucket_counts[nonzero_buckets],
            ]

    for batch in slice_text_batches(batches, 2**23):
        for language in batch["lang"].unique():
            vocabulary, codes, _ = encode_normalized_words(
                batch["text"].filter(pc.equal(batch["lang"], language)),
                _NON_LETTER_PATTERN,
            )
            buckets, offsets = _ngram_buckets(vocabulary, _BUCKET_BITS)
            frequencies = np.repeat(
                np.bincount(codes, minlength=len(vocabulary)).astype(float),
                np.diff(offsets),
            )
            for bucket_ids in buckets:
                counts[language.as_py()] += np.bincount(
                    bucket_ids, frequencies, 2**_BUCKET_BITS + 1
                )
            if len(counts) >= 2 ** (_MODEL_BITS - _BUCKET_BITS - 1):
                yield from flush_counts()
    yield from flush_counts()


def fit_languages(documents: DataFrame) -> LanguageProfiles:
    """Fit n-gram profiles on rows with a non-null ``lang``. The model size is independent of the row count."""
    labelled_df = documents.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    partial_counts = map_batches(
        labelled_df, _count_ngrams, "lang string, bucket long, uses double"
    )
    counts = stored(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("uses").alias("uses"))
    )
    bits = min(
        _BUCKET_BITS,
        _MODEL_BITS - max(counts.select("lang").distinct().count() - 1, 0).bit_length(),
    )
    coarse_bucket = F.shiftright("bucket", _BUCKET_BITS - bits).alias("bucket")
    totals = (
        counts.groupBy("lang", coarse_bucket).agg(F.sum("uses").alias("uses")).toArrow()
    )

    languages = totals["lang"].unique().sort()
    count_matrix = np.zeros((len(languages), 2**bits), np.float32)
    count_matrix[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["uses"].to_numpy()
    smoothed = (1 - _SMOOTHING) * count_matrix / count_matrix.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / 2**bits
    return LanguageProfiles(
        languages.to_pylist(), np.pad(np.log(smoothed), [(0, 0), (0, 1)])
    )


def _word_log_likelihoods(words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
    """Return (languages, words) log-likelihoods relative to each word's best language, averaging the overlapping orders."""
    buckets, offsets = _ngram_buckets(words, log_probs.shape[1].bit_length() - 1)
    scores = np.array(
        [
            row_sums(sum(row.take(bucket_ids) for bucket_ids in buckets), offsets)
            for row in log_probs
        ]
    ) / len(NGRAM_ORDERS)
    # Clip so that one outlier word cannot outweigh a paragraph and its likelihood does not underflow.
    return np.maximum(scores - scores.max(axis=0), -30)


def estimate_proportions(
    likelihoods: np.ndarray, doc_lengths: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents and return their language proportions and log-likelihoods.

    ``likelihoods`` has shape (languages, words), ``doc_lengths`` holds positive word counts, and ``allowed``
    is a (languages, documents) mask. Converged documents are dropped from later iterations.
    """
    proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
    log_likelihoods = np.zeros(len(doc_lengths))
    active = np.arange(len(doc_lengths))
    for _ in range(_MAX_ITERATIONS):
        offsets = sizes_to_offsets(doc_lengths)
        mixture_likelihoods = np.einsum(
            "lw,lw->w",
            np.repeat(proportions[:, active], doc_lengths, axis=1),
            likelihoods,
        )
        gradient = (
            row_sums(likelihoods / mixture_likelihoods, offsets) * allowed[:, active]
        )
        log_likelihoods[active] = row_sums(np.log(mixture_likelihoods), offsets)
        proportions[:, active] *= gradient / doc_lengths
        unconverged = (
            gradient.max(axis=0) - doc_lengths > _TOLERANCE + 1e-4 * doc_lengths
        )
        if not unconverged.any():
            break
        if not unconverged.all():
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, doc_lengths), axis=1
            )
            doc_lengths = doc_lengths[unconverged]
            active = active[unconverged]
    return proportions, log_likelihoods


def select_languages(
    log_likelihoods: np.ndarray, doc_lengths: np.ndarray, min_gain: float
) -> np.ndarray:
    """Greedily select languages by penalised likelihood and return their (languages, documents) proportions.

    Start with the best single language, then try the others in descending order of their share in the full mixture.
    Each must improve the log-likelihood by half the log of the word count, as in BIC, plus ``min_gain`` per word.
    """
    likelihoods = np.exp(log_likelihoods)
    doc_indices = np.arange(len(doc_lengths))
    monolingual_scores = row_sums(log_likelihoods, sizes_to_offsets(doc_lengths))
    selected = np.zeros(monolingual_scores.shape, bool)
    selected[monolingual_scores.argmax(axis=0), doc_indices] = True
    proportions = selected.astype(float)
    best_scores = monolingual_scores.max(axis=0).astype(float)
    full_proportions, upper_bound = estimate_proportions(
        likelihoods, doc_lengths, np.ones_like(selected)
    )
    penalty = np.log(doc_lengths) / 2 + min_gain * doc_lengths

    active = np.ones(len(doc_lengths), bool)
    for candidate in np.argsort(
        np.where(selected, 1, -full_proportions), axis=0, kind="stable"
    )[:-1]:
        active &= upper_bound - best_scores > penalty
        if not active.any():
            break
        selected[candidate, doc_indices] = True
        active_likelihoods = likelihoods.compress(
            np.repeat(active, doc_lengths), axis=1
        )
        new_proportions, new_scores = estimate_proportions(
            active_likelihoods, doc_lengths[active], selected[:, active]
        )
        improved = new_scores - best_scores[active] > penalty[active]
        active[np.flatnonzero(active)] = improved
        proportions[:, active], best_scores[active] = (
            new_proportions[:, improved],
            new_scores[improved],
        )
    return proportions / proportions.sum(axis=0)


def _identify_batch(texts: pa.Array, model: LanguageProfiles, min_gain: float) -> list:
    predicted = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    proportions = np.zeros((len(model.languages), len(texts)))
    vocabulary, codes, doc_offsets = encode_normalized_words(texts, _NON_LETTER_PATTERN)
    if model.languages and len(codes):
        nonempty = np.flatnonzero(np.diff(doc_offsets))
        log_likelihoods = _word_log_likelihoods(
            vocabulary, model.log_probabilities
        ).take(codes, axis=1)
        proportions[:, nonempty] = estimates = select_languages(
            log_likelihoods, np.diff(doc_offsets)[nonempty], min_gain
        )
        monolingual_scores = row_sums(log_likelihoods, doc_offsets)[:, nonempty]
        predicted[nonempty] = estimates.argmax(axis=0)
        score[nonempty] = estimates.max(axis=0) / np.exp(
            monolingual_scores - monolingual_scores.max(axis=0)
        ).sum(axis=0)

    labels = pa.array([*model.languages, UNDETERMINED])
    doc_indices, lang_indices = np.nonzero(proportions.T)
    map_offsets = sizes_to_offsets(
        np.bincount(doc_indices, minlength=len(texts))
    ).astype(np.int32)
    mixtures = pa.MapArray.from_arrays(
        map_offsets, labels.take(lang_indices), proportions[lang_indices, doc_indices]
    )
    return [labels.take(predicted), score, mixtures]


def identify_languages(
    documents: DataFrame,
    model: LanguageProfiles,
    min_gain: float = 0.1,
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns plus ``lang_pred``, ``score`` and ``proportions`` per row, without a shuffle.

    ``lang_pred`` is the language with the largest proportion, with ties broken by name. ``score`` is that
    proportion times the posterior of the best single language, so it is low for even mixtures and very
    short texts. Predictions use only the text, which is never truncated. The result is ``und`` with score 0
    if the text is null or has no letters, or if the model has no languages. Null and duplicate ids are
    preserved, and other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    text_df = documents.select(
        F.struct(*carry).alias("carried"), sanitize_text().alias("text")
    )
    carry_type = text_df.schema["carried"].dataType.simpleString()
    schema = f"carried {carry_type}, lang_pred string, score double, proportions map<string, double>"

    def predict_batch(batch):
        return [
            batch["carried"],
            *_identify_batch(batch["text"], broadcast_model.value, min_gain),
        ]

    # Working memory holds one value per word and language, so use smaller batches for more languages.
    predictions = map_texts(
        text_df, predict_batch, schema, size=2**25 // max(len(model.languages), 8)
    )
    return predictions.select("carried.*", "lang_pred", "score", "proportions")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding one of three folds (``held_out``) from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(3) == 1
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("proportions").alias("n_languages"),
    )
