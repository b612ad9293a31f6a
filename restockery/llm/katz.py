"""An n-gram language model with Good-Turing discounting and Katz backoff.

See Katz, "Estimation of Probabilities from Sparse Data", IEEE Trans. ASSP 1987. For a context ``h``, where
``h'`` is ``h`` without its first word::

    P(w | h) = (c(hw) - discount(c(hw))) / (c(h) + RESERVED_MASS)    if hw was seen
               weight(h) * P(w | h')                                 otherwise

``weight(h)`` redistributes exactly the discounted mass to unseen words, so each context sums to one. The
discounted unigram mass is split evenly across an assumed ``vocabulary + 1`` out-of-vocabulary words; giving
each the full mass would score gibberish above prose. N-grams are not pruned: counts and weights are stored
in sharded tables that grow with the corpus, and only a few totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.llm import shards
from restockery.llm.arrays import distinct_hashes, extend_hash, hash_strings, row_sums
from restockery.llm.blocks import (
    BLOCK_BYTES,
    WordBlock,
    count_docs_and_words,
    build_word_blocks,
)
from restockery.llm.runtime import (
    map_batches,
    map_cogroups,
    map_groups,
    stored,
    materialize_bucketed,
)
from restockery.llm.tables import assign_fold, read_corpus_table
from restockery.operators.frames import union_by_name

# Pseudocount that reserves mass for unseen words even when all counts are too large for Good-Turing discounting.
RESERVED_MASS = 0.01

# N-grams are keyed by hashes wide enough for a collision rate of about 1 in 2 ** _SPARE_HASH_BITS.
_SPARE_HASH_BITS = 24
# Words never contain whitespace, so these start and end tokens cannot clash with a real word.
_BOUNDARY_TOKEN_HASHES = hash_strings(pa.array([" ", "\n"]))
# Tag for backoff weight replies. Count replies are tagged with their n-gram order.
_WEIGHTS_TAG = 0
# The partial sums for backoff weights are the largest shuffle, so each wave processes only a subset of the shards.
_WAVES = 2
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramLayout:
    """Hashing and sharding configuration for n-grams."""

    order: int
    shards: int
    hash_bits: int

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Keep the top ``hash_bits`` bits of each hash and zero the rest to save space."""
        return hashes & np.uint64(2**64 - 2 ** (64 - self.hash_bits))


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus totals. ``withheld[n - 1, r]`` is the discount for an n-gram with count ``r``; the last column is 0."""

    tokens: int
    vocabulary: int
    withheld: np.ndarray
    unknown_probability: float

    def withheld_from(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounts to subtract from ``counts`` for n-grams of the given ``order``."""
        return self.withheld[order - 1].take(counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A fitted model with n-gram counts in ``counts[n - 1]`` and per-context log10 backoff weights in ``weights``.

    ``training`` holds the word blocks used to fit the model.
    """

    layout: NgramLayout
    statistics: CorpusStatistics
    counts: list[DataFrame]
    weights: DataFrame
    training: DataFrame


class _Tokens:
    """A block's texts, each wrapped in start and end tokens. N-grams are indexed by their end position.

    Contexts are left-padded with the start token. N-grams of only start tokens are counted once per text
    to provide the totals for the initial contexts, but are never predicted.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, layout: NgramLayout):
        self.block = WordBlock.open(row)
        self.layout = layout
        boundaries = np.repeat(self.block.bounds, 2)[1:-1]
        self.vocabulary = np.concatenate(
            [self.block.vocabulary, _BOUNDARY_TOKEN_HASHES]
        )
        self.codes = np.insert(
            self.block.codes,
            boundaries,
            len(self.block.vocabulary) + np.arange(len(boundaries)) % 2,
        )
        self.bounds = self.block.bounds + 2 * np.arange(len(self.block.bounds))
        self.predicted = np.ones(len(self.codes), bool)
        self.predicted[self.bounds[:-1]] = False
        self._hashes = [self.vocabulary[self.codes]]

    def hashes(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        while len(self._hashes) < order:
            lower_hashes = self._hashes[-1]
            self._hashes.append(
                extend_hash(
                    np.where(self.predicted, np.roll(lower_hashes, 1), lower_hashes),
                    self._hashes[0],
                )
            )
        return self._hashes[order - 1]

    def distinct(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Deduplicate n-gram keys with ``distinct_hashes``. Unigrams keep all 64 bits and omit positions."""
        if order == 1:
            keys, codes, _ = distinct_hashes(self.vocabulary)
            return keys, codes[self.codes], None
        return distinct_hashes(self.layout.shorten(self.hashes(order)))

    def contexts(self, order: int, positions: np.ndarray) -> np.ndarray:
        """Return the context keys of the n-grams ending at ``positions``."""
        return self.layout.shorten(self.hashes(order - 1)[positions - 1])


class _CountedTokens(_Tokens):
    """Tokens with training counts. ``seen[n]`` holds the count of the n-gram ending at each position.

    For a training block and n >= 2, ``owned[n]`` holds one position per n-gram owned by this block.
    """

    def __init__(
        self,
        row: pa.Table,
        replies: pa.Table,
        layout: NgramLayout,
        statistics: CorpusStatistics,
    ):
        super().__init__(row, layout)
        self.statistics, self.seen, self.owned = (
            statistics,
            [np.broadcast_to(statistics.tokens, len(self.codes))],
            {},
        )
        for order in range(1, layout.order + 1):
            (totals, *ownership), (_, codes, positions) = _unpack_tagged_replies(
                replies, order
            ), self.distinct(order)
            self.seen.append(totals[codes])
            if ownership and order > 1:
                self.owned[order] = positions.compress(*ownership)

    def context_terms(self, order: int, wave: int) -> list[np.ndarray]:
        """Return the context key and backoff weight terms for each owned n-gram whose context is in ``wave``.

        The terms are its count and discount, then the count, discount and context total of its lower-order n-gram.
        """
        positions = np.sort(self.owned[order])
        contexts = self.contexts(order, positions)
        mask = self.predicted[positions] & (
            shards.assign_shards(contexts, self.layout.shards) % _WAVES == wave
        )
        positions = positions.compress(mask)
        terms = [contexts.compress(mask)]
        for n in (order, order - 1):
            counts = self.seen[n][positions]
            terms += [counts, self.statistics.withheld_from(n, counts)]
        return [*terms, self.seen[order - 2][positions - 1]]

    @cached_property
    def weighted(self) -> np.ndarray:
        """Keys of contexts needing a backoff weight: seen, but never with the next word. Unseen contexts have weight 1."""
        contexts = []
        for order in range(2, self.layout.order + 1):
            unseen = np.flatnonzero(self.predicted & (self.seen[order] == 0))
            contexts.append(
                self.contexts(
                    order, unseen.compress(self.seen[order - 1][unseen - 1] > 0)
                )
            )
        return distinct_hashes(np.concatenate(contexts))[0]

    def log_probabilities(
        self, order: int, positions: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute Katz log10 probabilities at ``positions``, given the log weights of the contexts in ``weighted``."""
        if order == 0:
            return np.full(
                len(positions), np.log10(self.statistics.unknown_probability)
            )
        counts = self.seen[order][positions]
        context_counts = self.seen[order - 1][positions - 1]
        log_probs = np.empty(len(positions))
        is_seen = counts > 0
        discounted_counts = counts[is_seen] - self.statistics.withheld_from(
            order, counts[is_seen]
        )
        log_probs[is_seen] = np.log10(
            discounted_counts / (context_counts[is_seen] + RESERVED_MASS)
        )
        log_probs[~is_seen] = self.log_probabilities(
            order - 1, positions[~is_seen], weights
        )
        if order > 1:
            needs_weight = ~is_seen & (context_counts > 0)
            log_probs[needs_weight] += weights[
                np.searchsorted(
                    self.weighted, self.contexts(order, positions[needs_weight])
                )
            ]
        return log_probs


def _build_ngram_messages(
    blocks: DataFrame, layout: NgramLayout, order: int, with_counts: bool
) -> DataFrame:
    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            tokens = _Tokens(row, layout)
            keys, codes, _ = tokens.distinct(order)
            counts = [np.bincount(codes)] if with_counts else []
            yield shards.build_messages(
                tokens.block.number, layout.shards, keys, *counts
            )

    return map_batches(blocks, emit_messages, shards.MESSAGE_SCHEMA)


def _tag_replies(replies: list[DataFrame], first_tag: int = 1) -> DataFrame:
    return union_by_name(
        df.withColumn("about", F.lit(tag)) for tag, df in enumerate(replies, first_tag)
    )


def _unpack_tagged_replies(replies: pa.Table, tag: int) -> list[np.ndarray]:
    return shards.unpack_replies(replies.filter(pc.equal(replies["about"], tag)))


def good_turing_discounts(spectrum: np.ndarray, most_discounted: int) -> np.ndarray:
    """Compute discounts for counts 0 to ``most_discounted + 1`` from the counts of counts in ``spectrum``.

    The discount is 0 if the estimate is not between zero and the raw count, as can happen in small corpora.
    """
    counts = np.arange(1, most_discounted + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (most_discounted + 1) * spectrum[most_discounted + 1] / spectrum[1]
        ratios = (
            (counts + 1) * spectrum[counts + 1] / (counts * spectrum[counts])
            - correction
        ) / (1 - correction)
    return np.pad(
        np.where(
            (ratios > 0) & (ratios < 1) & (correction < 1), counts * (1 - ratios), 0
        ),
        1,
    )


def _compute_statistics(
    counts: list[DataFrame], n_docs: int, n_words: int, most_discounted: int
) -> CorpusStatistics:
    spectra = np.zeros((len(counts), shards.SPECTRUM_LIMIT + 1), np.int64)
    spectra_df = _tag_replies(
        [
            table.select(F.posexplode("spectrum").alias("count", "grams"))
            for table in counts
        ]
    )
    for order, count, n_ngrams in (
        spectra_df.groupBy("about", "count").agg(F.sum("grams")).collect()
    ):
        spectra[order - 1, count] = n_ngrams
    # Exclude the one n-gram per order that consists only of start tokens.
    spectra[:, min(n_docs, shards.SPECTRUM_LIMIT)] -= n_docs > 0
    discounts = np.array(
        [good_turing_discounts(spectrum, most_discounted) for spectrum in spectra]
    )
    n_tokens = n_docs + n_words
    vocab_size = int(spectra[0].sum())
    oov_mass = (discounts[0] @ spectra[0, : most_discounted + 2] + RESERVED_MASS) / (
        n_tokens + RESERVED_MASS
    )
    return CorpusStatistics(
        n_tokens, vocab_size, discounts, oov_mass / (vocab_size + 1)
    )


def _compute_backoff_weights(
    blocks: DataFrame,
    counts: list[DataFrame],
    layout: NgramLayout,
    statistics: CorpusStatistics,
) -> DataFrame:
    """Pre-aggregate each block's owned n-grams by context, then merge the partial sums into weights per shard."""

    def compute_partial_sums(wave: int, row: pa.Table, replies: pa.Table) -> list:
        tokens = _CountedTokens(row, replies, layout, statistics)
        terms_by_order = [tokens.context_terms(order, wave) for order in tokens.owned]
        contexts, *terms, lower_totals = map(np.concatenate, zip(*terms_by_order))
        keys, codes, first_indices = distinct_hashes(contexts)
        sums = [
            np.bincount(codes, term).astype(dtype)
            for term, dtype in zip(terms, [np.int64, np.float32] * 2)
        ]
        return shards.build_messages(
            tokens.block.number, layout.shards, keys, *sums, lower_totals[first_indices]
        )

    def compute_shard_weights(messages: pa.Table) -> list:
        (contexts, *sums, lower_totals), _ = shards.unpack_messages(messages)
        keys, codes, first_indices = distinct_hashes(contexts)
        totals, discounts, lower_counts, lower_discounts = (
            np.bincount(codes, column) for column in sums
        )
        # Compute both masses from counts, since subtracting probabilities from 1 loses precision for small values.
        backoff_mass = (discounts + RESERVED_MASS) / (totals + RESERVED_MASS)
        lower_unseen_mass = (
            lower_totals[first_indices] - lower_counts + lower_discounts + RESERVED_MASS
        ) / (lower_totals[first_indices] + RESERVED_MASS)
        weights = np.log10(backoff_mass / lower_unseen_mass).astype(np.float32)
        return [messages["shard"][:1], [shards.pack_entries(keys, weights)]]

    replies = _tag_replies([shards.extract_replies(table) for table in counts])
    partial_sums = [
        map_cogroups(
            blocks,
            replies,
            "block",
            partial(compute_partial_sums, wave),
            shards.MESSAGE_SCHEMA,
        )
        for wave in range(_WAVES)
    ]
    return materialize_bucketed(
        "shard",
        *[
            map_groups(
                wave_df, "shard", compute_shard_weights, "shard long, entries binary"
            )
            for wave_df in partial_sums
        ],
    )


def fit_katz(
    documents: DataFrame,
    order: int = 3,
    most_discounted: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a Katz backoff model on n-grams up to ``order``, discounting counts up to ``most_discounted``.

    Tokens are the ASCII-lowercased words plus an end token. Null text yields only the end token, and rows
    are not deduplicated. If the input is empty, every token is out of vocabulary and has probability 1.
    """
    if order < 2 or not 0 < most_discounted < shards.SPECTRUM_LIMIT - 1:
        raise ValueError(
            f"The order must be 2 or more, and most_discounted from 1 to {shards.SPECTRUM_LIMIT - 2}."
        )
    blocks = build_word_blocks(documents, block_bytes)
    n_docs, n_words = count_docs_and_words(blocks)
    n_positions = n_words + 2 * n_docs
    hash_bits = min(64, n_positions.bit_length() + _SPARE_HASH_BITS)
    layout = NgramLayout(
        order, shards.shard_count(blocks.sparkSession, n_positions), hash_bits
    )
    # Count the highest order first, so its shuffle runs while the fewest tables are materialised.
    counts = [
        materialize_bucketed(
            "shard",
            shards.aggregate_counts(_build_ngram_messages(blocks, layout, n, True)),
        )
        for n in range(order, 0, -1)
    ]
    counts.reverse()
    statistics = _compute_statistics(counts, n_docs, n_words, most_discounted)
    return KatzModel(
        layout,
        statistics,
        counts,
        _compute_backoff_weights(blocks, counts, layout, statistics),
        blocks,
    )


def _score_block(
    layout: NgramLayout, statistics: CorpusStatistics, row: pa.Table, replies: pa.Table
) -> list:
    tokens = _CountedTokens(row, replies, layout, statistics)
    (weights,) = _unpack_tagged_replies(replies, _WEIGHTS_TAG) or [np.empty(0)]
    positions = np.flatnonzero(tokens.predicted)
    offsets = tokens.bounds - np.arange(len(tokens.bounds))
    counts = tokens.seen[1][positions]
    base_log_probs = np.log10(
        (counts + 1.0) / (statistics.tokens + statistics.vocabulary + 1)
    )
    katz_log_probs = tokens.log_probabilities(layout.order, positions, weights)
    return [
        tokens.block.doc_ids,
        np.diff(offsets),
        *[
            row_sums(values, offsets)
            for values in (counts > 0, base_log_probs, katz_log_probs)
        ],
    ]


def score_documents(
    documents: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each document.

    ``score`` comes from the model and ``base_score`` from an add-one smoothed unigram baseline. Null or empty
    text is scored as a single end token. Null and duplicate ids are preserved, and other columns are ignored.
    """
    layout = model.layout
    statistics = model.statistics

    def build_weight_requests(row: pa.Table, replies: pa.Table) -> list:
        tokens = _CountedTokens(row, replies, layout, statistics)
        return shards.build_messages(
            tokens.block.number, layout.shards, tokens.weighted
        )

    blocks = build_word_blocks(documents, block_bytes)
    counts = [
        stored(
            shards.look_up_keys(
                _build_ngram_messages(blocks, layout, order, False), table
            )
        )
        for order, table in enumerate(model.counts, 1)
    ]
    weight_requests = map_cogroups(
        blocks,
        _tag_replies(counts),
        "block",
        build_weight_requests,
        shards.MESSAGE_SCHEMA,
    )
    weights = stored(shards.look_up_keys(weight_requests, model.weights))
    replies = _tag_replies([weights, *counts], _WEIGHTS_TAG)
    return map_cogroups(
        blocks,
        replies,
        "block",
        partial(_score_block, layout, statistics),
        _SCORE_SCHEMA,
    )


def score_training_documents(model: KatzModel) -> DataFrame:
    """Score the training set as ``score_documents`` does, reusing the count lookups from fitting."""
    replies = _tag_replies([shards.extract_replies(table) for table in model.counts])
    return map_cogroups(
        model.training,
        replies,
        "block",
        partial(_score_block, model.layout, model.statistics),
        _SCORE_SCHEMA,
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, excluding one of seven folds (``held_out``) from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(7) == 2
    model = fit_katz(documents.filter(~held_out))
    train_tokens = F.lit(model.statistics.tokens).cast("long").alias("train_tokens")
    scores = score_training_documents(model).union(
        score_documents(documents.filter(held_out), model)
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
