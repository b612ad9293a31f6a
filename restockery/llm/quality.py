"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

See Angelopoulos et al., "Learn then Test", 2021. One third of the labels is used to propose a cutoff per rule.
The rest form the holdout set, on which each stratum tests the cutoffs with exact binomial bounds, scaling them
all by each factor in turn. Each stratum uses fixed-sequence testing from loose to strict, with a Bonferroni
correction across strata. Strata too small to ever pass a test are excluded from the correction; see Tarone,
"A Modified Bonferroni Method for Discrete Data", Biometrics 1990.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.llm.arrays import (
    as_byte_array,
    extend_hash,
    hash_strings,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from restockery.llm.runtime import map_groups, map_texts, stored
from restockery.llm.tables import read_corpus_table, sanitize_text
from restockery.llm.words import split_words, window_hashes, count_remaining_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Each rule caps a ratio, given as (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_windows": ("n_repeat_words", "n_words"),
    "stutter": ("n_stutters", "n_words"),
}
# Scale factors for relaxing the proposed cutoffs, ordered from strict to loose.
CUTOFF_FACTORS = [2 ** (step / 8) for step in range(33)]

_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
]
_GRID_SIZE = 200
# A proposed cutoff must reject this many percent of bad documents for every 1% of good documents it rejects.
_FALSE_REJECTION_COST = 10
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    row_indices = offsets_to_row_indices(line_lists.offsets.to_numpy())[is_nonblank]
    distinct_line_rows = (
        np.unique(
            row_indices << 32
            | lines.dictionary_encode().indices.to_numpy()[is_nonblank]
        )
        >> 32
    )
    n_lines = np.bincount(row_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct_line_rows, minlength=len(texts))


def _in_repeated_window(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram window that occurs more than once in the same text."""
    starts = np.flatnonzero(count_remaining_words(offsets) >= REPEAT_WINDOW)
    windows = extend_hash(
        offsets_to_row_indices(offsets).view(np.uint64),
        window_hashes(words, range(REPEAT_WINDOW)),
    )[starts]
    _, codes, counts = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    covered[starts[counts[codes] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def _measure_batch(batch: pa.RecordBatch) -> list:
    data, byte_offsets = as_byte_array(batch["text"])
    words, offsets = split_words(batch["text"])
    hashes = hash_strings(words)
    n_lines, n_dup_lines = _line_counts(batch["text"])
    counts = {
        "n_words": np.diff(offsets),
        "word_chars": row_sums(pc.utf8_length(words).to_numpy(), offsets),
        "n_symbols": row_sums(_IS_SYMBOL[data], byte_offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": row_sums(_in_repeated_window(hashes, offsets), offsets),
        "n_lines": n_lines,
        "n_capitals": row_sums((data >= ord("A")) & (data <= ord("Z")), byte_offsets),
        "n_stutters": row_sums(
            ~(run_start_mask(hashes) | run_start_mask(offsets_to_row_indices(offsets))),
            offsets,
        ),
    }
    return [
        batch["doc_id"],
        batch["stratum"],
        *[counts[name] for name in _COUNT_COLUMNS],
    ]


def measure_texts(documents: DataFrame, stratum_col: str) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts used by the rules, and ``base_failed`` (too short or repetitive)."""
    texts = documents.select(
        "doc_id",
        F.col(stratum_col).cast("string").alias("stratum"),
        sanitize_text().alias("text"),
    )
    schema = ", ".join(
        ["doc_id long", "stratum string", *[f"{name} long" for name in _COUNT_COLUMNS]]
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return map_texts(texts, _measure_batch, schema).withColumn(
        "base_failed", base_failed
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _severity(cutoffs: Mapping[str, float]) -> Column:
    """Return the maximum, across rules, of a document's ratio divided by the rule's cutoff."""
    return F.array_max(
        F.array(
            F.lit(0.0),
            *[_rule_ratio(rule) / cutoff for rule, cutoff in cutoffs.items()],
        )
    )


def propose_cutoffs(examples: DataFrame) -> dict[str, float]:
    """For each rule with positive gain, return the median of the cutoffs that best separate good and bad examples."""
    cells = F.posexplode(
        F.array(*[F.ceil(_rule_ratio(rule) * _GRID_SIZE) for rule in RULES])
    ).alias("rule", "cell")
    counts = np.zeros((len(RULES), 2, _GRID_SIZE + 1))
    # Safe to collect: the row count is bounded by the grid size, regardless of the input size.
    for rule, good, cell, count in (
        examples.select(cells, "good").groupBy("rule", "good", "cell").count().collect()
    ):
        counts[rule, int(good), cell] = count
    totals = counts.sum(axis=2, keepdims=True)
    rejection_rates = ((totals - counts.cumsum(axis=2)) / np.maximum(totals, 1))[
        :, :, 1:
    ]
    gains = dict(
        zip(
            RULES, rejection_rates[:, 0] - _FALSE_REJECTION_COST * rejection_rates[:, 1]
        )
    )
    best_cells = {
        rule: np.flatnonzero(gain == gain.max()) + 1
        for rule, gain in gains.items()
        if gain.max() > 0
    }
    return {
        rule: int(cells[len(cells) // 2]) / _GRID_SIZE
        for rule, cells in best_cells.items()
    }


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the failure rate at which ``P(X <= failures)`` equals ``alpha``."""
    if failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    log_binom_coeffs = np.concatenate(
        [[0], np.cumsum(np.log((trials - k[:-1]) / k[1:]))]
    )
    low, high = 0.0, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom_coeffs + k * np.log(rate) + (trials - k) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def calibrate_cutoffs(
    holdout: DataFrame, cutoffs: Mapping[str, float], max_risk: float, alpha: float
) -> DataFrame:
    """Return the strictest ``factor`` on ``cutoffs`` per ``stratum`` whose ``risk_bound`` is at most ``max_risk``.

    Strata with too few good examples to certify any factor are omitted.
    """
    severities = holdout.filter("good").select(
        "stratum", _severity(cutoffs).alias("severity")
    )
    n_exceeded = F.size(
        F.filter(F.lit(CUTOFF_FACTORS), lambda factor: F.col("severity") > factor)
    )
    histogram = stored(
        severities.groupBy("stratum", n_exceeded.alias("exceeded")).count()
    )
    # The smallest p-value a stratum can attain is the probability of zero failures at its sample size.
    min_p_values = histogram.groupBy("stratum").agg(
        F.pow(F.lit(1 - max_risk), F.sum("count")).alias("chance")
    )
    stratum_alpha = alpha / max(
        1, min_p_values.filter(F.col("chance") <= alpha).count()
    )

    def run_fixed_sequence_test(stratum_histogram):
        n_exceeded = stratum_histogram["exceeded"].to_numpy()
        counts = stratum_histogram["count"].to_numpy()
        certified = []
        for step in reversed(range(len(CUTOFF_FACTORS))):
            risk_bound = binomial_upper_bound(
                counts[n_exceeded > step].sum(), counts.sum(), stratum_alpha
            )
            if risk_bound > max_risk:
                break
            certified = [
                stratum_histogram["stratum"][:1],
                [CUTOFF_FACTORS[step]],
                [risk_bound],
            ]
        return certified

    return map_groups(
        histogram,
        "stratum",
        run_fixed_sequence_test,
        "stratum string, factor double, risk_bound double",
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_risk: float = 0.05,
    alpha: float = 0.05,
) -> DataFrame:
    """Return each row's counts, ``base_failed`` and ``kept`` flags, ``severity``, ``factor`` and ``risk_bound``.

    With probability at least ``1 - alpha``, simultaneously across strata, the rules reject at most a fraction
    ``max_risk`` of the good documents that pass the base checks. A document is kept if it passes those checks and
    its severity is at most its stratum's factor. In strata with no certified factor, the rules reject nothing.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). Null labels are ignored, and a document with multiple
    labels counts once, as good if any label is good. A null text has no words, and null stratum values form
    their own stratum. Null and duplicate ids pass through, and other columns are ignored.
    """
    metrics = stored(measure_texts(documents, stratum_col))
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    examples = stored(
        metrics.filter("NOT base_failed").join(doc_labels, "doc_id").distinct()
    )
    is_train = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    cutoffs = propose_cutoffs(examples.filter(is_train))
    factors = stored(
        calibrate_cutoffs(examples.filter(~is_train), cutoffs, max_risk, alpha)
    )

    scored = metrics.withColumn("severity", _severity(cutoffs)).join(
        factors.withColumnRenamed("stratum", "certified"),
        F.col("stratum").eqNullSafe(F.col("certified")),
        "left",
    )
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("severity") <= F.col("factor"), F.lit(True)
    )
    return scored.select(
        "doc_id",
        *_COUNT_COLUMNS[:5],
        "base_failed",
        is_kept.alias("kept"),
        "stratum",
        "severity",
        "factor",
        "risk_bound",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which documents to keep, with the rules calibrated to reject at most 5% of good documents per language."""
    return evaluate_quality(
        *[read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")]
    )
