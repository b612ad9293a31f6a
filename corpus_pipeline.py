"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return
the columns of ``documents``; other columns are dropped. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.llm.decontamination import drop_contaminated
from restockery.llm.language import fit_languages, identify_languages
from restockery.llm.near_duplicates import drop_near_duplicates
from restockery.llm.packing import pack_documents
from restockery.llm.repeats import remove_repeats
from restockery.llm.runtime import materialize_result
from restockery.llm.tables import read_corpus_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
# Approximate minimum size of 50 words of prose, the usual threshold for removing a repeated passage.
MIN_REPEAT_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the labelled documents.

    Drops null texts and texts with no letters. ``lang`` may be null, but the result is empty if no row is labelled.
    """
    identified = identify_languages(docs, fit_languages(docs), carry=COLUMNS)
    return identified.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(*COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per cluster of exact and near duplicates. Drops rows with a null ID."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and recompute ``n_chars``. Drops documents this leaves blank."""
    deduplicated = remove_repeats(
        docs, MIN_REPEAT_BYTES, carry=("doc_id", "lang", "source")
    )
    remaining = deduplicated.filter(
        (F.size("spans") == 0) | F.col("kept_text").rlike(r"\S")
    )
    updated_columns = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("long"),
    }
    return remaining.withColumns(updated_columns).select(*COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Documents with null text are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 4,096-token sequence."""
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_result(stage, spark, docs, sf_dir)
    return docs
