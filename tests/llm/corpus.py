"""Synthetic text and DataFrame helpers for testing the text operators."""

import random
import re

import pyarrow.parquet as pq

from restockery.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": "th an er in on re ed st".split(),
    "bb": "sch ung ä ü keit lich tz pf".split(),
    "cc": "ción ñ os ez ja bo mi co".split(),
    "dd": "жи ло на ск ов ый ра ет".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "block",
    "shard",
    "digest",
    "carried",
    "score",
    "kept",
    "start",
    "stratum",
    "words",
    "rank",
    "row",
]


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words_of((text or "").encode().lower().decode())


def table(spark, table_name, rows):
    """Build a DataFrame of null-padded rows with extra conflicting columns, coalesced to two partitions."""
    num_columns = SCHEMAS[table_name].count(",") + 1
    df = spark.createDataFrame(
        [(*row, *[None] * (num_columns - len(row))) for row in rows],
        SCHEMAS[table_name],
    )
    return df.selectExpr(
        "*", *[f"'other' AS {column}" for column in CONFLICTING_COLUMN_NAMES]
    ).coalesce(2)


def make_documents(spark, texts):
    return table(spark, "documents", list(enumerate(texts)))


def sample(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
