"""Tests for the corpus pipeline, using synthetic documents with one case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from restockery.llm.runtime import materialize_result
from tests.llm.corpus import make_documents, generate_text, table

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 55)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [ITEM, None]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_texts = {
        1: generate_text(1, 200),
        2: generate_text(2, 100, "bb"),
        3: generate_text(3, 5000),
    }
    rows = [
        (1, clean_texts[1], "aa"),
        (1, clean_texts[1], "aa"),
        (2, clean_texts[2], "bb"),
        (3, clean_texts[3], None),
    ]
    rows += [(4, None, "aa"), (5, "", "aa"), (6, "12 34", "aa")]
    rows += [
        (7, clean_texts[1], "aa"),
        (8, f"{clean_texts[1]} anin", "aa"),
        (None, generate_text(4, 50), "aa"),
    ]
    rows += [
        (9, f"{generate_text(9, 80)}[{PASSAGE}]", "aa"),
        (10, PASSAGE, "aa"),
        (11, f"{generate_text(11, 80)} {ITEM}", "aa"),
    ]
    documents_df = table(spark, "documents", rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        documents_df = materialize_result(stage, spark, documents_df, folder)
        stage_outputs.append(
            sorted(documents_df.collect(), key=lambda row: row.doc_id or 0)
        )
    assert [[row.doc_id for row in output] for output in stage_outputs[:4]] == [
        [None, 1, 1, 2, 3, 7, 8, 9, 10, 11],
        [1, 2, 3, 9, 10, 11],
        [1, 2, 3, 9, 11],
        [1, 2, 3, 9],
    ]
    assert all(
        tuple(output[0].asDict()) == corpus_pipeline.COLUMNS
        for output in stage_outputs[:4]
    )
    expected_texts = [*clean_texts.values(), f"{generate_text(9, 80)}[]"]
    assert [(row.text, row.n_chars) for row in stage_outputs[3]] == [
        (text, len(text)) for text in expected_texts
    ]
    assert {row.doc_id for row in stage_outputs[4]} == {1, 2, 3, 9} and max(
        row.piece for row in stage_outputs[4]
    ) > 0


def test_empty_corpus_returns_no_pieces(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
