import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_near_duplicate,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PASSAGE = generate_text(100, 60)
ITEM = generate_text(101, 20)
CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 150, ("north", "south")[doc_id % 2])
    for doc_id in range(40)
}


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(rows):
        documents_df = table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        with_conflicting_columns(documents_df).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_bad_content_and_preserves_clean_documents(
    spark, write_tables, vocabulary
):
    injected_texts = {
        50: random.Random(1).randbytes(400).hex(),
        51: None,
        52: "",
        60: CLEAN_TEXTS[0],
        61: make_near_duplicate(CLEAN_TEXTS[2], 1, 1),
        70: f"{generate_text(70, 150)}({PASSAGE})",
        71: f"{generate_text(71, 150)}[{PASSAGE}]",
        80: f"{generate_text(80, 150)} {ITEM.upper()}",
        90: generate_text(90, 40_000),
        None: generate_text(91, 150),
    }
    rows = [
        (doc_id, text, ("north", "south")[doc_id % 2], "web")
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    rows += [
        rows[5],
        *((doc_id, text, None, None) for doc_id, text in injected_texts.items()),
    ]
    results = corpus_pipeline.run(spark, write_tables(rows)).collect()

    expected = (
        CLEAN_TEXTS
        | {doc_id: injected_texts[doc_id] for doc_id in (70, 90, None)}
        | {71: f"{generate_text(71, 150)}[]"}
    )
    assert (
        len(results) == len(expected)
        and {row.doc_id: row.text for row in results} == expected
    )
    for row in results:
        assert row.token_ids == vocabulary.library.encode(
            row.text
        ) and row.n_chars == len(row.text)
        assert row.lang == ("south" if row.doc_id in range(1, 40, 2) else "north")
    assert_conflicting_columns_preserved(results)


def test_empty_input(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([])).collect() == []
