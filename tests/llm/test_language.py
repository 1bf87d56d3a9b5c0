import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tripflow.llm.language import identify_languages, train_language_model
from tripflow.llm.queries import language_id

LABELLED_SCHEMA = "lang string, text string"


def make_training_rows():
    """Build training rows with a two-script language, some mislabelled or invalid rows, and one-third duplicates."""
    rows = [
        ("one", generate_text(seed, 5 + 3 * seed, "east" if seed % 3 == 0 else "north"))
        for seed in range(90)
    ]
    rows += [("two", generate_text(seed, 5 + 3 * seed, "south")) for seed in range(90)]
    rows += [("one", generate_text(seed, 100, "south")) for seed in range(3)]
    return (
        rows
        + [("two", generate_text(7, 40, "south"))] * 90
        + [(None, "no label"), ("three", None), ("three", "123")]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, make_training_rows(), LABELLED_SCHEMA))


def collect_predictions(spark, model, texts):
    return (
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_unseen_texts_across_lengths_and_scripts(spark, model):
    lang_by_script = {"north": "one", "east": "one", "south": "two"}
    cases = [
        (generate_text(1000 + size, size, script), lang)
        for script, lang in lang_by_script.items()
        for size in (2, 30, 400, 50_000)
    ]
    predictions = collect_predictions(spark, model, [text for text, _ in cases])
    assert model.languages == ["one", "two"]
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for _, lang in cases
    ]


def test_prediction_uses_full_text(spark, model):
    (row,) = collect_predictions(
        spark,
        model,
        [f"{generate_text(1, 2000, 'south')[:60]} {generate_text(2, 20_000)}"],
    )
    assert row.lang_pred == "one"


def test_outliers_are_rejected_but_still_get_a_prediction(spark, model):
    outliers = [
        random.Random(1).randbytes(400).hex(),
        "これは学習していない言語で書かれた文章です。" * 10,
    ]
    assert all(
        row.rejected and row.lang_pred in model.languages
        for row in collect_predictions(spark, model, outliers)
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert {
        row[2:]
        for row in collect_predictions(spark, model, [None, "", " \n", "12 + 34 = ?"])
    } == {("und", 0.0, True)}


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    rows = identify_languages(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS * 2)), model
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_training_is_independent_of_row_order(spark, model):
    retrained = train_language_model(
        table(spark, reversed(make_training_rows()), LABELLED_SCHEMA)
    )
    assert np.allclose(retrained.centroids, model.centroids) and np.allclose(
        retrained.usual_cosines, model.usual_cosines
    )


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    untrained = train_language_model(
        table(spark, [(None, "no label")], LABELLED_SCHEMA)
    )
    assert [
        row[2:] for row in collect_predictions(spark, untrained, ["words", None])
    ] == [("und", 0, False), ("und", 0, True)]
    assert collect_predictions(spark, model, []) == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_documents):
    ground_truth = {row["doc_id"]: row["lang"] for row in sample_documents}
    held_out = language_id(spark, sample_dir).filter("held_out").collect()
    assert 0.2 < len(held_out) / len(ground_truth) < 0.3
    assert (
        np.mean([row.lang_pred == ground_truth[row.doc_id] for row in held_out]) > 0.97
    )
    assert np.mean([row.rejected for row in held_out]) < 0.05
