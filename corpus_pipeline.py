"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the input table directory. Its result is persisted
as Parquet before the next stage starts, so losing an executor never recomputes more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import build_session
from tripflow.llm.datasets import load_default_vocabulary, read_corpus_table
from tripflow.llm.decontamination import drop_contaminated
from tripflow.llm.jaccard import drop_near_duplicates
from tripflow.llm.language import predict_language, train_language_model
from tripflow.llm.pieces import round_trip
from tripflow.llm.staging import stage, unique_column_name
from tripflow.llm.substrings import remove_duplicate_spans


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are also dropped. A null `lang` is filled with the predicted language.
    """
    prediction_col = unique_column_name(docs, "_verdict")
    predicted_df = docs.withColumn(
        prediction_col, predict_language("text", train_language_model(docs))
    )
    accepted_df = predicted_df.filter(~F.col(prediction_col)["rejected"])
    return accepted_df.withColumn(
        "lang", F.coalesce("lang", F.col(prediction_col)["lang_pred"])
    ).drop(prediction_col)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte span that occurs earlier, drop documents left empty, and recompute `n_chars`."""
    return remove_duplicate_spans(docs, min_length=100).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`, and replace `text` with the decoded tokens, which is what a model will see."""
    round_trip_col = unique_column_name(docs, "_trip")
    ids = F.col(round_trip_col)["ids"]
    decoded = F.col(round_trip_col)["decoded"]
    encoded_df = docs.withColumn(
        round_trip_col, round_trip("text", load_default_vocabulary())
    )
    return encoded_df.withColumns(
        {"text": decoded, "token_ids": ids, "n_tokens": F.size(ids).cast("long")}
    ).drop(round_trip_col)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in PIPELINE_STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir)).rows
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
