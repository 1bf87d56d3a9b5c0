"""Load the input tables for the corpus queries, stored as `<data_dir>/<name>.parquet`, and their tokenizer."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.pieces import Vocabulary

VOCABULARY_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, keeping any extra columns.

    - `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
    - `benchmark`: `item_id`, `text`
    - `conversations`: `conv_id`, `turn`, `role`, `text`
    - `embeddings`: `vec_id`, `embedding`
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(Path(model_dir) / VOCABULARY_FILE)
