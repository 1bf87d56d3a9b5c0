"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.datasets import create_local_dataframe

SYLLABLES = {
    "north": ["ka", "ri", "sto", "ven", "ul", "mar", "ek", "tis", "no", "bra"],
    "south": ["zé", "oux", "qui", "lla", "dio", "ña", "phe", "gu", "ço", "wy"],
    "east": ["да", "ми", "жо", "ре", "ку", "ля", "шт", "вы"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï cödé \N{GRINNING FACE} 漢字",
    "nul\x00inside",
    "a" * 3000,
    "ab " * 2000,
]

# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = [
    "_digest",
    "_found",
    "_key",
    "_stays",
    "_verdict",
    "block",
    "digest",
    "text_id",
    "size",
    "row",
    "a.b",
]


def words(seed: int, num_words: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    return " ".join(words(seed, num_words, language))


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of `text` with random word substitutions, insertions and deletions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + rng.randint(0, 1)] = words(
            rng.getrandbits(30), rng.randint(0, 1), "south"
        )
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit("mine"), F.lit(name)) for name in CONFLICTING_COLUMNS}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == {"mine": name} for row in rows for name in CONFLICTING_COLUMNS
    )
