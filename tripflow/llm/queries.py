"""Named queries that run each operator on a full table in a data directory, reducing large values to digests."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.datasets import load_default_vocabulary, read_corpus_table
from tripflow.llm.decontamination import mark_contamination
from tripflow.llm.forest import find_nearest_neighbours
from tripflow.llm.jaccard import group_near_duplicates
from tripflow.llm.language import identify_languages, train_language_model
from tripflow.llm.licenses import scan_licenses
from tripflow.llm.maxent import score_texts, train_maxent
from tripflow.llm.pieces import round_trip
from tripflow.llm.staging import text_or_empty
from tripflow.llm.substrings import find_duplicate_spans

# Independent DuckDB reference implementation of `benchmark_overlap`.
BENCHMARK_OVERLAP_SQL = (
    files(__package__).joinpath("sql/benchmark_overlap.sql").read_text(encoding="utf-8")
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 10-gram and the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = group_near_duplicates(documents, shingle_words=3, threshold=0.9)
    return groups.select("doc_id", "n_shingles", "component_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document names or quotes, with the best match and its Dice coefficient."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    best = F.array_min(
        F.transform(
            "license_matches",
            lambda match: F.struct(-match["dice"], match.alias("match")),
        )
    )
    return scanned.select(
        "doc_id",
        _array_size("license_matches").alias("n_matches"),
        F.array_join("licenses", ",").alias("licenses"),
        best["match"]["license"].alias("best_license"),
        best["match"]["dice"].alias("dice"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and decode it again."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", round_trip("text", load_default_vocabulary()).alias("trip")
    ).select(
        "doc_id",
        _array_size("trip.ids").alias("n_tokens"),
        _list_digest(F.col("trip.ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a MaxEnt language model on 80% of the documents, then score all with it and a unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, folds=5)
    )
    model = train_maxent(documents.filter(~F.col("held_out")))
    scored = score_texts(documents, model).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), count=10
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also occurs earlier, and summarise each document's remaining content."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return find_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check fold membership using only a hash of `doc_id`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("long")


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
