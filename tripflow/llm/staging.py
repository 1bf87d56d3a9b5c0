"""Helpers for staging intermediate tables and deduplicating texts so each is processed only once."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.session import temporary_setting
from tripflow.sources.files import FileSystem
from tripflow.sources.scratch import Snapshot, new_scratch_path

# Most staged values are hashes, ranks and texts, which do not benefit from dictionary encoding.
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}
_staged_paths: ContextVar[list[str]] = ContextVar("staged_paths")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def stage(df: DataFrame, **metrics: Column) -> Snapshot:
    """Write a DataFrame to shared storage so it survives executor loss, collecting metrics in the same pass."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    observation = Observation()
    metric_columns = [
        metric.alias(name)
        for name, metric in {"count": F.count("*"), **metrics}.items()
    ]
    with eager_shuffle_cleanup(spark):
        df.observe(observation, *metric_columns).write.options(
            **_STAGING_WRITE_OPTIONS
        ).parquet(path)
    _staged_paths.get([]).append(path)
    return Snapshot(spark.read.schema(df.schema).parquet(path), observation.get)


def keeping_only_the_result[**P](
    work: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate a function to stage its result and then delete the intermediate tables it staged."""

    @wraps(work)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        intermediate_paths, context = [], copy_context()
        context.run(_staged_paths.set, intermediate_paths)
        result = stage(context.run(work, *args, **kwargs)).rows
        for path in intermediate_paths:
            FileSystem(result.sparkSession, path).discard(path)
        return result

    return wrapper


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 of `text`, used as the join key for per-text results. Null is treated as empty."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def deduplicate_texts(documents: DataFrame) -> Snapshot:
    """Stage one row per distinct `text`, with its `digest`, minimum `doc_id` and a unique `text_id`."""
    texts = documents.groupBy(text_or_empty().alias("text")).agg(
        F.min("doc_id").cast("long").alias("doc_id")
    )
    with_ids = texts.withColumns(
        {"digest": text_digest(), "text_id": F.monotonically_increasing_id()}
    )
    return stage(with_ids, bytes=F.sum(F.octet_length("text")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_text_results(
    documents: DataFrame, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join per-text results on `digest`. Return the joined DataFrame and the result struct's column name.

    `results` must be staged, so that this is a plain join in which adaptive query execution can split skewed keys.
    """
    join_key = unique_column_name(documents, "_digest")
    result_column = unique_column_name(documents, "_found")
    result_struct = F.struct(*results.drop("digest").columns)
    keyed_results = results.select(
        F.col("digest").alias(join_key), result_struct.alias(result_column)
    )
    return (
        documents.withColumn(join_key, text_digest())
        .join(keyed_results, join_key, "left")
        .drop(join_key),
        result_column,
    )
