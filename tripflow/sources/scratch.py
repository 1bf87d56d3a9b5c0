"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tripflow.functions import quote_identifier

_BYTES_PER_FIELD = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single machine may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of shared storage."""
    return f"{get_shared_folder(spark)}/tripflow-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    spark = df.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def save(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory (a scratch path by default) and read it back.

    Use this for results with other readers and for iterative self-joins. A checkpoint retains Spark's
    size estimate, which a self-join would square on every iteration until query planning stalls.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=partition_by)
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.select(df.columns) if partition_by else stored


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]

    @property
    def count(self) -> int:
        return self.metrics["count"]

    @property
    def size_in_bytes(self) -> int:
        """The estimated uncompressed size of the rows in memory."""
        return self.metrics["bytes"] or 0


def snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Checkpoint a DataFrame, collecting its row count, size and any additional `metrics` in the same pass."""
    metrics = {
        "count": F.count("*"),
        "bytes": F.sum(F.expr(_row_size_sql(df.schema))),
        **metrics,
    }
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return Snapshot(checkpointed, observation.get)


def union_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Union snapshots with the same columns into one DataFrame."""
    return reduce(DataFrame.unionByName, (part.rows for part in snapshots))


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    terms = [str(_BYTES_PER_FIELD * len(schema))]
    for field in schema:
        name = prefix + quote_identifier(field.name)
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{name}."))
        elif isinstance(field.dataType, StringType | BinaryType | ArrayType | MapType):
            terms.append(f"coalesce(octet_length(cast({name} AS string)), 0)")
    return " + ".join(terms)
