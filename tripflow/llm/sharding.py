"""Store documents as shards, and change the shard count or capacities with minimal data movement.

A shard is a set of Parquet parts, each part contains blocks, and documents are assigned to blocks by text hash.
Resharding computes a min-cost flow of bytes between shards, assigns whole blocks to each transfer, and rewrites
only the parts that lose a block. Existing files are not modified; a new manifest lists the parts of the new shards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.staging import eager_shuffle_cleanup, stage, text_or_empty
from tripflow.llm.transfers import plan_min_cost_transfers
from tripflow.operators.joins import broadcast_if_small
from tripflow.session import SHUFFLE_PARTITIONS, Threshold
from tripflow.sources.datasets import create_local_dataframe
from tripflow.sources.scratch import snapshot

PART_BYTES = Threshold("spark.tripflow.llm.partBytes", 1 << 30)

_ROW_OVERHEAD_BYTES = 8
_MIN_PARTS_PER_SHARD = 8
_MIN_BLOCKS_PER_SHARD = 2048
_MIN_BLOCKS_PER_PART = 4


def document_size() -> Column:
    """Return a document's size: the UTF-8 byte length of its text (0 if null) plus 8 bytes of overhead."""
    return F.octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES


@dataclass(frozen=True)
class ShardedDataset:
    """Stored shards. The manifest has one row per `block`, with its `shard`, `rows`, `bytes` and part `folder`."""

    spark: SparkSession
    path: str

    @property
    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/manifest")

    def sizes(self) -> list[int]:
        """Return the size of each shard in bytes, up to the last non-empty shard."""
        sizes = dict(self.manifest.groupBy("shard").sum("bytes").collect())
        return [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]

    def even_capacities(self, count: int) -> list[int]:
        """Return capacities that split the total bytes evenly across `count` shards."""
        return [-(-sum(self.sizes()) // count)] * count

    def read(self) -> DataFrame:
        """Read the documents with their `shard` and `slot`, a contiguous zero-based index within the shard."""
        shard_window = Window.partitionBy("shard").orderBy("block")
        block_offsets = self.manifest.select(
            "block", (F.sum("rows").over(shard_window) - F.col("rows")).alias("start")
        )
        joined = self.stored_rows(self.manifest).join(
            broadcast_if_small(snapshot(block_offsets)), "block"
        )
        row = (
            F.col("document")
            .withField("shard", F.col("shard"))
            .withField("slot", F.col("start") + F.col("place"))
        )
        return joined.select(row.alias("row")).select("row.*")

    def stored_rows(self, blocks: DataFrame) -> DataFrame:
        """Read all rows of the parts containing `blocks`. Spark needs explicit paths, so one per part is collected."""
        folders = [row.folder for row in blocks.select("folder").distinct().collect()]
        empty_df = self.spark.read.parquet(f"{self.path}/schema")
        return (
            self.spark.read.schema(empty_df.schema).parquet(*folders)
            if folders
            else empty_df
        )


def write_shards(documents: DataFrame, path: str, count: int) -> ShardedDataset:
    """Hash-partition the documents into `count` shards in a new directory. Use `reshard` to rebalance them.

    All rows and columns are preserved, including duplicates and nulls. Identical texts share a block, and
    therefore a shard, unless their combined size would cause skew; such groups are salted by `doc_id`.
    """
    spark = documents.sparkSession
    with_size = documents.select(
        F.struct("*").alias("document"),
        document_size().alias("size"),
        F.xxhash64(text_or_empty()).alias("group"),
    )
    groups = stage(
        with_size.groupBy("group").agg(F.sum("size").alias("bytes")),
        bytes=F.sum("bytes"),
    )
    shard_bytes = groups.size_in_bytes / count
    parts_per_shard = max(
        _MIN_PARTS_PER_SHARD, math.ceil(shard_bytes / PART_BYTES.of(spark))
    )
    num_parts = count * parts_per_shard
    num_blocks = num_parts * max(
        _MIN_BLOCKS_PER_PART, _MIN_BLOCKS_PER_SHARD // parts_per_shard
    )

    # There are always fewer skewed groups than parts, which bounds the broadcast size.
    skewed_groups = groups.rows.filter(
        F.col("bytes") > 2 * shard_bytes / parts_per_shard
    )
    block_key = F.when(F.isnull("bytes"), F.col("group")).otherwise(
        F.xxhash64("group", "document.doc_id")
    )
    with_block = with_size.join(F.broadcast(skewed_groups), "group", "left").withColumn(
        "block", F.pmod(block_key, F.lit(num_blocks))
    )
    with_part = with_block.withColumn("part", (F.col("block") % num_parts).cast("int"))
    block_window = Window.partitionBy("part", "block").orderBy(
        "document.doc_id", "group"
    )
    partitioned = with_part.repartitionById(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), "part"
    ).select(
        "document",
        "size",
        "block",
        (F.row_number().over(block_window) - 1).alias("place"),
        (F.col("part") % count).alias("shard"),
        "part",
    )
    return _commit_manifest(_write_parts(partitioned, path), path)


def reshard(
    source: ShardedDataset,
    capacities: Sequence[int],
    path: str,
    costs: np.ndarray | None = None,
) -> ShardedDataset:
    """Fit shard `i` within `capacities[i]` bytes, adding or draining shards. New files go to a new directory.

    Only whole blocks move, so a shard may miss its capacity by half a block at each end of a transfer. See
    `plan_min_cost_transfers` for `costs`. Raises an error if the documents exceed the total capacity.
    """
    flow = plan_min_cost_transfers(source.sizes(), capacities, costs)
    plan = stage(_assign_target_shards(source.manifest, flow)).rows
    changed_parts = (
        plan.filter(F.col("target") != F.col("shard")).select("folder").distinct()
    )
    # Each new part reads from a single source part, which avoids a shuffle.
    targets = snapshot(
        plan.select(
            "block", "target", F.hex(F.xxhash64("folder", "target")).alias("part")
        )
    )
    rows_to_rewrite = source.stored_rows(changed_parts).join(
        broadcast_if_small(targets), "block"
    )
    rewritten_blocks = _write_parts(
        rows_to_rewrite.withColumn("shard", F.col("target")).drop("target"), path
    )
    return _commit_manifest(
        plan.drop("target")
        .join(changed_parts, "folder", "left_anti")
        .unionByName(rewritten_blocks),
        path,
    )


def _assign_target_shards(manifest: DataFrame, flow: np.ndarray) -> DataFrame:
    """Add each block's `target` shard by matching its byte midpoint to its shard's cumulative transfer ranges.

    Blocks are moved in part order to limit the number of parts rewritten. Unusually large blocks are moved
    last, if at all, because they would fit the planned transfer sizes poorly.
    """
    transfers = []
    for shard, transfer_bytes in enumerate(flow):
        targets = [
            int(target) for target in np.flatnonzero(transfer_bytes) if target != shard
        ]
        transfers.append((shard, targets, np.cumsum(transfer_bytes[targets]).tolist()))
    transfer_plan = create_local_dataframe(
        manifest.sparkSession,
        transfers,
        "shard int, targets array<int>, ends array<long>",
    )

    shard_window = Window.partitionBy("shard")
    blocks = manifest.withColumn(
        "is_large", F.col("bytes") > 2 * F.avg("bytes").over(shard_window)
    )
    midpoint = (
        F.sum("bytes").over(shard_window.orderBy("is_large", "folder", "block"))
        - F.col("bytes") / 2
    )
    joined = blocks.withColumn("middle", midpoint).join(
        F.broadcast(transfer_plan), "shard"
    )
    transfer_index = F.size(F.filter("ends", lambda end: end <= F.col("middle")))
    return joined.select(
        *manifest.columns,
        F.coalesce(F.get("targets", transfer_index), "shard").alias("target"),
    )


def _write_parts(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by `part` and return manifest rows for the stored blocks."""
    spark = df.sparkSession
    with eager_shuffle_cleanup(spark):
        df.write.parquet(f"{path}/parts", partitionBy="part", compression="zstd")
    stored = spark.read.schema(df.schema).parquet(f"{path}/parts")
    stored.drop("part").limit(0).write.parquet(f"{path}/schema")
    folder = F.concat(F.lit(f"{path}/parts/part="), "part").alias("folder")
    return stored.groupBy("block", "shard", folder).agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )


def _commit_manifest(manifest: DataFrame, path: str) -> ShardedDataset:
    """Write the manifest as the final step, so an earlier failure never exposes a partial dataset."""
    manifest.write.parquet(f"{path}/manifest")
    return ShardedDataset(manifest.sparkSession, path)
