"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import lookup_join
from tripflow.sources.scratch import Snapshot, save, snapshot

_PASSES_PER_CHECKPOINT = 4


def symmetrise_edges(edges: DataFrame, *keys: str) -> DataFrame:
    """Return each (`node`, `neighbour`) edge in both directions."""
    directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node")
    return edges.select(*keys, directions.alias("node", "neighbour"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in the undirected edges, labelled with a representative node of its `component`.

    Each pass merges every node into the node with the minimum hash among itself and its neighbours. This
    shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of passes, and
    fully contracted components drop out. No component is ever collected into a single task. `edges` is
    read twice, so checkpoint it first if it is expensive to compute.
    """
    edges = edges.select("node", "neighbour")
    merge_maps = [snapshot(_choose_merge_targets(edges, seed=0))]
    while (contracted := snapshot(_contract_edges(edges, merge_maps[-1]))).count:
        edges = (
            contracted.rows
            if len(merge_maps) % _PASSES_PER_CHECKPOINT
            else save(contracted.rows)
        )
        merge_maps.append(snapshot(_choose_merge_targets(edges, seed=len(merge_maps))))

    labels = merge_maps.pop().rows
    for merge_map in reversed(merge_maps):
        joined = lookup_join(
            merge_map.rows, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = symmetrise_edges(edges).select(
        "node", F.explode(F.array("node", "neighbour")).alias("choice")
    )
    return candidates.groupBy("node").agg(
        F.min_by("choice", F.xxhash64(F.lit(seed), "choice")).alias("component")
    )


def _contract_edges(edges: DataFrame, targets: Snapshot) -> DataFrame:
    """Return the distinct edges between merged nodes. Each join relabels one endpoint, then swaps the two."""
    for _ in range(2):
        edges = (
            lookup_join(edges, targets, ["node"])
            .select("neighbour", "component")
            .toDF("node", "neighbour")
        )
    endpoints = F.least("node", "neighbour").alias("node"), F.greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return (
        edges.filter(F.col("node") != F.col("neighbour")).select(*endpoints).distinct()
    )
