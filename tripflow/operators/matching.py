"""Exact maximum matching over many independent bipartite graphs of any density.

Dense graphs are never materialised. Each is matched on a few edges per node, which also yields a vertex
cover of those edges with the same size as the matching. If it covers all remaining edges too, the matching
is maximum (Konig's theorem). Otherwise some of the uncovered edges are added and the graph is matched
again.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.kernels.augmenting_paths import explore_block, find_maximum_matching
from tripflow.operators.joins import lookup_join, spread_over_cores
from tripflow.operators.keyed import filter_new_keys
from tripflow.operators.ordered import with_running_total
from tripflow.session import ROWS_PER_TASK, Threshold
from tripflow.sources.scratch import Snapshot, save, snapshot

EDGES_PER_NODE = Threshold("spark.tripflow.edgesPerNode", 32)
EDGES_PER_TASK = Threshold("spark.tripflow.edgesPerTask", 10_000_000)

_EDGE_COLUMNS = ["graph", "left", "right"]
# `covers_left` indicates which endpoint of a matched edge is in the vertex cover.
_MATCHING_SCHEMA = "graph long, left long, right long, covers_left boolean"
_FRONTIER_SCHEMA = "block long, left long, path array<long>"


def maximum_matching(edges: DataFrame) -> DataFrame:
    """Return the largest subset of the distinct `edges` in which no `left` or `right` node occurs twice.

    `graph` identifies the graph an edge belongs to; node ids must be unique across graphs. Edges with a
    low `cost` are tried first, which only affects performance. `edges` may be evaluated several times.
    """
    candidates = snapshot(
        _limit_edges_per_node(edges, F.col("cost")), widest=F.max("choice")
    )
    if (candidates.metrics["widest"] or 0) < EDGES_PER_NODE.of(edges.sparkSession):
        return _match_graphs(candidates).select(_EDGE_COLUMNS)

    solved = []
    while candidates.count:
        matching = save(_match_graphs(candidates))
        uncovered = save(
            _limit_edges_per_node(
                _find_uncovered_edges(edges, matching),
                F.xxhash64(F.lit(len(solved)), "left", "right"),
            )
        )
        unsolved = snapshot(uncovered.select("graph").distinct())
        solved.append(lookup_join(matching, unsolved, ["graph"], "left_anti"))
        candidates = snapshot(
            lookup_join(candidates.rows, unsolved, ["graph"], "left_semi").unionByName(
                uncovered
            )
        )
    return reduce(DataFrame.unionByName, solved).select(_EDGE_COLUMNS)


def _limit_edges_per_node(edges: DataFrame, order_by: Column) -> DataFrame:
    """Keep each left node's top edges, with their rank as `choice`. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy("left").orderBy(order_by, F.xxhash64("left", "right"))
    ranked_edges = edges.select(
        *_EDGE_COLUMNS, "cost", F.row_number().over(window).alias("choice")
    )
    return ranked_edges.where(F.col("choice") <= EDGES_PER_NODE.of(edges.sparkSession))


def _find_uncovered_edges(edges: DataFrame, matching: DataFrame) -> DataFrame:
    """Return the edges of the graphs in `matching` that have no endpoint in its vertex cover."""
    edges = lookup_join(
        edges.select(*_EDGE_COLUMNS, "cost"),
        matching.select("graph").distinct(),
        ["graph"],
        "left_semi",
    )
    edges = filter_new_keys(edges, matching.where(F.col("covers_left")), ["left"])
    return filter_new_keys(edges, matching.where(~F.col("covers_left")), ["right"])


def _match_graphs(edges: Snapshot) -> DataFrame:
    """Match each graph, packing small graphs into tasks by edge count and splitting oversized ones into blocks."""
    spark = edges.rows.sparkSession
    max_edges = EDGES_PER_TASK.of(spark)
    rows_per_task = ROWS_PER_TASK.of(spark)
    if edges.count <= min(max_edges, rows_per_task):
        return _match_in_tasks(
            edges.rows,
            F.pmod(F.xxhash64("graph"), F.lit(spark.sparkContext.defaultParallelism)),
        )

    graph_sizes = snapshot(edges.rows.groupBy("graph").count(), largest=F.max("count"))
    small_graphs = graph_sizes.rows.where(F.col("count") <= max_edges).withColumn(
        "fits", F.lit(True)
    )
    packed = with_running_total(
        small_graphs, ["fits"], ["graph"], F.col("count"), "through"
    ).select("graph", "through")
    matching = _match_in_tasks(
        lookup_join(edges.rows, packed, ["graph"]),
        F.floor(F.col("through") / rows_per_task),
    )
    if graph_sizes.metrics["largest"] <= max_edges:
        return matching
    large_graph_edges = lookup_join(edges.rows, graph_sizes, ["graph"]).where(
        F.col("count") > max_edges
    )
    return matching.unionByName(
        _match_in_blocks(large_graph_edges.drop("count"), max_edges)
    )


def _match_in_tasks(edges: DataFrame, task_id: Column) -> DataFrame:
    def match_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return find_maximum_matching(pdf.drop(columns="task"))

    partitioned_edges = spread_over_cores(
        edges.select(*_EDGE_COLUMNS, "choice", task_id.alias("task")), "task"
    )
    return partitioned_edges.groupBy("task").applyInPandas(
        match_group, _MATCHING_SCHEMA
    )


def _match_in_blocks(edges: DataFrame, max_edges: int) -> DataFrame:
    """Match blocks of left nodes independently, then augment along paths that cross block boundaries.

    Left nodes with similar edge costs compete for the same right nodes, so they share a block. A second pass with
    boundaries shifted by half a block leaves few augmenting paths. By Berge's lemma, a maximum matching has none.
    """
    left_nodes = edges.groupBy("graph", "left").agg(
        F.min("cost").alias("cost"), F.count("*").alias("edges")
    )
    cumulative = with_running_total(
        left_nodes, ["graph"], ["cost", "left"], F.col("edges"), "through"
    )
    block_ids = [
        F.xxhash64("graph", F.floor(F.col("through") / max_edges + shift))
        for shift in (0, 0.5)
    ]
    edges = save(
        edges.join(
            cumulative.select("left", *block_ids).toDF("left", "block", "shifted"),
            "left",
        )
    )

    def match_per_block(
        edges: DataFrame, block_col: str, preferred_block: Column
    ) -> DataFrame:
        assignments = edges.groupBy("right").agg(
            F.coalesce(F.max(preferred_block), F.min(block_col)).alias(block_col)
        )
        return save(
            _match_in_tasks(
                edges.join(assignments, ["right", block_col]), F.col(block_col)
            ).select("left", "right")
        )

    initial_matching = match_per_block(edges, "shifted", F.lit(None)).withColumn(
        "is_matched", F.lit(True)
    )
    flagged_edges = edges.join(initial_matching, ["left", "right"], "left")
    matching = match_per_block(
        flagged_edges, "block", F.when(F.col("is_matched"), F.col("block"))
    )
    while True:
        paths, visited = _find_augmenting_paths(edges, matching)
        if not paths:
            matched_edges = edges.join(matching, ["left", "right"]).select(
                _EDGE_COLUMNS
            )
            return matched_edges.join(
                visited.withColumn("covers_left", F.lit(False)), "left", "left"
            ).fillna(True)
        new_matches = save(_disjoint_path_edges(reduce(DataFrame.union, paths)))
        matching = save(
            filter_new_keys(matching, new_matches, ["left"]).unionByName(new_matches)
        )


def _find_augmenting_paths(
    edges: DataFrame, matching: DataFrame
) -> tuple[list[DataFrame], DataFrame]:
    """Grow disjoint alternating trees from all unmatched left nodes, traversing a whole block per iteration.

    Returns each `path` to an unmatched right node, and every `left` node that the search visited.
    """
    mates = edges.join(matching, ["left", "right"]).select(
        "right", F.struct("left", "block").alias("mate")
    )
    adjacency = save(
        edges.join(mates, "right", "left").select("block", "left", "right", "mate")
    )
    frontier = filter_new_keys(edges, matching, ["left"]).select(
        "block", "left", F.array("left").alias("path")
    )
    is_complete = F.isnull("block")
    is_active = F.isnotnull("block") & F.isnotnull("path")
    paths = []
    while True:
        explored = (
            adjacency.groupBy("block")
            .cogroup(frontier.groupBy("block"))
            .applyInArrow(explore_block, _FRONTIER_SCHEMA)
        )
        search_state = snapshot(
            explored, ended=F.count_if(is_complete), travelling=F.count_if(is_active)
        )
        frontier = search_state.rows.where(~is_complete)
        if search_state.metrics["ended"]:
            paths.append(search_state.rows.where(is_complete).select("path"))
        if not search_state.metrics["travelling"]:
            return paths, frontier.select("left")


def _disjoint_path_edges(paths: DataFrame) -> DataFrame:
    """Deduplicate paths by last and first node, which makes them node-disjoint, and return their unmatched edges."""
    for end_index in (-1, 1):
        paths = paths.groupBy(F.element_at("path", end_index)).agg(
            F.min_by("path", F.xxhash64("path")).alias("path")
        )
    left_nodes = paths.select("path", F.posexplode("path")).where(F.col("pos") % 2 == 0)
    return left_nodes.select(
        F.col("col").alias("left"), F.col("path")[F.col("pos") + 1].alias("right")
    )
