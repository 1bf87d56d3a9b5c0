import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import max_matching_size
from tests.jobs import counting_jobs, get_task_metrics
from tests.rows import values
from tripflow.kernels.augmenting_paths import find_maximum_matching
from tripflow.operators.box_counts import BoxCounter
from tripflow.operators.components import connected_components
from tripflow.operators.joins import lookup_join, salted_join
from tripflow.operators.keyed import upserted
from tripflow.operators.matching import EDGES_PER_NODE, EDGES_PER_TASK, maximum_matching
from tripflow.operators.ordered import (
    exact_percentiles,
    with_preceding,
    with_running_total,
)
from tripflow.session import ROWS_PER_TASK
from tripflow.sources.datasets import create_local_dataframe


@pytest.fixture
def chance():
    return random.Random(11)


def test_upsert_overwrites_with_nulls_and_preserves_insert_timestamps(spark):
    schema = "key int, value string, since int"
    existing_df = create_local_dataframe(spark, [(1, "old", 1), (2, "old", 1)], schema)
    updates_df = create_local_dataframe(spark, [(2, None, 2), (3, "new", 2)], schema)
    merged_df = upserted(existing_df, updates_df, ["key"], keep=["since"])
    assert values(merged_df, "key", "value", "since") == [
        (1, "old", 1),
        (2, None, 1),
        (3, "new", 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, chance, either_method, how):
    df = create_local_dataframe(
        spark,
        [(n, chance.choice([1, 1, 1, 2, n, None])) for n in range(400)],
        "id int, key int",
    )
    lookup_df = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (7, "c"), (None, "d")], "key int, label string"
    )
    expected = Counter(df.join(lookup_df, "key", how).collect())
    assert Counter(lookup_join(df, lookup_df, ["key"], how).collect()) == expected


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, cluster_methods, hot_key):
    skewed_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") > 0, F.lit(hot_key)).otherwise(0)
    )
    joined_df = salted_join(skewed_df, spark.range(2).toDF("key"), ["key"], "left")
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 4000 / 3
    )


def test_running_totals_and_preceding_values(spark, chance, either_method):
    rows = [
        (chance.choice(["hot"] * 8 + ["rare", None]), n, chance.randint(-5, 9))
        for n in range(500)
    ]
    df = create_local_dataframe(
        spark, chance.sample(rows, len(rows)), "key string, n int, amount int"
    )
    totals = {
        row.n: row
        for row in with_running_total(
            df, ["key"], ["n"], F.col("amount"), "sum"
        ).collect()
    }
    preceding = {
        row.n: row.preceding
        for row in with_preceding(df, ["key"], ["n"], "amount", 3).collect()
    }
    assert len(totals) == len(preceding) == len(rows)
    for key in ("hot", "rare", None):
        row_ids, amounts = zip(*(row[1:] for row in rows if row[0] == key))
        assert [totals[n].sum for n in row_ids] == list(accumulate(amounts))
        assert {totals[n].group_total for n in row_ids} == {sum(amounts)}
        assert [tuple(preceding[n]) for n in row_ids] == [
            amounts[max(i - 3, 0) : i] for i in range(len(row_ids))
        ]


@pytest.mark.parametrize("bin_width", [0.5, 1e6])
def test_percentiles_are_exact_regardless_of_bin_width(
    spark, chance, either_method, bin_width
):
    groups = {
        size: [chance.choice([3.0, chance.gauss(0, 9)]) for _ in range(size)]
        for size in (1, 2, 100, 101, 700)
    }
    df = create_local_dataframe(
        spark, [(key, x) for key, xs in groups.items() for x in xs], "key int, x double"
    )
    percentiles = {"low": 1, "middle": 50, "top": 100}
    assert values(
        exact_percentiles(df, ["key"], "x", percentiles, bin_width), "key", *percentiles
    ) == [
        (
            size,
            *(
                sorted(xs)[math.ceil(size * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for size, xs in groups.items()
    ]


def test_box_counts_include_boundary_points_and_duplicates(
    spark, chance, either_method
):
    def random_interval():
        return sorted(float(chance.randint(-6, 6)) for _ in range(2))

    points = [
        (chance.choice("aaabc"), (random_interval()[0], random_interval()[1]))
        for _ in range(400)
    ]
    boxes = [
        (key, (lat[0], lon[0], lat[1], lon[1]))
        for key in "a" * 70 + "bbd"
        for lat, lon in [(random_interval(), random_interval())]
    ]
    box_type = (
        "struct<min_lat: double, min_lon: double, max_lat: double, max_lon: double>"
    )
    counter = BoxCounter(
        create_local_dataframe(spark, boxes * 2, f"key string, box {box_type}"), ["key"]
    )
    point_rows = [(*point, i % 2) for i, point in enumerate(points)]
    points_df = create_local_dataframe(
        spark,
        point_rows,
        "key string, point struct<lon: double, lat: double>, week int",
    )
    counts_df = counter.count(points_df, by=["week"])
    expected_counts = Counter(
        (key, box, week)
        for key, box in set(boxes)
        for point_key, (lon, lat), week in point_rows
        if point_key == key and box[0] <= lat <= box[2] and box[1] <= lon <= box[3]
    )
    expected_rows = [
        (key, box, week, expected_counts[key, box, week])
        for key, box in boxes * 2
        for week in (0, 1)
    ]
    assert values(counts_df, "key", "box", "week", "points") == sorted(
        row for row in expected_rows if row[-1]
    )


def test_box_sweep_peak_task_memory_stays_bounded_as_input_grows(spark, configure):
    configure(ROWS_PER_TASK.key, 100_000)

    def measure_peak_memory(num_keys):
        box_expr = "named_struct('min_lat', -1d, 'min_lon', -1d - id, 'max_lat', 1d, 'max_lon', 1d + id) AS box"
        boxes_df = spark.range(num_keys * 50).selectExpr("id div 50 AS key", box_expr)
        point_expr = "named_struct('lon', 0d, 'lat', 0d) AS point"
        points_df = spark.range(num_keys * 50).selectExpr(
            "id div 50 AS key", "id % 50 AS week", point_expr
        )
        with counting_jobs(spark) as jobs:
            counts_df = BoxCounter(boxes_df, ["key"]).count(points_df, by=["week"])
        assert counts_df.groupBy("points").count().collect() == [(1, num_keys * 2500)]
        return max(task.peakExecutionMemory() for task in get_task_metrics(spark, jobs))

    assert measure_peak_memory(48) < 1.5 * measure_peak_memory(12)


def test_connected_components_of_long_chain_star_and_pair(spark, chance):
    chain = chance.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(2001, 2200)),
        (3000, 3001),
        (3001, 3000),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "node int, neighbour int")
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(1000)),
        list(range(2000, 2200)),
        [3000, 3001],
    ]


@settings(deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=1))
def test_matching_kernel_returns_maximum_matching_and_valid_vertex_cover(edges):
    matched = find_maximum_matching(
        pd.DataFrame(list(edges), columns=["left", "right"]).assign(choice=1)
    )
    assert matched["left"].is_unique and matched["right"].is_unique
    assert len(matched) == max_matching_size(edges)
    left_cover = set(matched["left"][matched.covers_left])
    right_cover = set(matched["right"][~matched.covers_left])
    assert all(left in left_cover or right in right_cover for left, right in edges)


@pytest.mark.parametrize(
    ("per_task", "per_node"), [(10_000, 100), (10_000, 2), (40, 100), (40, 3)]
)
def test_matching_is_maximum_in_small_large_and_dense_graphs(
    spark, chance, configure, per_task, per_node
):
    configure(EDGES_PER_TASK.key, per_task)
    configure(EDGES_PER_NODE.key, per_node)
    edges = {
        (
            graph_id,
            graph_id + chance.randrange(num_nodes),
            graph_id + chance.randrange(num_nodes),
        )
        for graph_id, num_nodes in [(0, 3), (100, 10), (200, 30), (300, 30)]
        for _ in range(3 * num_nodes)
    }
    edges_df = create_local_dataframe(
        spark, edges, "graph long, left long, right long"
    ).withColumn("cost", F.col("right"))
    matched = maximum_matching(edges_df).collect()
    assert set(matched) <= edges
    assert (
        len({row.left for row in matched})
        == len({row.right for row in matched})
        == len(matched)
    )
    assert len(matched) == max_matching_size(edge[1:] for edge in edges)
