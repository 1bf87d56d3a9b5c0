from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tripflow.llm.sharding import reshard, write_shards
from tripflow.llm.transfers import plan_min_cost_transfers

AMOUNTS_STRATEGY = st.lists(st.integers(0, 2), min_size=1, max_size=4)


@settings(deadline=None)
@given(AMOUNTS_STRATEGY, AMOUNTS_STRATEGY, st.integers(0, 1000))
def test_min_cost_flow_matches_brute_force_optimum(sizes, capacities, seed):
    capacities[-1] += max(0, sum(sizes) - sum(capacities))
    costs = np.random.default_rng(seed).integers(1, 20, (len(sizes), len(capacities)))
    np.fill_diagonal(costs, 0)
    flow = plan_min_cost_transfers(sizes, capacities, costs)
    sources = np.repeat(range(len(sizes)), sizes)
    targets = np.repeat(range(len(capacities)), capacities)
    assert (
        flow.min() >= 0
        and flow.sum(axis=1).tolist() == sizes
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, list(assignment)].sum()
        for assignment in set(permutations(targets, sum(sizes)))
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_min_cost_transfers([5, 5], [9])


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("count", [6, 3])
def test_resharding_balances_sizes_with_minimal_data_movement(spark, tmp_path, count):
    texts = (
        [generate_text(seed, 20 + seed % 60) for seed in range(2000)]
        + [generate_text(1, 21)] * 4
        + [generate_text(0, 50)] * 1000
    )
    old_shards = write_shards(
        make_documents_df(spark, texts), str(tmp_path / "old"), count=4
    )
    new_shards = reshard(
        old_shards, old_shards.even_capacities(count), str(tmp_path / "new")
    )
    before, after = (
        {row.doc_id: row for row in shards.read().collect()}
        for shards in (old_shards, new_shards)
    )

    assert [
        after[doc_id].text for doc_id in range(len(texts))
    ] == texts and new_shards.read().count() == len(texts)
    assert len(new_shards.sizes()) == count and max(new_shards.sizes()) < 1.02 * min(
        new_shards.sizes()
    )
    assert_contiguous_slots(after.values())
    assert (
        len({row.shard for row in after.values() if row.text == generate_text(1, 21)})
        == 1
    )

    moved_bytes = sum(
        len(row.text.encode()) + 8
        for row in after.values()
        if row.shard != before[row.doc_id].shard
    )
    flow = plan_min_cost_transfers(
        old_shards.sizes(), old_shards.even_capacities(count)
    )
    assert moved_bytes == pytest.approx(flow.sum() - flow.trace(), rel=0.02)
    reused_bytes = sum(
        block.bytes
        for block in new_shards.manifest.collect()
        if block.folder.startswith(old_shards.path)
    )
    assert reused_bytes > sum(new_shards.sizes()) / 2


def test_repeated_resharding_preserves_edge_case_rows(spark, many_parts, tmp_path):
    rows = [(None, "no id"), (1, "twice"), (1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    shards = write_shards(
        with_conflicting_columns(table(spark, rows)), str(tmp_path / "0"), count=2
    )
    for count in (5, 1):
        shards = reshard(
            shards, shards.even_capacities(count), str(tmp_path / str(count))
        )
    results = shards.read().collect()
    assert sorted((row[:2] for row in results), key=str) == sorted(rows, key=str)
    assert {row.shard for row in results} == {0}
    assert_contiguous_slots(results)
    assert_conflicting_columns_preserved(results)


def test_empty_input(spark, tmp_path):
    old_shards = write_shards(
        make_documents_df(spark, []), str(tmp_path / "old"), count=2
    )
    assert (
        reshard(old_shards, old_shards.even_capacities(3), str(tmp_path / "new"))
        .read()
        .collect()
        == []
    )
