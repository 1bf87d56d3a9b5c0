"""Greedy matching over a stream of edges, some of which cross into another task's block."""

from collections.abc import Iterator

import pyarrow as pa


def certain_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `first` to `second` edges that are guaranteed to be in the greedy matching of the whole graph.

    Edges must be grouped by `block` and sorted best first. An edge that is not `inner` has an endpoint in another
    block, so it cannot be resolved locally. Neither can its endpoints, nor any later edge incident to them.
    """
    current_block = None
    matched = set()
    unresolved = set()
    for batch in batches:
        mask = []
        for block, inner, *nodes in zip(
            *(batch[name].to_pylist() for name in ("block", "inner", "first", "second"))
        ):
            if block != current_block:
                current_block = block
                matched = set()
                unresolved = set()
            is_free = matched.isdisjoint(nodes)
            mask.append(is_free and inner and unresolved.isdisjoint(nodes))
            if is_free:
                (matched if mask[-1] else unresolved).update(nodes)
        yield batch.filter(mask)
