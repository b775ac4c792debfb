"""Task-local step of the connected components algorithm, run on bounded batches of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LINKS_PER_BATCH = 2_000_000


def collapse_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce the number of ``node, parent`` edges while preserving connectivity."""
    buffer, num_links = [], 0
    for batch in batches:
        buffer.append(batch)
        num_links += batch.num_rows
        if num_links >= LINKS_PER_BATCH:
            yield _to_stars(pa.Table.from_batches(buffer))
            buffer, num_links = [], 0
    if num_links:
        yield _to_stars(pa.Table.from_batches(buffer))


def _to_stars(links: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in links.columns])
    ids, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        lower, higher = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root[root] != root).any():
            root = root[root]
    has_parent = ids != ids[root]
    return pa.record_batch({"node": ids[has_parent], "parent": ids[root][has_parent]})
