"""Brute-force reference implementation of connected components."""

import numpy as np


def find_min_reachable_ids(ids, adjacency):
    """Return the smallest non-null id reachable from each node of the ``adjacency`` matrix."""
    labels = np.arange(len(ids))
    while (
        (propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(propagated, labels)
    min_id_by_label = {}
    for label, node_id in zip(labels, ids):
        if node_id is not None:
            min_id_by_label[label] = min(node_id, min_id_by_label.get(label, node_id))
    return [min_id_by_label.get(label) for label in labels]
