"""Exchange clustering for a class bigram model (Kneser and Ney, 1993; Martin et al., 1998).

Up to a constant, the model's log likelihood is the sum of ``n log n`` over the class pair counts,
minus twice that sum over the class counts. Each unit in turn is removed from its class and assigned
to the class with the highest gain, so the likelihood never decreases.
"""

from __future__ import annotations

import numpy as np

# Unit 0 is the boundary between texts, and class 0 is reserved for it.
BOUNDARY_UNIT = 0
# Relative tolerance: gains below this fraction of the terms' magnitude are rounding error.
TOLERANCE = 1e-13


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each unit, where ``bigrams[i, j]`` counts unit ``i`` followed by ``j``."""
    unit_counts = bigrams.sum(axis=1)
    units_by_frequency = 1 + np.argsort(-unit_counts[1:], kind="stable")
    classes = np.zeros(len(unit_counts), dtype=np.int64)
    classes[units_by_frequency] = 1 + np.arange(len(units_by_frequency)) % (
        n_classes - 1
    )
    pairs = count_class_pairs(bigrams, classes, n_classes)

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for unit in units_by_frequency[unit_counts[units_by_frequency] > 0]:
            old_class = classes[unit]
            self_loops = bigrams[unit, unit]
            outgoing = np.bincount(classes, bigrams[unit], n_classes)
            incoming = np.bincount(classes, bigrams[:, unit], n_classes)
            outgoing[old_class] -= self_loops
            incoming[old_class] -= self_loops
            classes[unit] = best_class(pairs, old_class, outgoing, incoming, self_loops)
            _add_unit_counts(pairs, old_class, -outgoing, -incoming, -self_loops)
            _add_unit_counts(pairs, classes[unit], outgoing, incoming, self_loops)
        if (classes == previous_classes).all():
            break
    return classes


def best_class(
    pairs: np.ndarray,
    old_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> int:
    """Return the class with the highest likelihood gain for a unit currently in ``old_class``.

    ``outgoing`` and ``incoming`` count its transitions to and from other units, by class.
    """
    base_pairs = pairs.copy()
    unit_count = outgoing.sum() + self_loops
    _add_unit_counts(base_pairs, old_class, -outgoing, -incoming, -self_loops)
    class_counts = base_pairs.sum(axis=1) + incoming
    gains = _pair_gains(base_pairs, outgoing, incoming, self_loops)
    gains -= 2 * (_n_log_n(class_counts + unit_count) - _n_log_n(class_counts))
    gains[BOUNDARY_UNIT] = -np.inf
    is_better = gains.max() > gains[old_class] + TOLERANCE * _n_log_n(
        class_counts.sum()
    )
    return int(gains.argmax()) if is_better else old_class


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the part of the log likelihood that depends on the class assignment."""
    return _n_log_n(pairs).sum() - 2 * _n_log_n(pairs.sum(axis=1)).sum()


def count_class_pairs(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def _add_unit_counts(
    pairs: np.ndarray,
    class_id: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    pairs[class_id] += outgoing
    pairs[:, class_id] += incoming
    pairs[class_id, class_id] += self_loops


def _pair_gains(
    pairs: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return each class's row and column gain, corrected for their overlap on the diagonal."""
    baseline, diag = _n_log_n(pairs), pairs.diagonal()
    row_gains = (_n_log_n(pairs + outgoing) - baseline).sum(axis=1)
    column_gains = (_n_log_n(pairs + incoming[:, None]) - baseline).sum(axis=0)
    correction = _n_log_n(diag + outgoing) + _n_log_n(diag + incoming) - _n_log_n(diag)
    return (
        row_gains
        + column_gains
        + _n_log_n(diag + outgoing + incoming + self_loops)
        - correction
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
