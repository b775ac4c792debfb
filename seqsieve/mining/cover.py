"""Greedy maximum coverage: select a few patterns that together cover many sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
)

from seqsieve.operators.runs import RunFinder
from seqsieve.runtime import checkpoint

# Number of top patterns compared per pass. Their overlaps take at most 2 ** SHORTLIST_SIZE rows.
SHORTLIST_SIZE = 16


def greedy_cover(
    sequences: DataFrame, patterns: DataFrame, max_patterns: int = 20
) -> DataFrame:
    """Greedily select patterns and return ``place, pattern_id, added, covered``.

    Each step selects the pattern that occurs in the most uncovered sequences, breaking ties by
    smallest id. Selection stops early when no pattern covers a new sequence.

    Marginal gains never increase, so one pass that counts overlaps among the top patterns can
    select several: all those that still outrank the best pattern outside the shortlist.
    """
    pattern_sets = checkpoint(
        RunFinder.for_distinct(patterns)
        .occurrences(sequences)
        .groupBy("seq_id")
        .agg(sort_array(collect_set("pattern_id")).alias("held"))
        .groupBy("held")
        .agg(count("*").alias("rows"))
    )
    selected: dict[int, int] = {}
    while len(selected) < max_patterns:
        uncovered = pattern_sets.filter(
            ~arrays_overlap("held", _long_array_literal(list(selected)))
        )
        candidates = _top_patterns(uncovered, SHORTLIST_SIZE + 1)
        if not candidates:
            break
        shortlist = sorted(pattern_id for _, pattern_id in candidates[:SHORTLIST_SIZE])
        best_excluded = (
            candidates[SHORTLIST_SIZE] if len(candidates) > SHORTLIST_SIZE else None
        )
        selected.update(
            _pick_from_shortlist(
                _count_overlaps(uncovered, shortlist), shortlist, best_excluded
            )
        )

    ids = list(selected)[:max_patterns]
    gains = list(selected.values())[:max_patterns]
    report = arrays_zip(
        _long_array_literal(ids).alias("pattern_id"),
        _long_array_literal(gains).alias("added"),
        _long_array_literal(np.cumsum(gains, dtype=np.int64).tolist()).alias("covered"),
    )
    rows = sequences.sparkSession.range(1, numPartitions=1).select(posexplode(report))
    return rows.select((col("pos") + 1).alias("place"), "col.*")


def _top_patterns(uncovered: DataFrame, limit: int) -> list[tuple[int, int]]:
    """Return the top patterns as ``(-gain, pattern_id)``, so the highest gain sorts first."""
    negated_gains = (
        uncovered.select("rows", explode("held").alias("pattern_id"))
        .groupBy("pattern_id")
        .agg((-F.sum("rows")).alias("loss"))
    )
    return [
        (row.loss, row.pattern_id)
        for row in negated_gains.orderBy("loss", "pattern_id").take(limit)
    ]


def _count_overlaps(uncovered: DataFrame, shortlist: list[int]) -> np.ndarray:
    """Return ``(mask, sequence count)`` rows, with a bit set per matching shortlisted pattern."""
    mask = sum(
        array_contains("held", p).cast("int") * 2**bit
        for bit, p in enumerate(shortlist)
    )
    return np.array(
        uncovered.groupBy(mask).agg(F.sum("rows")).collect(), dtype=np.int64
    )


def _pick_from_shortlist(
    overlaps: np.ndarray, shortlist: list[int], best_excluded: tuple[int, int] | None
) -> Iterator[tuple[int, int]]:
    membership = (overlaps[:, :1] >> np.arange(len(shortlist))) & 1
    uncovered_counts = overlaps[:, 1]
    while True:
        gains = uncovered_counts @ membership
        best_idx = int(gains.argmax())
        gain = int(gains[best_idx])
        if gain == 0 or (
            best_excluded and best_excluded < (-gain, shortlist[best_idx])
        ):
            return
        yield shortlist[best_idx], gain
        uncovered_counts = uncovered_counts * (1 - membership[:, best_idx])


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")
