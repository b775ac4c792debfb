"""Match token runs with at most one deletion, insertion or substitution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    reverse,
    shiftright,
    size,
    struct,
    when,
)

from seqsieve.functions.arrays import (
    after,
    reverse_slice_before,
    bind,
    integers,
    window,
)
from seqsieve.operators.rows import with_column_evaluated_once
from seqsieve.operators.runs import RunFinder

# Shorter patterns would match almost anything within one edit.
MIN_TOKENS = 3


def one_edit_runs(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``seq_id, pattern_id, distance`` for patterns within edit distance 1 of a run.

    A single edit leaves one half of the pattern intact, so both halves are searched for exactly
    and the ``rest`` of the pattern is compared outwards from each match.
    """
    finder = RunFinder(
        _split_in_halves(patterns.filter(size("tokens") >= MIN_TOKENS)),
        "rest",
        "is_head",
    )
    tokens = col("tokens")
    start = col("start_pos")
    context_len = size("rest") + 1
    following = window(tokens, start + col("pattern_len"), context_len)
    context = when(col("is_head"), following).otherwise(
        reverse_slice_before(tokens, start, context_len)
    )
    candidates = with_column_evaluated_once(
        finder.occurrences(sequences, "tokens"), "seen", context
    )
    return (
        with_column_evaluated_once(
            candidates, "distance", _prefix_edit_distance(col("rest"), col("seen"))
        )
        .dropna(subset="distance")
        .groupBy("seq_id", "pattern_id")
        .agg(F.min("distance").alias("distance"))
    )


def _split_in_halves(patterns: DataFrame) -> DataFrame:
    def build_half(tokens: Column, rest: Column, is_head: bool) -> Column:
        return struct(
            tokens.alias("tokens"), rest.alias("rest"), lit(is_head).alias("is_head")
        )

    middle = shiftright(size("tokens"), 1)
    head = window(col("tokens"), 0, middle)
    tail = after(col("tokens"), middle)
    halves = array(build_half(head, tail, True), build_half(tail, reverse(head), False))
    return patterns.select("pattern_id", inline(halves))


def _prefix_edit_distance(expected: Column, actual: Column) -> Column:
    """Return the edit distance from ``expected`` to a prefix of ``actual``, or null if above 1."""
    mismatches = F.filter(
        integers(0, size(expected) - 1),
        lambda pos: ~get(expected, pos).eqNullSafe(get(actual, pos)),
    )

    def suffix_matches(expected_pos: Column, actual_pos: Column) -> Column:
        return after(expected, expected_pos) == window(
            actual, actual_pos, size(expected) - expected_pos
        )

    def distance(pos: Column) -> Column:
        is_substitution = suffix_matches(pos + 1, pos + 1)
        is_deletion = suffix_matches(pos + 1, pos)
        is_insertion = suffix_matches(pos, pos + 1)
        return when(pos.isNull(), 0).when(
            is_substitution | is_deletion | is_insertion, 1
        )

    return bind(get(mismatches, 0), distance)
