"""Match patterns whose tokens occur in order with bounded gaps between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    col,
    explode,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from seqsieve.functions.arrays import after, reverse_slice_before, integers, window
from seqsieve.operators.joins import Lookup
from seqsieve.operators.rows import with_column_evaluated_once
from seqsieve.operators.tolerant.parts import select_rarest_parts


def gapped_runs(
    sequences: DataFrame, patterns: DataFrame, max_gap: int = 2
) -> DataFrame:
    """Return ``seq_id, pattern_id, skipped`` for matches with at most ``max_gap`` tokens per gap.

    ``skipped`` is the minimum total of skipped tokens over all alignments. The join finds a pair
    of adjacent pattern tokens ``step`` positions apart; the rest is aligned outwards from there.
    """
    tokens = col("tokens")
    pos = col("at")
    step = col("step")
    # Step 0 represents a single token, which is the anchor of a one-token pattern.
    first = get(tokens, pos)
    second = when(step > 0, get(tokens, pos + step))
    sequence_tokens = sequences.select("seq_id", "tokens")
    probes = (
        sequence_tokens.withColumn("step", explode(integers(0, max_gap + 1)))
        .withColumn("at", explode(integers(0, size(tokens) - 1 - step)))
        .withColumn("anchor", xxhash64(first, second))
    )
    anchor_context = struct(
        ((first == col("first")) & second.eqNullSafe(col("second"))).alias("is_anchor"),
        reverse_slice_before(tokens, pos, size("leftwards") * (max_gap + 1)).alias(
            "left"
        ),
        window(tokens, pos + step + 1, size("rightwards") * (max_gap + 1)).alias(
            "right"
        ),
    )
    candidates = Lookup.of(_anchors(patterns)).probe(sequence_tokens, probes, "anchor")
    candidates = with_column_evaluated_once(
        candidates, "around", anchor_context
    ).filter("around.is_anchor")
    skipped = (
        _min_skipped_tokens(col("leftwards"), col("around.left"), max_gap)
        + greatest(step - 1, lit(0))
        + _min_skipped_tokens(col("rightwards"), col("around.right"), max_gap)
    )
    return (
        with_column_evaluated_once(candidates, "skipped", skipped)
        .dropna(subset="skipped")
        .groupBy("seq_id", "pattern_id")
        .agg(F.min("skipped").alias("skipped"))
    )


def _anchors(patterns: DataFrame) -> DataFrame:
    """Return each pattern's rarest bigram and the tokens on either side, ordered outwards."""
    pattern, offset = col("pattern"), col("lead")
    bigrams = (
        patterns.select("pattern_id", col("tokens").alias("pattern"))
        .filter(size(pattern) > 0)
        .withColumn("lead", explode(integers(0, greatest(size(pattern) - 2, lit(0)))))
        .withColumn("tokens", window(pattern, offset, 2))
    )
    first = get("tokens", 0)
    second = get("tokens", 1)
    return select_rarest_parts(bigrams).select(
        "pattern_id",
        xxhash64(first, second).alias("anchor"),
        first.alias("first"),
        second.alias("second"),
        reverse_slice_before(pattern, offset, offset).alias("leftwards"),
        after(pattern, offset + 2).alias("rightwards"),
    )


def _min_skipped_tokens(expected: Column, actual: Column, max_gap: int) -> Column:
    """Return the fewest ``actual`` tokens skipped to align ``expected``, or null if impossible.

    Greedily taking the nearest match can miss an alignment, so all reachable positions are tracked.
    """

    def next_positions(pos: Column) -> Column:
        return sequence(pos + 1, pos + 1 + max_gap)

    def advance(positions: Column, token: Column) -> Column:
        reachable = array_distinct(flatten(transform(positions, next_positions)))
        return F.filter(reachable, lambda pos: get(actual, pos) == token)

    length = size(expected)
    skipped = array_min(aggregate(expected, array(lit(-1)), advance)) + 1 - length
    return when(window(actual, 0, length) == expected, 0).when(
        size(actual) > length, skipped
    )
