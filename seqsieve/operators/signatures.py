"""Bitmask signatures of a row's transitions, used to prune most pairs before computing cocounts.

A pattern's threshold is its number of transitions. Each transition missing from a sequence must
therefore be offset by a repeat of another, and a repeat adds at most that transition's count in the
pattern. A signature holds a bitmask of all transitions, a bitmask of the repeated ones, and the
number of repeats. Hash collisions can only make a transition look present or repeated, so they
never cause false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    bit_count,
    bitwise_not,
    broadcast,
    col,
    collect_set,
    exists,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from seqsieve.functions.arrays import bind, window
from seqsieve.functions.numbers import single_bit_mask
from seqsieve.operators.joins import (
    ROW_OVERHEAD_BYTES,
    WORD_BYTES,
    Lookup,
    fits_broadcast,
)
from seqsieve.operators.rows import with_column_evaluated_once
from seqsieve.runtime import checkpoint_with_aggregates

# A topic is hot if it has over 1 / MAX_HOT_TOPICS of the postings, which also bounds their number.
MAX_HOT_TOPICS = 2**16


def with_signature(sequences: DataFrame) -> DataFrame:
    """Add the ``signature`` of each row's ``tokens``."""
    return with_column_evaluated_once(sequences, "signature", _signature(col("tokens")))


def with_pattern_signature(patterns: DataFrame, marker: str) -> DataFrame:
    """Add a ``pattern_signature`` column.

    Patterns containing ``marker`` get an empty signature, which prunes nothing, because one of
    their transitions could equal a singleton topic.
    """
    tokens = when(~array_contains("tokens", marker), col("tokens")).otherwise(array())
    return with_column_evaluated_once(patterns, "pattern_signature", _signature(tokens))


def may_match() -> Column:
    """Return false only where ``signature`` and ``pattern_signature`` prove the cocount too low."""
    return _may_match(col("signature"), col("pattern_signature"))


class HotTopicFilter:
    """Applies the :func:`may_match` check to the postings of hot topics before a shuffle join.

    ``sample`` is a sample of the sequence postings and ``pattern_postings_df`` has all pattern
    postings. ``key`` and ``pattern_key`` are their respective topic hashes. The sample only affects
    which postings are checked early.
    """

    def __init__(
        self,
        sample: DataFrame,
        key: Column,
        pattern_postings_df: DataFrame,
        pattern_key: Column,
    ):
        self._key = key
        self._signatures: Lookup | None = None
        hot_topics = _hot_topics(sample, key)
        if hot_topics is not None:
            # A hot topic that is in no pattern gets an empty list, so all its postings are dropped.
            self._signatures = Lookup.of(
                pattern_postings_df.select(
                    pattern_key.alias("_topic"), "pattern_signature"
                )
                .join(broadcast(hot_topics), "_topic", "left_semi")
                .unionByName(hot_topics, allowMissingColumns=True)
                .groupBy("_topic")
                .agg(collect_set("pattern_signature").alias("_signatures"))
            )

    def thin(self, seq_postings_df: DataFrame) -> DataFrame:
        """Drop the postings of hot topics that cannot match any pattern with that topic."""
        if self._signatures is None or not self._signatures.is_broadcast:
            return seq_postings_df
        is_candidate = exists(
            "_signatures", lambda pattern_sig: _may_match(col("signature"), pattern_sig)
        )
        return (
            seq_postings_df.join(
                self._signatures.rows, self._key == col("_topic"), "left"
            )
            .filter(col("_signatures").isNull() | is_candidate)
            .drop("_topic", "_signatures")
        )


def _hot_topics(sample: DataFrame, key: Column) -> DataFrame | None:
    """Return the hot ``_topic`` keys, or ``None`` if there are none or a broadcast may not fit."""
    if not fits_broadcast(
        sample.sparkSession, MAX_HOT_TOPICS * (ROW_OVERHEAD_BYTES + WORD_BYTES)
    ):
        return None
    topic_counts, stats = checkpoint_with_aggregates(
        sample.groupBy(key.alias("_topic")).count(),
        rows=F.sum("count"),
        most=F.max("count"),
    )
    threshold = max(1, stats["rows"] / MAX_HOT_TOPICS)
    return (
        topic_counts.filter(col("count") > threshold).select("_topic")
        if stats["most"] > threshold
        else None
    )


def _may_match(seq_sig: Column, pattern_sig: Column) -> Column:
    missing_count = bit_count(pattern_sig.bits.bitwiseAND(bitwise_not(seq_sig.bits)))
    max_repeat_gain = seq_sig.repeats.cast("long") * (pattern_sig.repeats + 1)
    return missing_count <= when(
        pattern_sig.bits.bitwiseAND(seq_sig.again) != 0, max_repeat_gain
    ).otherwise(0)


def _bits(hashes: Column) -> Column:
    return aggregate(
        hashes, lit(0).cast("long"), lambda acc, h: acc.bitwiseOR(single_bit_mask(h))
    )


def _signature(tokens: Column) -> Column:
    def build_signature(hashes: Column) -> Column:
        return bind(
            F.filter(hashes, lambda value, index: value == get(hashes, index - 1)),
            lambda repeats: struct(
                _bits(hashes).alias("bits"),
                _bits(repeats).alias("again"),
                size(repeats).alias("repeats"),
            ),
        )

    from_tokens, to_tokens = (
        window(tokens, start, size(tokens) - 1) for start in (0, 1)
    )
    return bind(
        sort_array(zip_with(from_tokens, to_tokens, lambda a, b: xxhash64(a, b))),
        build_signature,
    )
