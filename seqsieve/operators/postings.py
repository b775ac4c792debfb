"""Operators for each step of the transition rule: postings, topic join, co-occurrence counts.

These produce the match details for every pair. To find only which sequences match, use
:class:`seqsieve.operators.transitions.TransitionMatcher`, which avoids enumerating the pairs.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    get,
    least,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    when,
    xxhash64,
)

from seqsieve.functions.arrays import window
from seqsieve.functions.numbers import floor_div
from seqsieve.functions.topics import (
    SINGLETON_MARKER,
    TOPIC_COLUMNS,
    match_threshold,
    pattern_topics,
    sequence_topics,
)
from seqsieve.operators.joins import UNBOUNDED, Lookup, hashed_equal
from seqsieve.operators.key_filter import KeyFilter
from seqsieve.operators.rows import sample_sequences
from seqsieve.operators.signatures import HotTopicFilter
from seqsieve.operators.sized_join import sample_step, sized_join
from seqsieve.runtime import checkpoint

PATTERN_TOPIC_COLUMNS = ["pattern_from", "pattern_to"]
SHORT_STREAK = 32


class Strategy(str, Enum):
    """Which side of a topic join to broadcast. Falls back to a shuffle if that side is too large."""

    BROADCAST_PATTERNS = "broadcast_patterns"
    BROADCAST_SEQUENCES = "broadcast_sequences"
    SHUFFLE = "shuffle"


def postings(rows: DataFrame, topics: Column, *keep_cols: str | Column) -> DataFrame:
    """Explode ``topics`` into one row per occurrence: ``keep_cols``, index ``pos`` and the topic."""
    exploded = rows.select(*keep_cols, posexplode(topics).alias("pos", "topic"))
    return exploded.select("*", "topic.*").drop("topic")


def sequence_postings(
    sequences: DataFrame, marker: str = SINGLETON_MARKER
) -> DataFrame:
    """Return ``seq_id, pos, from_token, to_token`` for every topic occurrence."""
    return postings(sequences, sequence_topics(col("tokens"), marker), "seq_id")


def pattern_postings(patterns: DataFrame, marker: str = SINGLETON_MARKER) -> DataFrame:
    """Return ``pattern_id, pos, from_token, to_token, pattern_len`` for every topic occurrence."""
    pattern_len = size("tokens").alias("pattern_len")
    postings_df = postings(
        patterns, pattern_topics(col("tokens"), marker), "pattern_id", pattern_len
    )
    return postings_df.select("pattern_id", "pos", *TOPIC_COLUMNS, "pattern_len")


def marked_postings(rows: DataFrame, topics: Column, *keep_cols: str) -> DataFrame:
    """Return postings with ``is_first`` set on one occurrence of each topic per input row.

    Counting these flags gives the number of distinct rows per topic without shuffling any ids.
    """
    is_first = ~_same_topic_at_offset(-1)
    return _sorted_postings(rows, topics, keep_cols).select(
        *keep_cols, "topic.*", is_first.alias("is_first")
    )


def counted_postings(rows: DataFrame, topics: Column, *keep_cols: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct topic per input row, without a shuffle."""
    # Sorting makes equal topics adjacent, so only a long streak needs a scan from the array's start.
    prefix_len = col("pos") + 1
    lookback = when(_same_topic_at_offset(-SHORT_STREAK), prefix_len).otherwise(
        SHORT_STREAK
    )
    recent_topics = window(
        col("topics"), prefix_len - lookback, least(prefix_len, lookback)
    )
    streak_len = (
        least(prefix_len, lookback) + 1 - array_position(recent_topics, col("topic"))
    )
    occurrences = (
        when(_same_topic_at_offset(-1), streak_len).otherwise(1).alias("occurrences")
    )
    last_occurrences = _sorted_postings(rows, topics, keep_cols).filter(
        ~_same_topic_at_offset(1)
    )
    return last_occurrences.select(*keep_cols, "topic.*", occurrences)


def _sorted_postings(
    rows: DataFrame, topics: Column, keep_cols: tuple[str, ...]
) -> DataFrame:
    # With a non-outer explode, Catalyst infers a filter that evaluates the array a second time.
    return (
        rows.select(*keep_cols, sort_array(topics).alias("topics"))
        .select("*", posexplode_outer("topics").alias("pos", "topic"))
        .filter(col("pos").isNotNull())
    )


def _same_topic_at_offset(offset: int) -> Column:
    return col("topic").eqNullSafe(get("topics", col("pos") + offset))


def counted_pattern_postings(
    patterns: DataFrame, *keep_cols: str, marker: str = SINGLETON_MARKER
) -> DataFrame:
    """Return one row per pattern and distinct topic, with its count in ``pattern_postings``.

    Pre-aggregating one side avoids join fan-out when a sequence and a pattern both repeat a topic.
    """
    columns = ["pattern_id", *keep_cols, "pattern_len"]
    with_length = patterns.withColumn("pattern_len", size("tokens"))
    topic_counts = counted_postings(
        with_length, pattern_topics(col("tokens"), marker), *columns
    )
    return topic_counts.toDF(*columns, *PATTERN_TOPIC_COLUMNS, "pattern_postings")


def topic_totals(marked_postings_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate :func:`marked_postings` by topic: ``postings``, ``seq_count`` and ``extra_aggs``."""
    return marked_postings_df.groupBy(*TOPIC_COLUMNS).agg(
        count("*").alias("postings"),
        count_if("is_first").alias("seq_count"),
        *extra_aggs,
    )


def inverted_index(sequences: DataFrame, ids_per_block: int = 1_000_000) -> DataFrame:
    """Build a sorted list of sequence ids per topic and id block, keeping duplicates.

    Splitting into blocks spreads a hot topic over many rows and tasks.
    """
    sorted_ids = sort_array(collect_list("seq_id"))
    return (
        sequence_postings(sequences)
        .withColumn("id_block", floor_div(col("seq_id"), ids_per_block))
        .groupBy(*TOPIC_COLUMNS, "id_block")
        .agg(
            count("*").alias("postings"),
            array_join(sorted_ids.cast("array<string>"), ",").alias("seq_ids"),
        )
    )


def shared_topic_totals(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return counts for topics present on both sides, with each one's join size in ``candidates``."""
    tokens = col("tokens")
    pattern_totals = topic_totals(marked_postings(patterns, pattern_topics(tokens)))
    pattern_totals = Lookup.of(
        pattern_totals.toDF(*PATTERN_TOPIC_COLUMNS, "pattern_postings", "pattern_count")
    )
    seq_postings_df = marked_postings(sequences, sequence_topics(tokens))
    if pattern_totals.is_broadcast:
        seq_postings_df = seq_postings_df.join(
            pattern_totals.rows, topic_join_condition(), "left_semi"
        )
    return (
        topic_totals(seq_postings_df)
        .join(pattern_totals.rows, topic_join_condition())
        .select(
            *TOPIC_COLUMNS,
            col("postings").alias("seq_postings"),
            "pattern_postings",
            "seq_count",
            "pattern_count",
            (col("postings") * col("pattern_postings")).alias("candidates"),
        )
    )


def topic_join_condition() -> Column:
    """Return the join condition between sequence postings and counted pattern postings."""
    return hashed_equal(TOPIC_COLUMNS, PATTERN_TOPIC_COLUMNS)


def shuffled_topic_join(
    seq_postings_df: DataFrame,
    pattern_postings_df: DataFrame,
    rows: int,
    topics: int,
    has_signatures: bool = False,
) -> DataFrame:
    """Join on :func:`topic_join_condition` when the pattern side is not broadcast.

    ``rows`` and ``topics`` are the pattern side's row count and distinct topic count. Set
    ``has_signatures`` if both sides have signatures; pairs that these rule out may be dropped.
    """
    seq_key = xxhash64(*TOPIC_COLUMNS)
    pattern_key = xxhash64(*PATTERN_TOPIC_COLUMNS)
    probes = KeyFilter(pattern_postings_df, pattern_key, topics).thin(
        seq_postings_df, seq_key
    )
    if not has_signatures:
        return sized_join(
            probes, TOPIC_COLUMNS, pattern_postings_df, PATTERN_TOPIC_COLUMNS, rows
        )
    sample = checkpoint(
        sample_sequences(probes, sample_step(seq_postings_df.sparkSession))
    )
    hot_filter = HotTopicFilter(sample, seq_key, pattern_postings_df, pattern_key)
    return sized_join(
        hot_filter.thin(probes),
        TOPIC_COLUMNS,
        pattern_postings_df,
        PATTERN_TOPIC_COLUMNS,
        rows,
        hot_filter.thin(sample),
    )


def join_topics(
    seq_postings_df: DataFrame,
    pattern_postings_df: DataFrame,
    strategy: Strategy = Strategy.BROADCAST_PATTERNS,
) -> DataFrame:
    """Join sequence postings to counted pattern postings on topic."""
    strategy = Strategy(strategy)
    if strategy is Strategy.BROADCAST_SEQUENCES:
        seq_postings_df = Lookup.of_stored(seq_postings_df).rows
    else:
        pattern_postings_df = Lookup.of_stored(
            pattern_postings_df, UNBOUNDED if strategy is Strategy.SHUFFLE else None
        ).rows
    return seq_postings_df.join(pattern_postings_df, topic_join_condition()).drop(
        *PATTERN_TOPIC_COLUMNS
    )


def topic_pair_counts(joined: DataFrame) -> DataFrame:
    """Return each side's occurrence count and their product per sequence, pattern and topic."""
    return joined.groupBy("seq_id", "pattern_id", *TOPIC_COLUMNS).agg(
        count("*").alias("seq_postings"),
        F.max("pattern_postings").alias("pattern_postings"),
        F.sum("pattern_postings").alias("candidates"),
    )


def cocounts(joined: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``cocount``, ``pattern_len`` and ``matched`` for each pair that shares a topic."""
    return (
        joined.groupBy("seq_id", "pattern_id", "pattern_len", *keep_cols)
        .agg(F.sum("pattern_postings").alias("cocount"))
        .withColumn("matched", col("cocount") >= match_threshold(col("pattern_len")))
        .select("seq_id", "pattern_id", *keep_cols, "cocount", "pattern_len", "matched")
    )


def any_pair_matches(pairs: DataFrame) -> DataFrame:
    """Return whether any pair ``matched``, for each sequence that has a candidate pair."""
    return pairs.groupBy("seq_id").agg(bool_or("matched").alias("matched"))
