"""Operators for segmented sequences that may be far too long to fit in one row.

*Segments* have ``history_id``, ``logged_at``, a unique ``piece_id`` and ``tokens``. A
history is the concatenation of its segments' tokens, ordered by time, then id. A source's lines
and a trail's events are both represented as segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from seqsieve.functions.arrays import window
from seqsieve.functions.numbers import floor_div, hour_start
from seqsieve.functions.tokens import join_tokens
from seqsieve.functions.topics import singletons, transitions
from seqsieve.operators.ordering import with_preceding_sum
from seqsieve.operators.postings import postings
from seqsieve.operators.rows import with_flag
from seqsieve.operators.runs import RunFinder
from seqsieve.operators.transitions import TransitionMatcher

CHUNK_TOKENS = 1024


def source_segments(sequences: DataFrame) -> DataFrame:
    """Convert each source's lines to segments, dropping rows with a null source or timestamp."""
    return sequences.dropna(subset=["source_id", "logged_at"]).select(
        col("source_id").alias("history_id"),
        "logged_at",
        col("seq_id").alias("piece_id"),
        "tokens",
    )


def trail_segments(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert trail events to single-token segments, dropping incomplete and duplicate events."""
    return (
        events.dropna(subset=["trail_id", "token", "logged_at"])
        .select("trail_id", "logged_at", "event_id", "token", *extra_columns)
        .distinct()
        .select(
            col("trail_id").alias("history_id"),
            "logged_at",
            col("event_id").alias("piece_id"),
            array("token").alias("tokens"),
            *extra_columns,
        )
    )


def chunk_histories(segments: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split each history into chunks of ``size`` tokens plus the next ``overlap`` tokens.

    In addition to ``tokens``, each chunk records every token's segment id in ``piece_ids`` and
    its position within that segment in ``piece_positions``.
    """
    offset, length = col("offset"), F.size("tokens")
    with_offsets = with_preceding_sum(
        segments, "offset", length, ["history_id"], ["logged_at", "piece_id"]
    )
    first_chunk = floor_div(greatest(offset - overlap, lit(0)), size)
    last_chunk = floor_div(offset + length - 1, size)
    chunk_start = col("chunk") * size - offset
    start = greatest(chunk_start, lit(0)).cast("int")
    end = least(chunk_start + size + overlap, length).cast("int")
    segment_slice = struct(
        offset,
        window(col("tokens"), start, end - start).alias("tokens"),
        array_repeat("piece_id", end - start).alias("piece_ids"),
        sequence(start, end - 1).alias("piece_positions"),
    )
    array_columns = ("tokens", "piece_ids", "piece_positions")
    return (
        with_offsets.filter(length > 0)
        .withColumn("chunk", explode(sequence(first_chunk, last_chunk)))
        .select("history_id", "chunk", segment_slice.alias("part"))
        # Map-side aggregation would not shrink the shuffle and would copy every array again.
        .repartition("history_id", "chunk")
        .groupBy("history_id", "chunk")
        .agg(sort_array(collect_list("part")).alias("parts"))
        .select(
            "history_id",
            "chunk",
            *(flatten(f"parts.{name}").alias(name) for name in array_columns),
        )
    )


def find_history_runs(
    segments: DataFrame, finder: RunFinder, size: int = CHUNK_TOKENS
) -> DataFrame:
    """Find every occurrence of a pattern as a contiguous run in a history.

    Returns ``history_id, pattern_id, first_piece_id, start_pos`` (within that segment) and
    ``last_piece_id``.
    """
    size = max(size, finder.longest)
    chunks = chunk_histories(segments, size, overlap=max(finder.longest - 1, 0))
    chunks = chunks.withColumn("seq_id", struct("history_id", "chunk"))
    start = col("start_pos")
    return (
        finder.occurrences(chunks, "tokens", "piece_ids", "piece_positions")
        .filter(start < size)
        .select(
            "seq_id.history_id",
            "pattern_id",
            get("piece_ids", start).alias("first_piece_id"),
            get("piece_positions", start).alias("start_pos"),
            get("piece_ids", start + col("pattern_len") - 1).alias("last_piece_id"),
        )
    )


def flag_histories(
    segments: DataFrame, matcher: TransitionMatcher, size: int = CHUNK_TOKENS
) -> DataFrame:
    """Return ``history_id, token_count, matched`` under the transition rule.

    Cocounts are additive across chunks, so a full history is never materialized.
    """
    chunks = chunk_histories(segments, size, overlap=1).withColumnRenamed(
        "history_id", "seq_id"
    )
    tokens_without_overlap = window(col("tokens"), 0, size)
    topics = concat(transitions(col("tokens")), singletons(tokens_without_overlap))
    hits = matcher.match_postings(postings(chunks, topics, "seq_id").drop("pos"))
    token_counts = segments.groupBy(col("history_id").alias("seq_id")).agg(
        F.sum(F.size("tokens")).alias("token_count")
    )
    return with_flag(token_counts, hits).withColumnRenamed("seq_id", "history_id")


def concatenate(
    segments: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Group segments by ``keys`` and concatenate their ``tokens``, sorted by ``order_by``.

    Use this when the output needs a whole sequence in one row. Call it first per block of a
    sequence and then across blocks, so that sorting a long sequence is spread over many tasks.
    """
    sorted_segments = sort_array(collect_list(struct(*order_by, "tokens")))
    return segments.groupBy(*keys).agg(
        flatten(sorted_segments["tokens"]).alias("tokens")
    )


def concatenate_by_time(
    segments: DataFrame, keys: Sequence[str], time_column: str, tie_breaker: str
) -> DataFrame:
    """Apply :func:`concatenate` in time order, in hourly blocks. Tokens break remaining ties."""
    with_hour = segments.withColumn("_hour", hour_start(col(time_column)))
    hourly_tokens = concatenate(with_hour, [*keys, "_hour"], [time_column, tie_breaker])
    return concatenate(hourly_tokens, keys, ["_hour"])


def build_history_lines(segments: DataFrame) -> DataFrame:
    """Return ``history_id, line``. Text is built per hour, so the final step only merges strings."""
    with_hour = segments.filter(F.size("tokens") > 0).withColumn(
        "hour", hour_start(col("logged_at"))
    )
    hourly_tokens = concatenate(
        with_hour, ["history_id", "hour"], ["logged_at", "piece_id"]
    )
    hourly_text = struct("hour", join_tokens(col("tokens")).alias("text"))
    line = join_tokens(sort_array(collect_list(hourly_text))["text"])
    return hourly_tokens.groupBy("history_id").agg(line.alias("line"))
