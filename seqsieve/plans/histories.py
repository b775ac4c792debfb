"""Matching across rows: consecutive lines from one source, and trails of single-token events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seqsieve.operators.histories import (
    flag_histories,
    find_history_runs,
    source_segments,
    build_history_lines,
    trail_segments,
)
from seqsieve.operators.passages import find_fastest_traversals
from seqsieve.operators.runs import RunFinder
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.plans import sql
from seqsieve.runtime import checkpoint
from seqsieve.sources.tables import Tables

MAX_TRAVERSAL_TIME = timedelta(minutes=5)


def cross_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of watch list patterns that span consecutive lines from the same source."""
    tables = Tables(spark, data_dir)
    runs = find_history_runs(
        source_segments(tables.sequences()), RunFinder(tables.watch_patterns())
    )
    return runs.filter(col("first_piece_id") != col("last_piece_id")).select(
        col("first_piece_id").alias("first_seq_id"),
        "start_pos",
        "pattern_id",
        col("last_piece_id").alias("last_seq_id"),
        col("history_id").alias("source_id"),
    )


CROSS_LINE_RUNS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.TOKENS}, {sql.PATTERN_TOKENS},
history AS (
    SELECT source_id, seq_id, pos, token,
           row_number() OVER (PARTITION BY source_id ORDER BY logged_at, seq_id, pos) AS nth
    FROM a_tokens JOIN seq_lines USING (seq_id)
    WHERE source_id IS NOT NULL AND logged_at IS NOT NULL)
SELECT arg_min(seq_id, nth) AS first_seq_id, arg_min(pos, nth) AS start_pos, pattern_id,
       arg_max(seq_id, nth) AS last_seq_id, source_id
FROM history JOIN b_tokens USING (token)
GROUP BY source_id, pattern_id, pattern_len, nth - step
HAVING count(*) = pattern_len AND first_seq_id <> last_seq_id"""


def trail_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each trail from its events and flag transition matches against the watch list.

    Only ``line`` requires collecting a trail into one row. If it is unused, Spark prunes that step.
    """
    tables = Tables(spark, data_dir)
    segments = checkpoint(trail_segments(tables.read("token_events")))
    flags = flag_histories(segments, TransitionMatcher(tables.watch_patterns()))
    return flags.join(build_history_lines(segments), "history_id", "left").select(
        col("history_id").alias("trail_id"), "token_count", "line", "matched"
    )


TRAIL_MATCH_SQL = f"""
WITH {sql.EVENTS},
a AS (
    SELECT trail_id AS seq_id, list(token ORDER BY logged_at, event_id) AS tokens
    FROM trail_events GROUP BY ALL),
{sql.WATCH}, {sql.COCOUNTS}
SELECT seq_id AS trail_id, len(tokens) AS token_count, array_to_string(tokens, ',') AS line,
       {sql.IS_MATCHED} AS matched
FROM a"""


def timed_trail_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trails that contain a watch list pattern's tokens, in order, within five minutes."""
    tables = Tables(spark, data_dir)
    segments = trail_segments(tables.read("token_events"))
    traversals = find_fastest_traversals(
        segments, tables.watch_patterns(), MAX_TRAVERSAL_TIME
    )
    return traversals.withColumnRenamed("history_id", "trail_id")


TIMED_TRAIL_MATCH_SQL = f"""
WITH RECURSIVE {sql.EVENTS}, {sql.WATCH}, {sql.PATTERN_TOKENS},
visits AS (
    SELECT trail_id, pattern_id, pattern_len, step, epoch_us(logged_at) AS moment, event_id
    FROM trail_events JOIN b_tokens USING (token)),
passages AS (
    SELECT *, moment AS began FROM visits WHERE step = 0
    UNION
    SELECT v.*, p.began FROM passages p JOIN visits v
    ON v.trail_id = p.trail_id AND v.pattern_id = p.pattern_id AND v.step = p.step + 1
    WHERE (v.moment, v.event_id) > (p.moment, p.event_id) AND v.moment - p.began <= 300000000)
SELECT trail_id, pattern_id, min(moment - began) AS fastest_us FROM passages
WHERE step = pattern_len - 1 GROUP BY ALL"""
