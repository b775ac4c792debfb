"""Queries that match patterns as contiguous token runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqsieve.jobs.rewrite import write_rewritten
from seqsieve.operators.runs import (
    find_containing_sequences,
    covered_spans,
    flag_by_run,
    longest_runs,
    runs_with_context,
)
from seqsieve.plans import sql
from seqsieve.runtime import scratch_path
from seqsieve.sources.tables import Tables

_BULK_RUNS = f"WITH {sql.SEQUENCES}, {sql.BULK}, {sql.RUNS}"


def contiguous_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sequences that contain a bulk pattern as a contiguous run."""
    tables = Tables(spark, data_dir)
    flagged = flag_by_run(tables.sequences(), tables.bulk_patterns())
    return flagged.select("seq_id", "line", "matched")


CONTIGUOUS_MATCH_SQL = f"""{_BULK_RUNS}
SELECT seq_id, line, seq_id IN (SELECT seq_id FROM runs) AS matched FROM a"""


def run_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every watchlist pattern occurrence with its preceding and following token."""
    tables = Tables(spark, data_dir)
    return runs_with_context(tables.sequences(), tables.watch_patterns())


RUN_OCCURRENCES_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.RUNS}
SELECT seq_id, pattern_id, start_pos, tokens[start_pos] AS token_before,
       tokens[start_pos + pattern_len + 1] AS token_after
FROM runs JOIN a USING (seq_id)"""


def longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest bulk pattern match in each sequence."""
    tables = Tables(spark, data_dir)
    return longest_runs(tables.sequences(), tables.bulk_patterns())


LONGEST_MATCH_SQL = f"""{_BULK_RUNS}
SELECT * FROM runs
QUALIFY row_number() OVER (
    PARTITION BY seq_id ORDER BY pattern_len DESC, start_pos, pattern_id) = 1"""


def matched_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each sequence's overlapping bulk pattern matches into spans."""
    tables = Tables(spark, data_dir)
    return covered_spans(tables.sequences(), tables.bulk_patterns())


MATCHED_SPANS_SQL = f"""{_BULK_RUNS},
stretches AS (SELECT DISTINCT seq_id, start_pos, start_pos + pattern_len - 1 AS end_pos FROM runs),
openings AS (
    SELECT DISTINCT seq_id, start_pos FROM stretches s
    WHERE NOT EXISTS (
        SELECT 1 FROM stretches t
        WHERE t.seq_id = s.seq_id AND t.start_pos < s.start_pos AND t.end_pos >= s.start_pos))
SELECT s.seq_id, o.start_pos, max(end_pos) AS end_pos, count(*) AS occurrences
FROM stretches s ASOF JOIN openings o ON s.seq_id = o.seq_id AND s.start_pos >= o.start_pos
GROUP BY ALL"""


def contained_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequences fully contained in a longer one, with the lowest containing sequence ID."""
    return find_containing_sequences(Tables(spark, data_dir).sequences())


CONTAINED_SEQUENCES_SQL = f"""
WITH {sql.SEQUENCES},
framed AS (
    SELECT seq_id, ',' || array_to_string(tokens, ',') || ',' AS text FROM a WHERE len(tokens) > 0)
SELECT part.seq_id, min(whole.seq_id) AS container_id
FROM framed part JOIN framed whole ON contains(whole.text, part.text) AND whole.text <> part.text
GROUP BY ALL"""


def replace_pattern_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sequences to a new table, replacing bulk pattern matches with their IDs."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "rewritten")
    return write_rewritten(tables.sequences(), tables.bulk_patterns(), path)


REPLACE_PATTERN_RUNS_SQL = f"""
WITH RECURSIVE {sql.SEQUENCES}, {sql.BULK}, {sql.RUNS},
ranked AS MATERIALIZED (
    SELECT seq_id, [start_pos, -pattern_len, pattern_id] AS run FROM runs),
taken AS (
    SELECT seq_id, min(run) AS run FROM ranked GROUP BY seq_id
    UNION ALL
    SELECT seq_id, min(ranked.run) FROM taken JOIN ranked USING (seq_id)
    WHERE ranked.run[1] >= taken.run[1] - taken.run[2] GROUP BY seq_id),
rewritten AS (
    SELECT t.seq_id, string_agg(coalesce('<' || run[3] || '>', token), ',' ORDER BY pos) AS text,
           count(run) AS replaced
    FROM a_tokens t
    LEFT JOIN taken ON taken.seq_id = t.seq_id AND pos >= run[1] AND pos < run[1] - run[2]
    WHERE run IS NULL OR pos = run[1] GROUP BY t.seq_id HAVING count(run) > 0)
SELECT seq_id, coalesce(text, line) AS line, coalesce(replaced, 0) AS replaced
FROM a LEFT JOIN rewritten USING (seq_id)"""
