"""Reports for maintaining pattern lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqsieve.jobs.minimal_list import write_minimal_list
from seqsieve.operators.pattern_lists import cooccurrence, funnel, run_support
from seqsieve.plans import sql
from seqsieve.runtime import scratch_path
from seqsieve.sources.tables import Tables


def pattern_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support for each bulk pattern. Unmatched patterns have zero counts."""
    tables = Tables(spark, data_dir)
    return run_support(tables.sequences(), tables.bulk_patterns())


PATTERN_SUPPORT_SQL = f"""
WITH {sql.SEQUENCES}, {sql.BULK}, {sql.RUNS}
SELECT pattern_id, count(seq_id) AS seq_count, count(DISTINCT source_id) AS source_count,
       max(logged_at) AS last_logged_at
FROM b LEFT JOIN held USING (pattern_id) LEFT JOIN seq_lines USING (seq_id) GROUP BY ALL"""


def minimal_pattern_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bulk patterns needed for run matching and report why the rest were dropped."""
    patterns = Tables(spark, data_dir).read("bulk_patterns")
    return write_minimal_list(patterns, scratch_path(spark, "minimal-list"))


MINIMAL_PATTERN_LIST_SQL = f"""
WITH {sql.BULK}, a AS (SELECT pattern_id AS seq_id, tokens FROM b), {sql.RUNS},
judged AS (
    SELECT seq_id, CASE WHEN len(tokens) = 0 THEN 'void'
                        WHEN min(pattern_len) < len(tokens) THEN 'redundant'
                        WHEN min(pattern_id) < seq_id THEN 'duplicate'
                        ELSE 'kept' END AS status
    FROM a LEFT JOIN runs USING (seq_id) GROUP BY seq_id, tokens),
covers AS (
    SELECT seq_id, min(pattern_id) AS covered_by FROM held
    WHERE pattern_id <> seq_id AND pattern_id IN (SELECT seq_id FROM judged WHERE status = 'kept')
    GROUP BY ALL)
SELECT seq_id AS pattern_id, status, covered_by FROM judged LEFT JOIN covers USING (seq_id)"""


def pattern_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity for pairs of watchlist patterns."""
    tables = Tables(spark, data_dir)
    return cooccurrence(tables.sequences(), tables.watch_patterns())


PATTERN_COOCCURRENCE_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.RUNS},
sized AS (SELECT *, count(*) OVER (PARTITION BY pattern_id) AS total FROM held)
SELECT x.pattern_id AS pattern_a, y.pattern_id AS pattern_b, x.total AS count_a, y.total AS count_b,
       count(*) AS count_both, count(*) / (x.total + y.total - count(*)) AS jaccard
FROM sized x JOIN sized y ON x.seq_id = y.seq_id AND x.pattern_id < y.pattern_id
GROUP BY 1, 2, 3, 4"""


def pattern_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel of sequences that reach each token of each watchlist pattern."""
    tables = Tables(spark, data_dir)
    return funnel(tables.sequences(), tables.watch_patterns())


PATTERN_FUNNEL_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.TOKENS}, {sql.PATTERN_TOKENS},
reached AS (
    SELECT seq_id, pattern_id, step FROM a_tokens JOIN b_tokens USING (token)
    QUALIFY row_number() OVER (
        PARTITION BY seq_id, pattern_id, pos - step ORDER BY step) = step + 1),
counts AS (
    SELECT pattern_id, step + 1 AS depth, token, count(DISTINCT seq_id) AS seq_count
    FROM b_tokens LEFT JOIN reached USING (pattern_id, step) GROUP BY ALL)
SELECT *, seq_count / nullif(lag(seq_count) OVER (PARTITION BY pattern_id ORDER BY depth), 0)
          AS step_rate
FROM counts"""
