"""Approximate matching queries that allow gaps, wildcards, one edit or any token order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqsieve.operators.tolerant import (
    any_order_hits,
    gapped_runs,
    one_edit_runs,
    wildcard_runs,
)
from seqsieve.plans import sql
from seqsieve.sources.tables import Tables


def gapped_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match watchlist patterns as ordered subsequences with at most two tokens per gap."""
    tables = Tables(spark, data_dir)
    return gapped_runs(tables.sequences(), tables.watch_patterns())


GAPPED_MATCH_SQL = f"""
WITH RECURSIVE {sql.SEQUENCES}, {sql.WATCH}, {sql.TOKENS}, {sql.PATTERN_TOKENS},
visits AS (SELECT * FROM a_tokens JOIN b_tokens USING (token)),
placed AS (
    SELECT seq_id, pattern_id, pattern_len, step, pos, 0 AS skipped FROM visits WHERE step = 0
    UNION
    SELECT v.seq_id, v.pattern_id, v.pattern_len, v.step, v.pos, p.skipped + v.pos - p.pos - 1
    FROM placed p JOIN visits v
    ON v.seq_id = p.seq_id AND v.pattern_id = p.pattern_id AND v.step = p.step + 1
    WHERE v.pos - p.pos BETWEEN 1 AND 3)
SELECT seq_id, pattern_id, min(skipped) AS skipped FROM placed
WHERE step = pattern_len - 1 GROUP BY ALL"""


def any_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sequence, count the bulk patterns whose tokens all occur in it, in any order."""
    tables = Tables(spark, data_dir)
    hits = any_order_hits(tables.sequences(), tables.bulk_patterns())
    return hits.select("seq_id", "hits", "first_pattern_id")


ANY_ORDER_MATCH_SQL = f"""
WITH {sql.SEQUENCES}, {sql.BULK}, {sql.TOKENS}, {sql.PATTERN_TOKENS},
supply AS (SELECT seq_id, token, count(*) AS held FROM a_tokens GROUP BY ALL),
demand AS (SELECT pattern_id, pattern_len, token, count(*) AS needed FROM b_tokens GROUP BY ALL),
covered AS (
    SELECT seq_id, pattern_id FROM supply JOIN demand USING (token) WHERE held >= needed
    GROUP BY seq_id, pattern_id, pattern_len HAVING sum(needed) = pattern_len)
SELECT seq_id, count(pattern_id) AS hits, min(pattern_id) AS first_pattern_id
FROM a LEFT JOIN covered USING (seq_id) GROUP BY ALL"""


def wildcard_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match watchlist patterns as contiguous runs, with ``*`` as a single-token wildcard."""
    tables = Tables(spark, data_dir)
    return wildcard_runs(tables.sequences(), tables.watch_patterns())


WILDCARD_MATCH_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.TOKENS}, {sql.PATTERN_TOKENS},
fits AS (
    SELECT seq_id, pattern_id, pattern_len, pos - step AS start_pos
    FROM a_tokens JOIN b_tokens USING (token) WHERE token <> '*'
    UNION ALL
    SELECT seq_id, pattern_id, pattern_len, pos - step
    FROM a_tokens JOIN b_tokens ON b_tokens.token = '*'),
found AS (
    SELECT seq_id, pattern_id, pattern_len, start_pos FROM fits
    GROUP BY ALL HAVING count(*) = pattern_len)
SELECT seq_id, pattern_id, min(start_pos) AS first_pos, count(*) AS occurrences
FROM found GROUP BY ALL"""


def one_edit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match watchlist patterns with at most one token deletion, insertion or substitution."""
    tables = Tables(spark, data_dir)
    return one_edit_runs(tables.sequences(), tables.watch_patterns())


ONE_EDIT_MATCH_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.TOKENS},
cuts AS (
    SELECT pattern_id, tokens, unnest(range(len(tokens))) AS cut FROM b WHERE len(tokens) >= 3),
variants AS (
    SELECT row_number() OVER () AS variant_id, * FROM (
        SELECT pattern_id, 0 AS distance, tokens FROM cuts
        UNION SELECT pattern_id, 1, tokens[1:cut] || tokens[cut + 2:] FROM cuts
        UNION SELECT pattern_id, 1, tokens[1:cut] || [NULL] || tokens[cut + 2:] FROM cuts
        UNION SELECT pattern_id, 1, tokens[1:cut] || [NULL] || tokens[cut + 1:] FROM cuts)),
steps AS (
    SELECT variant_id, pattern_id, distance, list_count(tokens) AS fixed,
           unnest(range(len(tokens))) AS step, unnest(tokens) AS token
    FROM variants),
found AS (
    SELECT seq_id, pattern_id, distance FROM a_tokens JOIN steps USING (token)
    GROUP BY seq_id, pattern_id, distance, variant_id, fixed, pos - step HAVING count(*) = fixed)
SELECT seq_id, pattern_id, min(distance) AS distance FROM found GROUP BY ALL"""
