"""Queries that match patterns as substrings of the raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqsieve.operators.rules import Rule, contains_any
from seqsieve.operators.substrings import (
    first_substring_offsets,
    substring_hits,
    substring_occurrences,
)
from seqsieve.plans import sql
from seqsieve.sources.tables import Tables


def match_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sequences that contain a watchlist pattern as a substring."""
    tables = Tables(spark, data_dir)
    lines = tables.sequences().select("seq_id", "line")
    return contains_any(lines, tables.watch_patterns(), Rule.SUBSTRING)


MATCH_SUBSTRING_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.SUBSTRINGS}
SELECT seq_id, line, seq_id IN (SELECT seq_id FROM substrings) AS matched FROM a"""


def substring_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe sequence to every bulk pattern it contains as a substring."""
    tables = Tables(spark, data_dir)
    return substring_occurrences(tables.probes(), tables.bulk_patterns()).distinct()


SUBSTRING_JOIN_SQL = f"""
WITH {sql.PROBES}, {sql.BULK}, {sql.SUBSTRINGS} SELECT seq_id, pattern_id FROM substrings"""


def substring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first substring offset for each matching (sequence, watchlist pattern) pair."""
    tables = Tables(spark, data_dir)
    return first_substring_offsets(tables.sequences(), tables.watch_patterns())


SUBSTRING_PAIRS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.SUBSTRINGS} SELECT * FROM substrings"""


def substring_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bulk patterns that occur as substrings of each sequence."""
    tables = Tables(spark, data_dir)
    return substring_hits(tables.sequences(), tables.bulk_patterns()).select(
        "seq_id", "hits"
    )


SUBSTRING_HIT_COUNTS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.BULK}, {sql.SUBSTRINGS}
SELECT seq_id, count(pattern_id) AS hits FROM a LEFT JOIN substrings USING (seq_id) GROUP BY ALL"""
