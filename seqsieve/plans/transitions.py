"""Queries that match sequences to patterns by shared transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqsieve.models.labels import join_labels
from seqsieve.operators.postings import Strategy
from seqsieve.operators.reports import (
    daily_hit_scores,
    daily_match_rates,
    hits_per_list,
    list_scorecard,
    count_exclusive_matches,
)
from seqsieve.operators.rules import contains_any
from seqsieve.operators.similarity import find_most_similar
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.plans import sql
from seqsieve.sources.tables import Tables

_FLAGS = f"{sql.COCOUNTS} SELECT seq_id, line, {sql.IS_MATCHED} AS matched FROM a"


def _flags(sequences: DataFrame, patterns: DataFrame, strategy: Strategy) -> DataFrame:
    return contains_any(sequences.select("seq_id", "line"), patterns, strategy=strategy)


def match_broadcast_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the large sequence table against the small watch list, broadcasting the patterns."""
    tables = Tables(spark, data_dir)
    return _flags(
        tables.sequences(), tables.watch_patterns(), Strategy.BROADCAST_PATTERNS
    )


MATCH_BROADCAST_PATTERNS_SQL = f"WITH {sql.SEQUENCES}, {sql.WATCH}, {_FLAGS}"


def match_broadcast_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the small probe table against the bulk patterns, broadcasting the probes."""
    tables = Tables(spark, data_dir)
    return _flags(tables.probes(), tables.bulk_patterns(), Strategy.BROADCAST_SEQUENCES)


MATCH_BROADCAST_SEQUENCES_SQL = f"WITH {sql.PROBES}, {sql.BULK}, {_FLAGS}"


def match_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the large sequence table against the bulk patterns with a shuffle join on topic."""
    tables = Tables(spark, data_dir)
    return _flags(tables.sequences(), tables.bulk_patterns(), Strategy.SHUFFLE)


MATCH_SHUFFLE_SQL = f"WITH {sql.SEQUENCES}, {sql.BULK}, {_FLAGS}"


def transition_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bulk patterns that match each sequence."""
    tables = Tables(spark, data_dir)
    hits = TransitionMatcher(tables.bulk_patterns()).hits(tables.sequences())
    return hits.select("seq_id", "hits", (hits.hits > 0).alias("matched"))


TRANSITION_HIT_COUNTS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.BULK}, {sql.COCOUNTS}
SELECT seq_id, count(pattern_id) AS hits, count(pattern_id) > 0 AS matched
FROM a LEFT JOIN matches USING (seq_id) GROUP BY seq_id"""


def match_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per sequence and watch list."""
    tables = Tables(spark, data_dir)
    return hits_per_list(tables.sequences(), tables.watch_patterns())


MATCH_PER_LIST_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.COCOUNTS}
SELECT seq_id, coalesce(list_name, 'unlisted') AS list_name, count(*) AS hits,
       min(pattern_id) AS first_pattern_id
FROM matches JOIN b USING (pattern_id) GROUP BY 1, 2"""


def pattern_list_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each watch list's precision and recall on the labelled sequences."""
    tables = Tables(spark, data_dir)
    examples = join_labels(tables.sequences(), tables.read("seq_labels"))
    return list_scorecard(examples, tables.watch_patterns())


PATTERN_LIST_SCORECARD_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.COCOUNTS},
agreed AS (
    SELECT seq_id, bool_or(flagged) AS flagged FROM seq_labels JOIN a USING (seq_id)
    GROUP BY seq_id HAVING count(DISTINCT flagged) = 1),
tallies AS (
    SELECT coalesce(list_name, 'unlisted') AS list_name,
           count(DISTINCT seq_id) FILTER (flagged) AS caught,
           count(DISTINCT seq_id) FILTER (NOT flagged) AS false_alarms
    FROM b LEFT JOIN matches USING (pattern_id) LEFT JOIN agreed USING (seq_id) GROUP BY 1),
suspects AS (SELECT count(*) AS total FROM agreed WHERE flagged)
SELECT tallies.*, total - caught AS missed,
       caught / nullif(caught + false_alarms, 0) AS "precision", caught / nullif(total, 0) AS recall
FROM tallies, suspects"""


def source_match_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's daily watch list match count and rolling 7-day match rate."""
    tables = Tables(spark, data_dir)
    return daily_match_rates(tables.sequences(), tables.watch_patterns())


SOURCE_MATCH_TREND_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.COCOUNTS},
daily AS (
    SELECT source_id, logged_at::DATE AS log_date, count(*) AS seq_count,
           count(*) FILTER ({sql.IS_MATCHED}) AS matched_count
    FROM a WHERE source_id IS NOT NULL AND logged_at IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(matched_count) OVER w / sum(seq_count) OVER w AS week_rate FROM daily
WINDOW w AS (PARTITION BY source_id ORDER BY log_date RANGE INTERVAL 6 DAYS PRECEDING)"""


def pattern_hit_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each watch pattern's daily match count against a baseline from the previous 7 days."""
    tables = Tables(spark, data_dir)
    return daily_hit_scores(tables.sequences(), tables.watch_patterns())


PATTERN_HIT_SPIKES_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.COCOUNTS},
traffic AS (SELECT logged_at::DATE AS log_date, count(*) AS total FROM a GROUP BY ALL),
daily AS (
    SELECT pattern_id, logged_at::DATE AS log_date, count(*) AS seq_count
    FROM matches JOIN a USING (seq_id) GROUP BY ALL),
predicted AS (
    SELECT pattern_id, log_date, seq_count,
           (SELECT coalesce(sum(seq_count), 0) FROM daily e
            WHERE e.pattern_id = d.pattern_id AND d.log_date - e.log_date BETWEEN 1 AND 7)
           / (SELECT sum(total) FROM traffic e WHERE d.log_date - e.log_date BETWEEN 1 AND 7)
           * total AS expected
    FROM daily d JOIN traffic USING (log_date))
SELECT *, (seq_count - expected) / sqrt(expected + 1) AS score FROM predicted"""


def sole_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sequences matched exclusively by each bulk pattern, to find redundant patterns."""
    tables = Tables(spark, data_dir)
    return count_exclusive_matches(tables.sequences(), tables.bulk_patterns())


SOLE_MATCH_COUNTS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.BULK}, {sql.COCOUNTS},
sole AS (FROM matches QUALIFY count(*) OVER (PARTITION BY seq_id) = 1)
SELECT pattern_id, count(seq_id) AS seq_count FROM b LEFT JOIN sole USING (pattern_id) GROUP BY 1"""


def nearest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sequences for each probe by Jaccard similarity of their transitions."""
    tables = Tables(spark, data_dir)
    return find_most_similar(
        tables.probes().withColumnRenamed("seq_id", "probe_id"), tables.sequences()
    )


NEAREST_SEQUENCES_SQL = f"""
WITH offered AS (
    WITH {sql.SEQUENCES}, {sql.TRANSITIONS}
    SELECT seq_id, from_token, to_token, count(*) OVER (PARTITION BY seq_id) AS seq_size
    FROM a_transitions GROUP BY 1, 2, 3),
wanted AS (
    WITH {sql.PROBES}, {sql.TRANSITIONS}
    SELECT seq_id AS probe_id, from_token, to_token,
           count(*) OVER (PARTITION BY seq_id) AS probe_size
    FROM a_transitions GROUP BY 1, 2, 3),
scored AS (
    SELECT probe_id, seq_id, count(*) / (seq_size + probe_size - count(*)) AS similarity
    FROM offered JOIN wanted USING (from_token, to_token)
    GROUP BY probe_id, seq_id, seq_size, probe_size)
SELECT probe_id,
       (row_number() OVER (PARTITION BY probe_id ORDER BY similarity DESC, seq_id))::INT AS place,
       seq_id, similarity
FROM scored QUALIFY place <= 5"""
