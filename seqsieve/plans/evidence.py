"""Each stage of transition matching, from topic join to final flag, to explain a match or miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqsieve.operators.postings import (
    Strategy,
    any_pair_matches,
    cocounts,
    counted_pattern_postings,
    join_topics,
    sequence_postings,
    topic_pair_counts,
)
from seqsieve.operators.rows import attach_flags, fill_flags
from seqsieve.plans import sql
from seqsieve.sources.tables import Tables

_WATCH_COCOUNTS = f"WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.COCOUNTS}"

_JOINED_POSTINGS = """
SELECT seq_id, a_postings.pos, from_token, to_token, pattern_id, pattern_len,
       count(*) AS pattern_postings
FROM a_postings JOIN b_postings USING (from_token, to_token) GROUP BY ALL"""


def _joined_postings(
    sequences: DataFrame, patterns: DataFrame, strategy: Strategy
) -> DataFrame:
    return join_topics(
        sequence_postings(sequences), counted_pattern_postings(patterns), strategy
    )


def topic_join_broadcast_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sequence postings to watch list patterns on topic, broadcasting the patterns."""
    tables = Tables(spark, data_dir)
    strategy = Strategy.BROADCAST_PATTERNS
    return _joined_postings(tables.sequences(), tables.watch_patterns(), strategy)


TOPIC_JOIN_BROADCAST_PATTERNS_SQL = _WATCH_COCOUNTS + _JOINED_POSTINGS


def topic_join_broadcast_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join probe postings to bulk patterns on topic, broadcasting the probe postings."""
    tables = Tables(spark, data_dir)
    return _joined_postings(
        tables.probes(), tables.bulk_patterns(), Strategy.BROADCAST_SEQUENCES
    )


TOPIC_JOIN_BROADCAST_SEQUENCES_SQL = f"""
WITH {sql.PROBES}, {sql.BULK}, {sql.COCOUNTS} {_JOINED_POSTINGS}"""


def topic_join_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sequence postings to watch list patterns on topic, shuffling both sides."""
    tables = Tables(spark, data_dir)
    return _joined_postings(
        tables.sequences(), tables.watch_patterns(), Strategy.SHUFFLE
    )


TOPIC_JOIN_SHUFFLE_SQL = _WATCH_COCOUNTS + _JOINED_POSTINGS


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences on both sides for each sequence, watch list pattern and shared topic."""
    return topic_pair_counts(topic_join_broadcast_patterns(spark, data_dir))


CANDIDATE_PAIRS_SQL = f"""{_WATCH_COCOUNTS}
SELECT seq_id, pattern_id, from_token, to_token, count(DISTINCT a_postings.pos) AS seq_postings,
       count(DISTINCT b_postings.pos) AS pattern_postings, count(*) AS candidates
FROM a_postings JOIN b_postings USING (from_token, to_token) GROUP BY ALL"""


def pair_cocounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cocount and match flag per sequence and watch list pattern sharing a topic."""
    return cocounts(topic_join_broadcast_patterns(spark, data_dir))


PAIR_COCOUNTS_SQL = f"{_WATCH_COCOUNTS} SELECT * FROM cocounts"


def pair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate pair's match flag. Pairs below the threshold are kept as false."""
    return pair_cocounts(spark, data_dir).select("seq_id", "pattern_id", "matched")


PAIR_MATCHES_SQL = f"{_WATCH_COCOUNTS} SELECT seq_id, pattern_id, matched FROM cocounts"


def any_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sequence with candidate pairs, return whether any of them matches."""
    return any_pair_matches(pair_matches(spark, data_dir))


ANY_MATCH_SQL = f"{_WATCH_COCOUNTS} SELECT seq_id, bool_or(matched) AS matched FROM cocounts GROUP BY ALL"


def attach_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sequence with its match flag, null if it shares no topic with any pattern."""
    lines = Tables(spark, data_dir).sequences().select("seq_id", "line")
    return attach_flags(lines, any_match(spark, data_dir))


ATTACH_MATCHES_SQL = f"""{_WATCH_COCOUNTS}
SELECT seq_id, line, bool_or(matched) AS matched
FROM a LEFT JOIN cocounts USING (seq_id) GROUP BY ALL"""


def format_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sequence with its final match flag, filling nulls with false."""
    return fill_flags(attach_matches(spark, data_dir))


FORMAT_RESULT_SQL = (
    f"{_WATCH_COCOUNTS} SELECT seq_id, line, {sql.IS_MATCHED} AS matched FROM a"
)
