"""Queries for the tokens, topics and postings used by the transition rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    posexplode,
    size,
    transform,
)

from seqsieve.functions.topics import (
    TOPIC_COLUMNS,
    pattern_topics,
    sequence_topics,
    singletons,
    transitions,
)
from seqsieve.operators.postings import (
    inverted_index,
    pattern_postings,
    postings,
    sequence_postings,
    shared_topic_totals,
)
from seqsieve.plans import sql
from seqsieve.sources.tables import Tables


def sequence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sequences into one row per token, with its position."""
    sequences = Tables(spark, data_dir).sequences()
    return sequences.select("seq_id", posexplode("tokens").alias("pos", "token"))


SEQUENCE_TOKENS_SQL = f"WITH {sql.SEQUENCES}, {sql.TOKENS} SELECT * FROM a_tokens"


def pattern_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bulk patterns into one row per token, with its position."""
    patterns = Tables(spark, data_dir).bulk_patterns()
    return patterns.select("pattern_id", posexplode("tokens").alias("pos", "token"))


PATTERN_TOKENS_SQL = f"""
WITH {sql.BULK}, {sql.PATTERN_TOKENS} SELECT pattern_id, step AS pos, token FROM b_tokens"""


def pattern_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bulk pattern's token count, which determines its match threshold."""
    patterns = Tables(spark, data_dir).bulk_patterns()
    return patterns.select("pattern_id", size("tokens").alias("pattern_len"))


PATTERN_LENGTHS_SQL = (
    f"WITH {sql.BULK} SELECT pattern_id, len(tokens)::INT AS pattern_len FROM b"
)


def sequence_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of adjacent tokens (bigram) in each sequence."""
    return postings(
        Tables(spark, data_dir).sequences(), transitions(col("tokens")), "seq_id"
    )


SEQUENCE_TRANSITIONS_SQL = (
    f"WITH {sql.SEQUENCES}, {sql.TRANSITIONS} SELECT * FROM a_transitions"
)


def sequence_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence token as a singleton topic, the join key for single-token patterns."""
    return postings(
        Tables(spark, data_dir).sequences(), singletons(col("tokens")), "seq_id"
    )


SEQUENCE_SINGLETONS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.TOKENS}
SELECT seq_id, pos, token AS from_token, 'NA' AS to_token FROM a_tokens"""


def topic_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sequence's topics as a comma-separated string of ``from>to`` pairs."""
    topics = sequence_topics(col("tokens"))
    formatted = transform(topics, lambda t: concat_ws(">", t.from_token, t.to_token))
    sequences = Tables(spark, data_dir).sequences()
    return sequences.select("seq_id", array_join(formatted, ",").alias("topics"))


TOPIC_LISTS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.SEQUENCE_POSTINGS}
SELECT seq_id, coalesce(string_agg(from_token || '>' || to_token, ',' ORDER BY pos), '') AS topics
FROM a LEFT JOIN a_postings USING (seq_id) GROUP BY seq_id"""


def sequence_topic_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence's topic postings, with transitions positioned before singletons."""
    return sequence_postings(Tables(spark, data_dir).sequences())


SEQUENCE_TOPIC_POSTINGS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.SEQUENCE_POSTINGS} SELECT * FROM a_postings"""


def pattern_topic_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bulk pattern's topic postings, with the pattern length."""
    return pattern_postings(Tables(spark, data_dir).bulk_patterns())


PATTERN_TOPIC_POSTINGS_SQL = (
    f"WITH {sql.BULK}, {sql.PATTERN_POSTINGS} SELECT * FROM b_postings"
)


def topic_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sequence postings (side A) with the bulk pattern postings (side B)."""
    tables = Tables(spark, data_dir)
    tokens = col("tokens")
    seq_df = postings(tables.sequences(), sequence_topics(tokens), lit("A"), "seq_id")
    pattern_df = postings(
        tables.bulk_patterns(), pattern_topics(tokens), lit("B"), "pattern_id"
    )
    return seq_df.union(pattern_df).toDF("side", "line_id", "pos", *TOPIC_COLUMNS)


TOPIC_POSTINGS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.BULK}, {sql.SEQUENCE_POSTINGS}, {sql.PATTERN_POSTINGS}
SELECT 'A' AS side, seq_id AS line_id, pos, from_token, to_token FROM a_postings
UNION ALL SELECT 'B', pattern_id, pos, from_token, to_token FROM b_postings"""


def topic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from topics to sequences, in blocks of one million IDs."""
    return inverted_index(Tables(spark, data_dir).sequences())


TOPIC_INDEX_SQL = f"""
WITH {sql.SEQUENCES}, {sql.SEQUENCE_POSTINGS}
SELECT from_token, to_token, seq_id // 1000000 - (seq_id % 1000000 < 0)::INT AS id_block,
       count(*) AS postings, string_agg(seq_id, ',' ORDER BY seq_id) AS seq_ids
FROM a_postings GROUP BY ALL"""


def shared_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate (sequence, bulk pattern) pairs per topic to detect skew before matching."""
    tables = Tables(spark, data_dir)
    return shared_topic_totals(tables.sequences(), tables.bulk_patterns())


SHARED_TOPICS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.BULK}, {sql.SEQUENCE_POSTINGS}, {sql.PATTERN_POSTINGS},
offered AS (
    SELECT from_token, to_token, count(*) AS seq_postings, count(DISTINCT seq_id) AS seq_count
    FROM a_postings GROUP BY ALL),
wanted AS (
    SELECT from_token, to_token, count(*) AS pattern_postings,
           count(DISTINCT pattern_id) AS pattern_count
    FROM b_postings GROUP BY ALL)
SELECT from_token, to_token, seq_postings, pattern_postings, seq_count, pattern_count,
       seq_postings * pattern_postings AS candidates
FROM offered JOIN wanted USING (from_token, to_token)"""
