"""Pattern mining queries: frequent patterns, set cover, pattern families and token transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqsieve.mining.cover import greedy_cover
from seqsieve.mining.families import topic_families
from seqsieve.mining.flow import rank_tokens, transition_table
from seqsieve.mining.frequent import mine_runs, mine_subsequences
from seqsieve.plans import sql
from seqsieve.sources.tables import Tables


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and conditional probability of each token transition."""
    return transition_table(Tables(spark, data_dir).sequences())


TRANSITION_PROBABILITIES_SQL = f"""
WITH {sql.SEQUENCES}, {sql.TRANSITIONS}
SELECT from_token, to_token, count(*) AS occurrences, count(DISTINCT seq_id) AS seq_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_token) AS probability
FROM a_transitions GROUP BY from_token, to_token"""


def token_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tokens by their centrality in the transition graph."""
    return rank_tokens(Tables(spark, data_dir).sequences())


def frequent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine contiguous token runs of any length with a minimum support of 0.1%."""
    return mine_runs(Tables(spark, data_dir).sequences())


def frequent_subsequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine subsequences of 2 to 5 tokens, allowing any gaps, with a minimum support of 0.25%."""
    return mine_subsequences(Tables(spark, data_dir).sequences())


def greedy_pattern_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 bulk patterns to cover as many sequences as possible."""
    tables = Tables(spark, data_dir)
    return greedy_cover(tables.sequences(), tables.bulk_patterns())


def pattern_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bulk patterns connected by shared topics into independently matchable families."""
    return topic_families(Tables(spark, data_dir).bulk_patterns())
