"""Approximate queries with error bounds, for sizing and screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seqsieve.jobs.screen import screen_sequences, write_summary
from seqsieve.operators.estimates import (
    estimate_candidates,
    estimate_hot_topics,
    estimate_lengths,
    estimate_match_rate,
    estimate_distinct_sources,
)
from seqsieve.runtime import scratch_path
from seqsieve.sources.tables import Tables


def approx_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of sequences that match a bulk pattern, to within 0.01."""
    tables = Tables(spark, data_dir)
    return estimate_match_rate(tables.sequences(), tables.bulk_patterns())


def approx_candidate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the candidate pair count of a topic join between sequences and bulk patterns."""
    tables = Tables(spark, data_dir)
    return estimate_candidates(tables.sequences(), tables.bulk_patterns())


def approx_hot_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which topics account for at least 0.1% of all postings."""
    return estimate_hot_topics(Tables(spark, data_dir).sequences())


def approx_pattern_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sources per watch list pattern over each trailing week."""
    tables = Tables(spark, data_dir)
    return estimate_distinct_sources(tables.sequences(), tables.watch_patterns())


def approx_match_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of the bulk patterns and use it to screen sequences for possible runs."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "pattern-summary")
    write_summary(tables.bulk_patterns(), path)
    return screen_sequences(tables.sequences(), path).select("seq_id", "maybe")


def approx_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and length quantiles of sequences (side A) and bulk patterns (side B)."""
    tables = Tables(spark, data_dir)
    sequence_stats = estimate_lengths(tables.sequences()).select(
        lit("A").alias("side"), "*"
    )
    pattern_stats = estimate_lengths(tables.bulk_patterns()).select(
        lit("B").alias("side"), "*"
    )
    return sequence_stats.union(pattern_stats)
