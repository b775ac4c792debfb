"""Audits that find and explain discrepancies between the containment rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    size,
    when,
)

from seqsieve.functions.topics import (
    SINGLETON_MARKER,
    TOPIC_COLUMNS,
    match_threshold,
    sequence_topics,
)
from seqsieve.operators.postings import counted_pattern_postings, join_topics, postings
from seqsieve.operators.rows import (
    deduplicate_with_counts,
    expand_to_duplicates,
    with_tokens,
)
from seqsieve.operators.rules import Rule
from seqsieve.operators.runs import RunFinder
from seqsieve.operators.substrings import substring_occurrences
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.runtime import checkpoint


def compare_rules(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the sequences each rule matches per pattern, and how many lack a contiguous run."""
    lines = patterns.select("pattern_id", "line")
    distinct_patterns = checkpoint(deduplicate_with_counts(lines, "pattern_id", "line"))
    tokenized = with_tokens(distinct_patterns)
    matches_by_rule = {
        Rule.SUBSTRING: substring_occurrences(sequences, distinct_patterns),
        Rule.TRANSITION: TransitionMatcher(tokenized).pairs(sequences),
        Rule.RUN: RunFinder(tokenized).occurrences(sequences),
    }
    tagged_matches = [
        matches.select("seq_id", "pattern_id", lit(rule.value).alias("rule"))
        for rule, matches in matches_by_rule.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, tagged_matches)
        .groupBy("seq_id", "pattern_id")
        .agg(*(bool_or(col("rule") == rule.value).alias(rule.value) for rule in Rule))
        .groupBy("pattern_id")
        .agg(
            *(count_if(rule.value).alias(f"by_{rule.value}") for rule in Rule),
            count_if(col("substring") & ~col("run")).alias("substring_extra"),
            count_if(col("transition") & ~col("run")).alias("transition_extra"),
        )
    )
    return (
        expand_to_duplicates(lines, distinct_patterns, counts)
        .select(*counts.columns)
        .fillna(0)
    )


def marker_collisions(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return pairs whose cocount is inflated because a real token equals the singleton marker.

    ``clean_cocount`` counts only singleton-to-singleton and transition-to-transition matches.
    """
    at_risk_patterns = patterns.filter(
        (size("tokens") == 1) | array_contains("tokens", SINGLETON_MARKER)
    )
    inflated = _explained_cocounts(sequences, at_risk_patterns).filter(
        "cocount > clean_cocount"
    )
    return inflated.drop("missing")


def false_matches(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return false positives: pairs that match by transitions but not as a contiguous run.

    ``reason`` is ``marker`` if the match depends on a marker collision, ``repeats`` if repeated
    transitions make up for ``missing`` ones, or ``scattered`` if all occur but not contiguously.
    """
    reason = (
        when(~col("clean_matched"), "marker")
        .when(col("missing") > 0, "repeats")
        .otherwise("scattered")
    )
    return (
        _explained_cocounts(sequences, patterns)
        .filter("matched")
        .join(
            RunFinder(patterns).held(sequences), ["seq_id", "pattern_id"], "left_anti"
        )
        .select("seq_id", "pattern_id", reason.alias("reason"), "missing")
    )


def _explained_cocounts(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return raw and clean cocounts, match flags and ``missing`` pattern topic count per pair."""
    seq_len = size("tokens").alias("seq_len")
    seq_postings = postings(
        sequences, sequence_topics(col("tokens")), "seq_id", seq_len
    )
    is_same_topic_type = (col("pos") >= col("seq_len") - 1) == (col("pattern_len") == 1)
    required_count = col("pattern_postings")
    threshold = match_threshold(col("pattern_len"))
    return (
        join_topics(seq_postings, counted_pattern_postings(patterns))
        .groupBy(
            "seq_id", "pattern_id", "pattern_len", *TOPIC_COLUMNS, "pattern_postings"
        )
        .agg(count("*").alias("met"), count_if(is_same_topic_type).alias("truly_met"))
        .groupBy("seq_id", "pattern_id", "pattern_len")
        .agg(
            F.sum(col("met") * required_count).alias("cocount"),
            F.sum(col("truly_met") * required_count).alias("clean_cocount"),
            (threshold - F.sum(least("truly_met", required_count))).alias("missing"),
        )
        .withColumn("matched", col("cocount") >= threshold)
        .withColumn("clean_matched", col("clean_cocount") >= threshold)
        .drop("pattern_len")
    )
