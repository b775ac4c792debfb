"""Reports that aggregate transition matches by pattern list, source and pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from seqsieve.functions.arrays import integers
from seqsieve.operators.joins import Lookup
from seqsieve.operators.rows import deduplicate_with_counts
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates

UNLISTED = "unlisted"


def hits_per_list(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``hits`` and ``first_pattern_id`` for each sequence and ``list_name`` with a match.

    All lists are matched in one pass over the sequences.
    """
    with_list_names = patterns.fillna(UNLISTED, ["list_name"])
    deduplicated = checkpoint(
        deduplicate_with_counts(with_list_names, "pattern_id", "list_name", "tokens")
    )
    return (
        TransitionMatcher(deduplicated)
        .pairs(sequences)
        .join(Lookup.of_stored(deduplicated.drop("tokens")).rows, "pattern_id")
        .groupBy("seq_id", "list_name")
        .agg(
            F.sum("copies").alias("hits"), F.min("pattern_id").alias("first_pattern_id")
        )
    )


def list_scorecard(examples: DataFrame, patterns: DataFrame) -> DataFrame:
    """Evaluate each ``list_name`` against the ``flagged`` labels in ``examples``.

    Returns true positives (``caught``), false negatives (``missed``), false positives
    (``false_alarms``), ``precision`` and ``recall``. A ratio is null if its denominator is zero.
    """
    examples, stats = checkpoint_with_aggregates(
        examples.select("seq_id", "tokens", "flagged"), flagged=count_if("flagged")
    )
    # Pack the label into the id to avoid joining it back later.
    with_packed_ids = examples.withColumn("seq_id", struct("seq_id", "flagged"))
    flagged = col("seq_id.flagged")
    true_positives = col("caught")
    false_positives = col("false_alarms")
    counts = (
        hits_per_list(with_packed_ids, patterns)
        .groupBy("list_name")
        .agg(
            count_if(flagged).alias("caught"), count_if(~flagged).alias("false_alarms")
        )
    )
    list_names = patterns.select("list_name").fillna(UNLISTED).distinct()
    metrics = {
        "missed": stats["flagged"] - true_positives,
        "precision": try_divide(true_positives, true_positives + false_positives),
        "recall": try_divide(true_positives, lit(stats["flagged"])),
    }
    return list_names.join(counts, "list_name", "left").fillna(0).withColumns(metrics)


def daily_match_rates(
    sequences: DataFrame, patterns: DataFrame, days: int = 7
) -> DataFrame:
    """Return row count, match count and the rolling ``week_rate`` over ``days`` per source and day.

    The window processes one row per source and day, regardless of the source's volume.
    """
    trailing_window = (
        Window.partitionBy("source_id")
        .orderBy(unix_date("log_date"))
        .rangeBetween(1 - days, 0)
    )
    match_rate = F.sum("matched_count").over(trailing_window) / F.sum("seq_count").over(
        trailing_window
    )
    return (
        TransitionMatcher(patterns)
        .flag(sequences.dropna(subset=["source_id", "logged_at"]))
        .groupBy("source_id", to_date("logged_at").alias("log_date"))
        .agg(count("*").alias("seq_count"), count_if("matched").alias("matched_count"))
        .withColumn("week_rate", match_rate)
    )


def daily_hit_scores(
    sequences: DataFrame, patterns: DataFrame, days: int = 7
) -> DataFrame:
    """Return ``seq_count``, ``expected`` and an anomaly ``score`` per pattern and day with a match.

    ``expected`` is the day's traffic times the pattern's match rate over the preceding ``days``,
    or null if those days had no traffic. ``score`` is the excess in Poisson standard deviations,
    smoothed for patterns that rarely match.
    """
    dated_sequences = sequences.withColumn("log_date", to_date("logged_at")).dropna(
        subset="log_date"
    )
    age = col("age")
    traffic = (
        dated_sequences.groupBy("log_date")
        .count()
        .withColumn("age", explode(integers(0, days)))
        .groupBy(date_add("log_date", age).alias("log_date"))
        .agg(
            F.sum(when(age == 0, col("count"))).alias("traffic"),
            F.sum(when(age > 0, col("count"))).alias("earlier_traffic"),
        )
    )
    pattern_window = Window.partitionBy("pattern_id").orderBy(unix_date("log_date"))
    earlier_hits = zeroifnull(
        F.sum("seq_count").over(pattern_window.rangeBetween(-days, -1))
    )
    expected = col("expected")
    return (
        TransitionMatcher(patterns)
        .pairs(dated_sequences, "log_date")
        .groupBy("pattern_id", "log_date")
        .agg(count("*").alias("seq_count"))
        .join(traffic, "log_date")
        .withColumn("expected", earlier_hits / col("earlier_traffic") * col("traffic"))
        .withColumn("score", (col("seq_count") - expected) / sqrt(expected + 1))
        .select("pattern_id", "log_date", "seq_count", "expected", "score")
    )


def count_exclusive_matches(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """For each pattern, count the sequences that match only that pattern, as ``seq_count``."""
    counts = (
        TransitionMatcher(patterns)
        .hits(sequences)
        .filter(col("hits") == 1)
        .groupBy(col("first_pattern_id").alias("pattern_id"))
        .agg(count("*").alias("seq_count"))
    )
    return patterns.select("pattern_id").join(counts, "pattern_id", "left").fillna(0)
