"""Analyses for maintaining a pattern list: support, redundancy, co-occurrence and funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    contains,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    least,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from seqsieve.functions.arrays import after, window
from seqsieve.functions.tokens import to_delimited_text
from seqsieve.operators.joins import Lookup
from seqsieve.operators.rows import (
    deduplicate_with_counts,
    expand_to_duplicates,
    with_column_evaluated_once,
)
from seqsieve.operators.runs import RunFinder, nested_runs
from seqsieve.runtime import checkpoint

# Prefixes up to this length are searched for at every position of a sequence.
SHALLOW_STEPS = 8


def run_support(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each pattern's matching sequence count, distinct source count and last-seen time."""
    finder = RunFinder.for_distinct(patterns)
    stats = (
        finder.held(sequences, "source_id", "logged_at")
        .groupBy("pattern_id")
        .agg(
            count("*").alias("seq_count"),
            count_distinct("source_id").alias("source_count"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    return (
        expand_to_duplicates(patterns, finder.patterns, stats)
        .select(*stats.columns)
        .fillna(0)
    )


def classify_redundancy(patterns: DataFrame) -> DataFrame:
    """Add a ``status`` indicating whether each pattern is needed for any-pattern run matching.

    A pattern is ``void`` if it has no tokens, ``redundant`` if it contains a shorter pattern, a
    ``duplicate`` if a smaller id has the same tokens, and ``kept`` otherwise. For redundant and
    duplicate patterns, ``covered_by`` is the smallest id among the kept patterns they contain.
    """
    finder = RunFinder.for_distinct(patterns)
    nested = checkpoint(nested_runs(finder).distinct())
    redundant_ids = nested.select(col("outer_id").alias("inner_id"))
    covering_ids = (
        nested.join(redundant_ids, "inner_id", "left_anti")
        .groupBy(col("outer_id").alias("first_id"))
        .agg(F.min("inner_id").alias("inner_id"))
    )
    canonical_patterns = finder.patterns.select(
        "tokens", col("pattern_id").alias("first_id")
    )
    status = (
        when(size("tokens") == 0, "void")
        .when(col("inner_id").isNotNull(), "redundant")
        .when(col("pattern_id") != col("first_id"), "duplicate")
        .otherwise("kept")
    )
    covered_by = when(
        status.isin("redundant", "duplicate"), coalesce("inner_id", "first_id")
    )
    return patterns.join(
        canonical_patterns.join(covering_ids, "first_id", "left"), "tokens", "left"
    ).select(*patterns.columns, status.alias("status"), covered_by.alias("covered_by"))


def cooccurrence(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return every pair of patterns that co-occur in a sequence, with their Jaccard similarity.

    Duplicate patterns, and sequences that contain the same set of patterns, are grouped before
    any pairs are generated.
    """
    finder = RunFinder.for_distinct(patterns)
    run_set_counts = (
        finder.occurrences(sequences)
        .groupBy("seq_id")
        .agg(sort_array(collect_set("pattern_id")).alias("runs"))
        .groupBy("runs")
        .count()
    )
    # Include self-pairs: they give each run's own count and generate the pairs of its duplicates.
    pair_counts = checkpoint(
        run_set_counts.select("*", posexplode("runs").alias("nth", "run_a"))
        .select(
            "count", "run_a", explode(after(col("runs"), col("nth"))).alias("run_b")
        )
        .groupBy("run_a", "run_b")
        .agg(F.sum("count").alias("count_both"))
    )
    totals = pair_counts.filter(col("run_a") == col("run_b")).toDF(
        "pattern_id", "run", "total"
    )
    pattern_totals = expand_to_duplicates(patterns, finder.patterns, totals).select(
        "run", struct("pattern_id", "total")
    )
    smaller = least("a", "b")
    larger = greatest("a", "b")
    union_count = col("a.total") + col("b.total") - col("count_both")
    return (
        pair_counts.join(pattern_totals.toDF("run_a", "a"), "run_a")
        .join(pattern_totals.toDF("run_b", "b"), "run_b")
        .filter((col("run_a") != col("run_b")) | (col("a") < col("b")))
        .select(
            smaller.pattern_id.alias("pattern_a"),
            larger.pattern_id.alias("pattern_b"),
            smaller.total.alias("count_a"),
            larger.total.alias("count_b"),
            "count_both",
            (col("count_both") / union_count).alias("jaccard"),
        )
    )


def funnel(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """For each pattern and ``depth``, count the sequences that contain that prefix as a run.

    Searching for every prefix of a long pattern at every position is quadratic in its length.
    Long prefixes are therefore checked once per sequence, and only where the short prefixes match.
    """
    depth, tokens = col("depth"), col("tokens")
    steps = (
        patterns.select("pattern_id", tokens, posexplode(tokens).alias("pos", "token"))
        .withColumn("depth", col("pos") + 1)
        .select("pattern_id", depth, "token", window(tokens, 0, depth).alias("tokens"))
    )
    keyed_steps = steps.select(
        struct("pattern_id", depth).alias("pattern_id"), "token", tokens
    )
    distinct_steps = checkpoint(
        deduplicate_with_counts(keyed_steps, "pattern_id", "tokens")
    )
    shallow_steps = distinct_steps.filter(size(tokens) <= SHALLOW_STEPS)
    hits = RunFinder(shallow_steps).held(sequences).select("pattern_id")
    hits = hits.union(
        _match_deep_steps(
            sequences, distinct_steps.filter(size(tokens) > SHALLOW_STEPS)
        )
    )
    previous_count = lag("seq_count").over(
        Window.partitionBy("pattern_id").orderBy("depth")
    )
    return (
        expand_to_duplicates(
            keyed_steps, distinct_steps, hits.groupBy("pattern_id").count()
        )
        .select("pattern_id.*", "token", zeroifnull("count").alias("seq_count"))
        .withColumn("step_rate", try_divide("seq_count", previous_count))
    )


def _match_deep_steps(sequences: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the ``pattern_id`` of each deep step, once per sequence that contains it."""
    tokens = col("tokens")
    prefix = window(tokens, 0, SHALLOW_STEPS)
    prefixes = (
        steps.select(to_delimited_text(prefix), prefix)
        .toDF("pattern_id", "tokens")
        .distinct()
    )
    prefix_hits = (
        RunFinder(prefixes).held(sequences).withColumnRenamed("pattern_id", "opening")
    )
    deep_steps = steps.withColumns(
        {"opening": to_delimited_text(prefix), "run": to_delimited_text(tokens)}
    ).drop("tokens")
    candidates = sequences.join(Lookup.of(prefix_hits).rows, "seq_id")
    return (
        with_column_evaluated_once(candidates, "text", to_delimited_text(tokens))
        .select("opening", "text")
        .join(Lookup.of(deep_steps).rows, "opening")
        .filter(contains("text", "run"))
        .select("pattern_id")
    )
