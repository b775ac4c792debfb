"""Low-cost estimates for sizing and choosing a match job before running it.

Sampling is based on id hashes, so the same input always gives the same estimate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from seqsieve.functions.numbers import hash_fraction
from seqsieve.functions.topics import TOPIC_COLUMNS, parse_topic_text, topic_text
from seqsieve.operators.joins import Lookup, row_bytes
from seqsieve.operators.postings import (
    PATTERN_TOPIC_COLUMNS,
    pattern_postings,
    topic_join_condition,
    sequence_postings,
)
from seqsieve.operators.rows import expand_to_duplicates
from seqsieve.operators.runs import RunFinder
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.runtime import checkpoint_with_aggregates

# Probability that a sampled estimate exceeds its error bound.
FAILURE_PROBABILITY = 1e-6
EXACT_TOPICS = 1000
SKETCH_GROUPS = 64
QUANTILE_ACCURACY = 20_000
HLL_LOG_REGISTERS = 14


def estimate_match_rate(
    sequences: DataFrame, patterns: DataFrame, error: float = 0.01
) -> DataFrame:
    """Estimate the fraction of sequences with a transition match, to within ``error``.

    Returns one row with the exact ``seq_count`` and the estimated ``match_rate``. The sample size
    comes from Hoeffding's bound and does not grow with the input.
    """
    seq_count = sequences.count()
    sample_size = math.log(2 / FAILURE_PROBABILITY) / (2 * error**2)
    sample = sequences.filter(hash_fraction("seq_id") < sample_size / max(seq_count, 1))
    return (
        TransitionMatcher(patterns)
        .flag(sample)
        .agg(
            lit(seq_count).cast("long").alias("seq_count"),
            avg(col("matched").cast("double")).alias("match_rate"),
        )
    )


def estimate_candidates(
    sequences: DataFrame,
    patterns: DataFrame,
    error: float = 0.1,
    error_floor: float = 0.01,
) -> DataFrame:
    """Estimate the cardinality of the topic join between sequences and patterns.

    Returns one row with each side's exact posting count and the estimated ``candidates``, accurate
    to ``error`` times the true count or ``error_floor`` times the sequence posting count. Topics
    with the most pattern postings are counted exactly. For the rest, sequence postings are sampled
    at the rate the Chernoff bound requires for the highest-weighted remaining topic.
    """
    weights = (
        pattern_postings(patterns)
        .groupBy(*TOPIC_COLUMNS)
        .count()
        .toDF(*PATTERN_TOPIC_COLUMNS, "weight")
    )
    stored_weights, stats = checkpoint_with_aggregates(
        weights, postings=F.sum("weight"), size=F.sum(row_bytes(weights))
    )
    topics_per_row = greatest(2 * size("tokens") - 1, lit(0))
    seq_posting_count = sequences.agg(F.sum(topics_per_row)).fillna(0).first()[0]

    hashed = stored_weights.select(
        xxhash64(*PATTERN_TOPIC_COLUMNS).alias("hash"), "weight"
    )
    top_topics = hashed.orderBy(desc("weight"), "hash").take(EXACT_TOPICS)
    max_sampled_weight = top_topics[-1].weight if top_topics else 1
    sample_size = (
        3
        * math.log(2 / FAILURE_PROBABILITY)
        * max_sampled_weight
        / (error * error_floor)
    )
    hash_literals = ", ".join(f"{row.hash}L" for row in top_topics) or "NULL"
    is_exact = expr(f"xxhash64(from_token, to_token) IN ({hash_literals})")
    sample_rate = when(is_exact, 1.0).otherwise(
        min(1.0, sample_size / max(seq_posting_count, 1))
    )
    estimated_count = zeroifnull(F.sum(col("weight") / col("rate")))
    return (
        sequence_postings(sequences)
        .withColumn("rate", sample_rate)
        .filter(hash_fraction("seq_id", "pos") < col("rate"))
        .join(
            Lookup.of_stored(stored_weights, stats["size"]).rows, topic_join_condition()
        )
        .agg(
            lit(seq_posting_count).cast("long").alias("seq_postings"),
            lit(stats["postings"]).cast("long").alias("pattern_postings"),
            F.round(estimated_count).cast("long").alias("candidates"),
        )
    )


def estimate_hot_topics(sequences: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find heavy hitters: topics with at least a ``min_support`` fraction of all postings.

    Topics below half that threshold are never returned. A single pass builds frequent-item sketches
    with a frequency error under ``min_support / 4``. The sketches are merged in two stages so that
    no single task has to read all of them.
    """
    max_tracked = lit(math.ceil(16 / min_support))
    top_k = lit(math.ceil(2 / min_support))
    topic = topic_text(col("from_token"), col("to_token"))
    sketch = col("sketch")
    return (
        sequence_postings(sequences)
        .withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", topic, max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        # Group by a constant because Spark cannot serialise an empty partition's unused sketch.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", sketch, max_tracked).alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select("total", inline(call_function("approx_top_k_estimate", sketch, top_k)))
        .filter(col("count") >= 0.75 * min_support * col("total"))
        .select(*parse_topic_text(col("item")), col("count").alias("postings"))
    )


def estimate_lengths(
    lines: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return the approximate ``token_count`` quantile of non-null lines per ``permille``, with the
    exact ``line_count`` and ``max_tokens``. The result is empty if there are no non-null lines.
    """
    length = size("tokens")
    quantiles = percentile_approx(
        length, [p / 1000 for p in permilles], QUANTILE_ACCURACY
    )
    return (
        lines.dropna(subset="line")
        .agg(
            count("*").alias("line_count"),
            F.max(length).alias("max_tokens"),
            quantiles.alias("quantiles"),
        )
        .select("*", posexplode("quantiles").alias("nth", "token_count"))
        .withColumn("permille", get(lit(list(permilles)), col("nth")))
        .select("permille", "line_count", "max_tokens", "token_count")
    )


def estimate_distinct_sources(
    sequences: DataFrame, patterns: DataFrame, window_days: int = 7
) -> DataFrame:
    """For each pattern and day with a match, return the exact ``seq_count`` and ``week_sources``, a
    rolling distinct source count over ``window_days`` estimated from daily HyperLogLog sketches.
    """
    dated = sequences.withColumn("day", to_date("logged_at")).dropna(
        subset=["source_id", "day"]
    )
    finder = RunFinder.for_distinct(patterns)
    source_sketch = hll_sketch_agg("source_id", HLL_LOG_REGISTERS)
    rolling_counts = (
        finder.held(dated, "source_id", "day")
        .groupBy("pattern_id", "day")
        .agg(count("*").alias("rows"), source_sketch.alias("sources"))
        .withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy("pattern_id", date_add("day", "age").alias("log_date"))
        .agg(
            F.sum(when(col("age") == 0, col("rows"))).alias("seq_count"),
            hll_sketch_estimate(hll_union_agg("sources")).alias("week_sources"),
        )
    )
    expanded_counts = expand_to_duplicates(patterns, finder.patterns, rolling_counts)
    return expanded_counts.dropna(subset="seq_count").select(*rolling_counts.columns)
