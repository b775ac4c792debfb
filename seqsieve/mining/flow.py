"""Token transition graph: transition counts, probabilities and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    lit,
    monotonically_increasing_id,
)

from seqsieve.functions.topics import TOPIC_COLUMNS, transitions
from seqsieve.operators.joins import Lookup, row_bytes
from seqsieve.operators.postings import marked_postings, postings, topic_totals
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates

EDGES_PER_TASK = 250_000


def transition_counts(sequences: DataFrame) -> DataFrame:
    """Count transitions across all sequences, returning ``from_token, to_token, occurrences``."""
    pairs = postings(sequences, transitions(col("tokens")))
    return pairs.groupBy(*TOPIC_COLUMNS).agg(count("*").alias("occurrences"))


def transition_table(sequences: DataFrame) -> DataFrame:
    """Return each transition's ``occurrences``, ``seq_count`` and conditional ``probability``."""
    counts = topic_totals(marked_postings(sequences, transitions(col("tokens"))))
    return _with_probability(counts.withColumnRenamed("postings", "occurrences"))


def _with_probability(counts: DataFrame) -> DataFrame:
    # Use a join, as a window would be skewed: one token may precede much of the vocabulary.
    counts = checkpoint(counts)
    totals = counts.groupBy("from_token").agg(F.sum("occurrences").alias("total"))
    probability = col("occurrences") / col("total")
    return counts.join(Lookup.of(totals).rows, "from_token").select(
        *counts.columns, probability.alias("probability")
    )


def rank_tokens(
    sequences: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the transitions, weighted by occurrence count, and return ``token, score``.

    The score of a dangling token (one with no outgoing transitions) is distributed uniformly
    across all tokens. Scores sum to 1.
    """
    distinct_tokens = (
        sequences.select(explode_outer("tokens").alias("token")).dropna().distinct()
    )
    with_ids = distinct_tokens.withColumn("node", monotonically_increasing_id())
    tokens, metrics = checkpoint_with_aggregates(
        with_ids, rows=count("*"), size=F.sum(row_bytes(with_ids))
    )
    token_count = max(metrics["rows"], 1)
    tokens_bytes = metrics["size"]

    edges, metrics = checkpoint_with_aggregates(
        _build_edges(sequences, tokens, tokens_bytes), rows=count("*")
    )
    # Partition the edges once and shuffle only the scores. A broadcast would send all scores
    # through the driver in every iteration.
    edges = edges.repartition(metrics["rows"] // EDGES_PER_TASK + 2, "node").persist()
    scores = tokens.select("node", lit(1 / token_count).alias("score"))
    try:
        # Materialise the cache, since the planner does not know its partitioning until then.
        edges.count()
        for _ in range(iterations):
            contributions = (
                edges.join(scores.hint("shuffle_hash"), "node")
                .groupBy(col("target").alias("node"))
                .agg(
                    (damping * F.sum(col("score") * col("probability"))).alias("score")
                )
            )
            contributions, metrics = checkpoint_with_aggregates(
                contributions, total=F.sum("score")
            )
            teleport_score = (1 - metrics["total"]) / token_count
            scores = contributions.withColumn("score", col("score") + teleport_score)
    finally:
        edges.unpersist()
    return tokens.join(scores, "node").select("token", "score")


def _build_edges(
    sequences: DataFrame, tokens: DataFrame, tokens_bytes: int
) -> DataFrame:
    """Return ``node, target, probability``. Zero-weight self-loops make every node a target."""
    node_ids = Lookup.of_stored(tokens, tokens_bytes).rows
    return (
        _with_probability(transition_counts(sequences))
        .join(node_ids.toDF("from_token", "node"), "from_token")
        .join(node_ids.toDF("to_token", "target"), "to_token")
        .select("node", "target", "probability")
        .union(tokens.select("node", "node", lit(0.0)))
    )
