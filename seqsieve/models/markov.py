"""First-order Markov model for next-token prediction and sequence anomaly scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    ln,
    struct,
    try_element_at,
    zeroifnull,
)

from seqsieve.functions.topics import transitions
from seqsieve.mining.flow import transition_counts
from seqsieve.operators.joins import Lookup
from seqsieve.operators.postings import (
    PATTERN_TOPIC_COLUMNS,
    postings,
    topic_join_condition,
)
from seqsieve.runtime import checkpoint


class TransitionModel:
    """Transition counts from ``training``, kept in a DataFrame to support any vocabulary size."""

    def __init__(self, training: DataFrame):
        self._tokens = training.select(explode("tokens").alias("token"))
        self._counts = checkpoint(transition_counts(training))

    def predict_last(self, sequences: DataFrame) -> DataFrame:
        """Return the ``actual`` and ``predicted`` last token of sequences with two or more tokens.

        Predicts the most frequent successor of the previous token, falling back to the most
        frequent token overall if it has no known successor. Ties are broken by code-point order.
        """
        negated_count = (-col("occurrences")).alias("rarity")
        top_successors = self._counts.groupBy("from_token").agg(
            F.min(struct(negated_count, "to_token"))["to_token"].alias("follower")
        )
        most_frequent_token = (
            self._tokens.groupBy("token")
            .agg(count("*").alias("occurrences"))
            .agg(F.min(struct(negated_count, "token"))["token"])
            .scalar()
        )
        return (
            sequences.select(
                "seq_id",
                try_element_at("tokens", lit(-2)).alias("from_token"),
                try_element_at("tokens", lit(-1)).alias("actual"),
            )
            .dropna(subset="from_token")
            .join(Lookup.of(top_successors).rows, "from_token", "left")
            .select(
                "seq_id",
                "actual",
                coalesce("follower", most_frequent_token).alias("predicted"),
            )
        )

    def surprise(self, sequences: DataFrame) -> DataFrame:
        """Return the mean negative log transition probability (with add-one smoothing) and the
        number of ``unseen`` transitions for each sequence with two or more tokens."""
        vocab_size = self._tokens.distinct().count() + 1
        counts_lookup = Lookup.of_stored(
            self._counts.toDF(*PATTERN_TOPIC_COLUMNS, "occurrences")
        )
        totals = self._counts.groupBy("from_token").agg(
            F.sum("occurrences").alias("total")
        )
        probability = (zeroifnull("occurrences") + 1) / (
            zeroifnull("total") + vocab_size
        )
        return (
            postings(sequences, transitions(col("tokens")), "seq_id")
            .join(counts_lookup.rows, topic_join_condition(), "left")
            .join(Lookup.of(totals).rows, "from_token", "left")
            .groupBy("seq_id")
            .agg(
                avg(-ln(probability)).alias("surprise"),
                count_if(col("occurrences").isNull()).cast("int").alias("unseen"),
            )
        )
