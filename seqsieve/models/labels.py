"""Supervised learning: discriminative token runs (n-grams) and a classifier built on them."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode_outer,
    flatten,
    lit,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
)

from seqsieve.functions.arrays import bind, integers, window
from seqsieve.functions.tokens import join_tokens
from seqsieve.operators.joins import Lookup, row_bytes
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates

# Chi-squared critical value at p = 0.001 for independence between a run and the label.
CHI_SQUARED_THRESHOLD = 10.83
NUM_FEATURES = 2**18


def join_labels(sequences: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``flagged`` label to sequences, dropping those with missing or conflicting labels."""
    consistent_labels = (
        labels.groupBy("seq_id")
        .agg(F.min("flagged").alias("flagged"), F.max("flagged").alias("highest"))
        .filter(col("flagged") == col("highest"))
    )
    return sequences.join(consistent_labels.drop("highest"), "seq_id")


def top_discriminative_runs(
    examples: DataFrame, top_k: int = 100, smoothing: int = 10
) -> DataFrame:
    """Return the ``top_k`` runs of two to four tokens most predictive of flagged ``examples``.

    ``score`` is the flagged fraction of the sequences containing the run, with a pseudocount of
    ``smoothing`` unflagged sequences so that runs seen only once or twice do not rank first.
    """
    flagged_count = col("flagged_count")
    other_count = col("other_count")
    sort_order = [desc("score"), col("line")]
    return (
        _label_counts(examples.withColumn("runs", _distinct_runs(col("tokens"), 2, 4)))
        .filter(flagged_count > 0)
        .withColumn("score", flagged_count / (flagged_count + other_count + smoothing))
        .orderBy(*sort_order)
        .limit(top_k)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


class FlagClassifier:
    """Logistic regression on unigrams and bigrams chosen by chi-squared feature selection.

    Every significant run is a feature. Features are kept in a DataFrame and hashed into ``slots``
    buckets, which bounds the model size. If no features are selected, every sequence is scored
    with the class prior (the fraction of examples that are flagged).
    """

    def __init__(self, examples: DataFrame, slots: int = NUM_FEATURES):
        examples, stats = checkpoint_with_aggregates(
            self._with_runs(examples).select("seq_id", "runs", "flagged"),
            flagged=count_if("flagged"),
            total=count("*"),
        )
        flagged_count = stats["flagged"]
        total = stats["total"]
        self._prior = flagged_count / total if total else 0.5
        self._hasher = HashingTF(
            numFeatures=slots, inputCol="telling", outputCol="features"
        )
        self._model = None
        selected_runs = _significant_runs(examples, self._prior, total)
        selected_runs, stats = checkpoint_with_aggregates(
            selected_runs, size=F.sum(row_bytes(selected_runs))
        )
        self._telling = Lookup.of_stored(selected_runs, stats["size"]).rows
        if stats["size"]:
            # Most examples have few or no features, so deduplicate them and weight by count.
            label = col("flagged").cast("int").alias("label")
            weighted_examples = (
                self._with_telling(examples).groupBy("telling", label).count()
            )
            regression = LogisticRegression(
                weightCol="count", regParam=0.02, maxIter=20, tol=1e-4
            )
            self._model = regression.fit(
                self._hasher.transform(checkpoint(weighted_examples))
            )

    def score(self, sequences: DataFrame) -> DataFrame:
        """Return ``seq_id`` and ``score``, the predicted probability of being flagged."""
        if self._model is None:
            return sequences.select("seq_id", lit(self._prior).alias("score"))
        featurized = self._hasher.transform(
            self._with_telling(self._with_runs(sequences))
        )
        scored = self._model.transform(featurized)
        return scored.select(
            "seq_id", vector_to_array(col("probability"))[1].alias("score")
        )

    @staticmethod
    def _with_runs(sequences: DataFrame) -> DataFrame:
        return sequences.withColumn("runs", _distinct_runs(col("tokens"), 1, 2))

    def _with_telling(self, sequences: DataFrame) -> DataFrame:
        matched_runs = (
            sequences.select("seq_id", explode_outer("runs").alias("line"))
            .join(self._telling, "line", "left_semi")
            .groupBy("seq_id")
            .agg(sort_array(collect_list("line")).alias("telling"))
        )
        joined = sequences.join(matched_runs.hint("merge"), "seq_id", "left")
        return joined.withColumn("telling", coalesce("telling", array()))


def _significant_runs(examples: DataFrame, prior: float, total: int) -> DataFrame:
    support = col("flagged_count") + col("other_count")
    variance = support * prior * (1 - prior) * (1 - support / total)
    chi_squared = try_divide((col("flagged_count") - support * prior) ** 2, variance)
    return (
        _label_counts(examples)
        .filter(chi_squared >= CHI_SQUARED_THRESHOLD)
        .select("line")
    )


def _label_counts(examples: DataFrame) -> DataFrame:
    return (
        examples.select("flagged", explode_outer("runs").alias("line"))
        .dropna(subset="line")
        .groupBy("line")
        .agg(
            count_if("flagged").alias("flagged_count"),
            count_if(~col("flagged")).alias("other_count"),
        )
    )


def _distinct_runs(tokens: Column, min_length: int, max_length: int) -> Column:
    def extract_runs(values: Column) -> Column:
        def ngrams(length: Column) -> Column:
            starts = integers(0, size(values) - length)
            return transform(
                starts, lambda start: join_tokens(window(values, start, length))
            )

        return array_distinct(
            flatten(transform(integers(min_length, max_length), ngrams))
        )

    return bind(tokens, extract_runs)
