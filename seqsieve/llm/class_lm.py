"""Document scoring with a class-based bigram model (Brown et al., 1992).

Each text is ASCII-lowercased and split into words plus an end token. Each token has probability::

    P(class | previous token's class) * P(token | class)

Classes come from exchange clustering (:mod:`seqsieve.llm.word_classes`). Spark counts every word
and bigram in the training texts, and all word counts are exact. Counts for a bounded list of
frequent words are broadcast, and the rest are looked up with a join.

Both factors are smoothed: transitions towards the class prior, and emissions by adding
``smoothing`` to the count of each word and of one unknown word per suffix.

Null or blank text produces only the end token. Every row is scored regardless of its id, and
training rows are not deduplicated. A model trained on no texts still produces finite scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log10, zeroifnull

from seqsieve.llm import ragged
from seqsieve.llm.exchange import BOUNDARY_UNIT
from seqsieve.llm.texts import map_texts, materialise_scan
from seqsieve.llm.word_classes import (
    FIRST_WORD_UNIT,
    WordClasses,
    insert_boundaries,
    cluster_words,
    suffix_unit_column,
    suffix_units,
    lookup_word_indices,
)
from seqsieve.llm.words import most_frequent, split_words, word_counts
from seqsieve.runtime import checkpoint_columnar

_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_listed bigint, listed_score double, class_score double, "
    "unlisted array<string>"
)


@dataclass(frozen=True)
class ModelSettings:
    """Training settings for the class-based bigram model.

    A word is clustered individually if it is among the ``core_words`` most frequent, or occurs at
    least ``min_count`` times and is in the top ``listed_words``, which caps the broadcast size.

    Clustering uses ``8 * (core_words + 510) ** 2`` bytes of memory in the Python driver process.
    """

    classes: int = 48
    core_words: int = 2048
    max_sweeps: int = 12
    min_count: int = 30
    listed_words: int = 2**18
    smoothing: float = 0.1

    def __post_init__(self) -> None:
        if self.classes < 2 or self.smoothing <= 0:
            raise ValueError("a model needs two classes and some smoothing")


@dataclass(frozen=True)
class ClassTables:
    """The model's broadcast lookup tables, whose size is bounded by its settings.

    ``steps[a, b]`` is ``log10(P(b | a) / smoothed count of b)`` for classes ``a`` and ``b``.
    Adding the log of a word's smoothed count gives the word's log probability.
    """

    classes: WordClasses
    steps: np.ndarray
    listed: pa.StringArray
    listed_scores: np.ndarray

    def score(self, texts: pa.StringArray) -> pa.StructArray:
        """Compute the partial scores that do not need the counts of ``unlisted`` words."""
        words, n_words = split_words(pc.ascii_lower(texts))
        indices = lookup_word_indices(words, self.listed)
        classes = self.classes.of_unit[
            insert_boundaries(self.classes.units(words, indices), n_words)
        ]
        n_listed = ragged.sums(indices >= 0, n_words)
        return ragged.to_structs(
            n_tokens=n_words + 1,
            n_listed=n_listed,
            listed_score=ragged.sums(
                self.listed_scores[indices[indices >= 0]], n_listed
            ),
            class_score=ragged.sums(self.steps[classes[:-1], classes[1:]], n_words + 1),
            unlisted=ragged.to_lists(words.filter(indices < 0), n_words - n_listed),
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``counts`` holds the checkpointed counts of all training words."""

    counts: DataFrame
    tables: Broadcast[ClassTables]
    smoothing: float
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> ClassModel:
        """Train a model on all texts in ``docs``."""
        counts = checkpoint_columnar(word_counts(docs, lower_case=True))
        top_words = most_frequent(counts, settings.listed_words)
        core = top_words[: settings.core_words]
        non_core = top_words[settings.core_words :]
        non_core = non_core.filter(non_core["count"].to_numpy() >= settings.min_count)
        classes, pairs = cluster_words(
            docs, core["word"], non_core["word"], settings.classes, settings.max_sweeps
        )

        words_per_unit = _words_per_unit(counts, classes)
        # The end token and each suffix's unknown word can also be emitted.
        outcomes = words_per_unit + (np.arange(len(words_per_unit)) < FIRST_WORD_UNIT)
        outcomes_per_class = np.bincount(classes.of_unit, outcomes, settings.classes)
        mass = pairs.sum(axis=0) + settings.smoothing * outcomes_per_class
        smoothed_pairs = pairs + settings.classes * mass / mass.sum()
        transitions = smoothed_pairs / smoothed_pairs.sum(axis=1, keepdims=True)
        log_ratios = np.log10(
            np.divide(transitions, mass, out=np.ones_like(pairs), where=mass > 0)
        )
        log_counts = np.log10(top_words["count"].to_numpy() + settings.smoothing)
        tables = ClassTables(classes, log_ratios, top_words["word"], log_counts)
        n_texts = int(pairs[BOUNDARY_UNIT].sum())
        return cls(
            counts=counts,
            tables=docs.sparkSession.sparkContext.broadcast(tables),
            smoothing=settings.smoothing,
            texts=n_texts,
            tokens=int(pairs.sum()),
            distinct_tokens=int(words_per_unit.sum()) + (n_texts > 0),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, unigram_score, score, perplexity`` per document.

        ``score`` is the log10 probability. ``unigram_score`` is a baseline with the same counts
        and smoothing but no classes.
        """
        tables = self.tables
        score_column = map_texts(
            docs, lambda texts: tables.value.score(texts), _PARTIAL_SCORE_SCHEMA
        )
        partial_scores = materialise_scan(docs, score_column)
        unlisted_scores = (
            partial_scores.select("row", explode("unlisted").alias("word"))
            .join(self.counts.hint("merge"), "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_fetched"),
                F.sum(log10(col("count") + self.smoothing)).alias("fetched_score"),
            )
        )
        n_tokens = col("n_tokens")
        n_known_words = col("n_listed") + zeroifnull("n_fetched")
        count_score = (
            col("listed_score")
            + zeroifnull("fetched_score")
            + (n_tokens - 1 - n_known_words) * math.log10(self.smoothing)
            + math.log10(self.texts + self.smoothing)
        )
        unigram_mass = self.tokens + self.smoothing * (self.distinct_tokens + 1)
        score = count_score + col("class_score")
        return partial_scores.join(unlisted_scores.hint("merge"), "row", "left").select(
            "doc_id",
            n_tokens,
            (n_known_words + int(self.texts > 0)).alias("n_known"),
            (count_score - n_tokens * math.log10(unigram_mass)).alias("unigram_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def _words_per_unit(counts: DataFrame, classes: WordClasses) -> np.ndarray:
    words_per_suffix = -np.bincount(
        suffix_units(classes.words), minlength=FIRST_WORD_UNIT
    )
    for unit, n_words in (
        counts.groupBy(suffix_unit_column(col("word"))).count().collect()
    ):
        words_per_suffix[unit] += n_words
    return np.append(words_per_suffix, np.ones(len(classes.words), dtype=np.int64))
