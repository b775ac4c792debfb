"""Split texts into words on ASCII whitespace and count the words across a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    replace,
)

from seqsieve.llm import ragged
from seqsieve.llm.texts import chunk_texts
from seqsieve.runtime import ship_package

# Matches any run of whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"

# Longer words are excluded from frequent-word lists to bound the size of a list in bytes.
MAX_LISTED_BYTES = 64
MAX_COUNTER_ENTRIES = 2**19
COUNTER_CHUNK_BYTES = 2**22

# Splits words into normalised parts, returning the parts and the number of parts per word.
WordNormaliser = Callable[[pa.StringArray], tuple[pa.StringArray, np.ndarray]]


def count_words(text_col: str) -> Column:
    """Count the words in each row of a text column, returning 0 for null.

    This counts the separators around the words. ``regexp_count`` would first allocate an object
    per word, using many times the memory of the text itself.
    """
    space = lit(" ")
    normalised = regexp_replace(
        concat(space, text_col, space), IRREGULAR_WHITESPACE_PATTERN, " "
    )
    n_spaces = octet_length(normalised) - octet_length(replace(normalised, space))
    return greatest(n_spaces - 1, lit(0)).cast("long")


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words of ``texts`` in order, and the number of words per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), ragged.sums(
        is_non_empty, parts.value_lengths().to_numpy()
    )


def unfolded(words: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return every word unchanged. This is the identity ``WordNormaliser``."""
    return words, np.ones(len(words), dtype=np.int64)


class StringCounter:
    """Task-local counter of distinct strings, in order of first appearance."""

    def __init__(self) -> None:
        self.values = pa.array([], pa.string())
        self.counts = np.zeros(0, dtype=np.int64)

    def add(self, strings: pa.StringArray) -> np.ndarray:
        """Count ``strings`` and return their indices in ``values``."""
        n_existing = len(self.values)
        encoded = pa.concat_arrays([self.values, strings]).dictionary_encode()
        indices = encoded.indices.to_numpy()[n_existing:]
        counts = np.bincount(indices, minlength=len(encoded.dictionary))
        counts[:n_existing] += self.counts
        self.values, self.counts = encoded.dictionary, counts
        return indices

    def retain(self, indices: np.ndarray) -> None:
        """Keep only the strings at ``indices``."""
        self.values, self.counts = self.values.take(indices), self.counts[indices]


def word_counts(
    docs: DataFrame, lower_case: bool = False, fold: WordNormaliser = unfolded
) -> DataFrame:
    """Return ``word, count`` over all texts, pre-aggregating in each task before the shuffle."""
    ship_package(docs.sparkSession)
    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        lambda batches: (
            _count_normalised_parts(counter, fold)
            for counter in _iter_word_counters(batches, lower_case)
        ),
        "word string, count bigint",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _iter_word_counters(
    batches: Iterator[pa.RecordBatch], lower_case: bool
) -> Iterator[StringCounter]:
    counter = StringCounter()
    for batch in batches:
        for texts in chunk_texts(batch["text"], COUNTER_CHUNK_BYTES):
            counter.add(split_words(pc.ascii_lower(texts) if lower_case else texts)[0])
            if len(counter.values) > MAX_COUNTER_ENTRIES:
                yield counter
                counter = StringCounter()
    yield counter


def _count_normalised_parts(
    counter: StringCounter, fold: WordNormaliser
) -> pa.RecordBatch:
    parts, n_parts = fold(counter.values)
    encoded = parts.dictionary_encode()
    counts = np.zeros(len(encoded.dictionary), dtype=np.int64)
    np.add.at(counts, encoded.indices.to_numpy(), np.repeat(counter.counts, n_parts))
    return pa.record_batch({"word": encoded.dictionary, "count": counts})


def most_frequent(counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect at most ``limit`` rows of the materialised word ``counts``, most frequent first.

    Words with the same count are either all included or all excluded. The cutoff comes from a
    histogram of the counts, because a top-k query would collect ``limit`` rows per partition.
    """
    eligible = counts.filter(octet_length("word") <= MAX_LISTED_BYTES)
    histogram = eligible.groupBy("count").agg(count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        histogram["words"].to_numpy().cumsum() > limit
    ]
    top_words = eligible.filter(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words = top_words["word"].combine_chunks().cast(pa.string())
    return pa.record_batch(
        {"word": words, "count": top_words["count"].combine_chunks()}
    )
