"""Assign a class to every word by exchange clustering on corpus counts computed with Spark.

Classes are assigned to *units*. A unit is either a single word or all remaining words in a suffix
bucket, so unseen words and rare words, which have too few contexts to be clustered individually,
also get a class. Clustering has two phases:

1. The most frequent words and the suffix buckets are reassigned one at a time until convergence.
   The size of their bigram count matrix is independent of the corpus size.
2. Many more words become units. Tasks find the best class for each from its neighbours' classes,
   and all are reassigned at once (Uszkoreit and Brants, 2008). The new assignment is kept only if
   it improves the likelihood.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, substring

from seqsieve.llm import exchange, ragged
from seqsieve.llm.texts import chunk_texts
from seqsieve.llm.words import split_words

# A word's suffix bucket is its last two bytes, read as an integer, modulo this prime.
SUFFIX_BUCKETS = 509
FIRST_WORD_UNIT = 1 + SUFFIX_BUCKETS
CELLS_PER_BATCH = 2**22
# Number of count matrix rows that are shuffled as one value and aggregated together.
BLOCK_ROWS = 64
_BLOCK_COUNTS_SCHEMA = "block bigint, cells array<int>, counts array<int>"


@dataclass(frozen=True)
class WordClasses:
    """Class assignments in unit order: the text boundary, the suffix buckets, then ``words``."""

    words: pa.StringArray
    of_unit: np.ndarray
    count: int

    @property
    def contexts(self) -> int:
        """Number of contexts: one per next class, one per previous class, and one for repeats."""
        return 2 * self.count + 1

    def units(
        self, words: pa.StringArray, indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the unit id of each word.

        To skip the lookup, pass ``indices`` into a vocabulary that starts with ``self.words``.
        """
        indices = lookup_word_indices(words, self.words) if indices is None else indices
        in_vocabulary = (indices >= 0) & (indices < len(self.words))
        return np.where(in_vocabulary, FIRST_WORD_UNIT + indices, suffix_units(words))


def lookup_word_indices(
    words: pa.StringArray, vocabulary: pa.StringArray
) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def insert_boundaries(units: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Insert a boundary unit before, between and after the texts concatenated in ``units``."""
    return np.insert(units, ragged.offsets(n_words), exchange.BOUNDARY_UNIT)


def cluster_words(
    docs: DataFrame,
    core_words: pa.StringArray,
    extra_words: pa.StringArray,
    n_classes: int,
    sweeps: int,
) -> tuple[WordClasses, np.ndarray]:
    """Cluster the lower-cased words of ``docs``; return the classes and class bigram counts."""
    n_units = FIRST_WORD_UNIT + len(core_words)
    bigrams = _count_pairs(docs, WordClasses(core_words, np.arange(n_units), n_units))
    classes = WordClasses(
        core_words, exchange.exchange_classes(bigrams, n_classes, sweeps), n_classes
    )
    pair_counts = exchange.count_class_pairs(bigrams, classes.of_unit, n_classes)
    if not len(extra_words):
        return classes, pair_counts
    assignments = np.append(classes.of_unit, classes.of_unit[suffix_units(extra_words)])
    extended = WordClasses(
        pa.concat_arrays([core_words, extra_words]), assignments, n_classes
    )
    reassigned = _batch_exchange(docs, extended, pair_counts, first_moving=n_units)
    candidates = [(classes, pair_counts), (reassigned, _count_pairs(docs, reassigned))]
    return max(candidates, key=lambda candidate: exchange.log_likelihood(candidate[1]))


def suffix_units(words: pa.StringArray) -> np.ndarray:
    """Return the unit id of each word's suffix bucket."""
    data, sizes = ragged.from_strings(words)
    last_idx = sizes.cumsum() - 1
    return (
        1
        + (data[last_idx - 1].astype(np.int64) * (sizes > 1) << 8 | data[last_idx])
        % SUFFIX_BUCKETS
    )


def suffix_unit_column(word: Column) -> Column:
    """Return the Spark expression equivalent to :func:`suffix_units`."""
    last_bytes = substring(word.cast("binary"), -2, 2)
    return 1 + conv(F.hex(last_bytes), 16, 10).cast("int") % SUFFIX_BUCKETS


def _count_pairs(docs: DataFrame, classes: WordClasses) -> np.ndarray:
    def to_list_array(rows: np.ndarray, counts: np.ndarray) -> pa.Array:
        return ragged.to_lists(counts.ravel(), np.full(len(rows), counts.shape[1]))

    matrix_rows = _aggregate_matrix_rows(
        docs, classes, _pair_cells, classes.count, to_list_array, "array<double>"
    )
    pair_counts = np.zeros((classes.count, classes.count))
    for batch in matrix_rows.to_batches():
        counts = batch["value"].flatten().to_numpy()
        pair_counts[batch["row"].to_numpy()] = counts.reshape(-1, classes.count)
    return pair_counts


def _batch_exchange(
    docs: DataFrame, classes: WordClasses, pair_counts: np.ndarray, first_moving: int
) -> WordClasses:
    assignments = classes.of_unit

    def find_best_classes(units: np.ndarray, context_counts: np.ndarray) -> pa.Array:
        next_counts, prev_counts = np.hsplit(context_counts[:, :-1], 2)
        unit_args = zip(
            assignments[units],
            next_counts,
            prev_counts,
            context_counts[:, -1],
            strict=True,
        )
        return pa.array(
            [exchange.best_class(pair_counts, *args) for args in unit_args], pa.int64()
        )

    get_cells = partial(_context_cells, first_moving=first_moving)
    updates = _aggregate_matrix_rows(
        docs, classes, get_cells, classes.contexts, find_best_classes, "bigint"
    )
    new_assignments = assignments.copy()
    new_assignments[updates["row"].to_numpy()] = updates["value"].to_numpy()
    return replace(classes, of_unit=new_assignments)


def _pair_cells(classes: WordClasses, units: np.ndarray) -> np.ndarray:
    class_ids = classes.of_unit[units]
    return class_ids[:-1] * classes.count + class_ids[1:]


def _context_cells(
    classes: WordClasses, units: np.ndarray, first_moving: int
) -> np.ndarray:
    positions = np.flatnonzero(units >= first_moving)
    width = classes.contexts
    current = units[positions]
    following = units[positions + 1]
    preceding = units[positions - 1]
    next_columns = np.where(following == current, width - 1, classes.of_unit[following])
    prev_columns = classes.count + classes.of_unit[preceding]
    return np.append(
        current * width + next_columns,
        (current * width + prev_columns)[preceding != current],
    )


def _aggregate_matrix_rows(
    docs: DataFrame,
    classes: WordClasses,
    get_cells: Callable[[WordClasses, np.ndarray], np.ndarray],
    width: int,
    finalise_rows: Callable[[np.ndarray, np.ndarray], pa.Array],
    value_type: str,
) -> pa.Table:
    """Count the flat cell indices from ``get_cells`` in a matrix with ``width`` columns.

    Tasks apply ``finalise_rows`` to the non-zero rows, and only the resulting ``row, value`` pairs
    are collected to the driver.
    """
    classes_bc = docs.sparkSession.sparkContext.broadcast(classes)
    cells_per_block = BLOCK_ROWS * width

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_chunks = (
            get_cells(classes_bc.value, units)
            for units in _iter_unit_sequences(batches, classes_bc.value)
        )
        return _count_cells_by_block(cell_chunks, cells_per_block)

    def aggregate_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((BLOCK_ROWS, width))
        for batch in batches:
            rows = batch["block"][0].as_py() * BLOCK_ROWS + np.arange(BLOCK_ROWS)
            offsets, counts = (
                batch[name].flatten().to_numpy() for name in ("cells", "counts")
            )
            totals += np.bincount(offsets, counts, cells_per_block).reshape(
                totals.shape
            )
        is_nonzero = totals.any(axis=1)
        yield pa.record_batch(
            {
                "row": rows[is_nonzero],
                "value": finalise_rows(rows[is_nonzero], totals[is_nonzero]),
            }
        )

    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, _BLOCK_COUNTS_SCHEMA
    )
    return (
        partial_counts.groupBy("block")
        .applyInArrow(aggregate_block, f"row bigint, value {value_type}")
        .toArrow()
    )


def _iter_unit_sequences(
    batches: Iterator[pa.RecordBatch], classes: WordClasses
) -> Iterator[np.ndarray]:
    for batch in batches:
        for texts in chunk_texts(batch["text"]):
            words, n_words = split_words(pc.ascii_lower(texts))
            yield insert_boundaries(classes.units(words), n_words)


def _count_cells_by_block(
    cell_chunks: Iterator[np.ndarray], cells_per_block: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for cells in cell_chunks:
        buffer.append(cells.astype(np.min_scalar_type(cells.max(initial=0))))
        if sum(map(len, buffer)) >= CELLS_PER_BATCH:
            yield _to_count_batch(buffer, cells_per_block)
            buffer = []
    if buffer:
        yield _to_count_batch(buffer, cells_per_block)


def _to_count_batch(
    cell_chunks: list[np.ndarray], cells_per_block: int
) -> pa.RecordBatch:
    distinct_cells, counts = np.unique(np.concatenate(cell_chunks), return_counts=True)
    block_ids, offsets = np.divmod(distinct_cells.astype(np.int64), cells_per_block)
    blocks, sizes = np.unique(block_ids, return_counts=True)
    list_columns = (
        ragged.to_lists(values.astype(np.int32), sizes) for values in (offsets, counts)
    )
    return pa.record_batch([blocks, *list_columns], ["block", "cells", "counts"])
