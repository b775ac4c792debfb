"""Quality filters based on repetition: the fraction of a text in repeated n-grams and lines.

Each text is evaluated independently in a single pass with no shuffle, so duplicate rows get the
same result and ids may be null. Null or blank texts have no words, score 0 and are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from seqsieve.llm import ragged
from seqsieve.llm.texts import wrap_rows_in_struct, map_texts
from seqsieve.llm.words import split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. A value exactly at a threshold passes.

    ``max_coverage`` maps an n-gram size to the maximum fraction of word characters allowed in
    n-grams that occur at least twice, including first occurrences. Short phrases repeat often in
    normal prose, so the threshold decreases as the size increases.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.8, 3: 0.6, 5: 0.45, 7: 0.4, 10: 0.35}
    )
    max_line_coverage: float = 0.3
    max_symbols_per_word: float = 0.1

    def fails_base(self) -> Column:
        """Return a predicate for texts that are too short or mostly repeated word trigrams."""
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def first_broken(self) -> Column:
        """Return the name of the first rule that a text's metrics fail, or null if all pass."""
        limits = {
            f"coverage_{size}": limit
            for size, limit in sorted(self.max_coverage.items())
        }
        failed_rule = when(col("n_words") < self.min_words, "too_short")
        failed_rule = failed_rule.when(self.fails_base(), "repeated_words")
        for name, limit in (limits | {"line_coverage": self.max_line_coverage}).items():
            failed_rule = failed_rule.when(col(name) > limit, name)
        symbol_limit = self.max_symbols_per_word * col("n_words")
        return failed_rule.when(col("n_symbols") > symbol_limit, "symbols")


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return counts, coverage metrics, ``base_failed``, ``kept`` and ``broken_rule`` per document.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``line_coverage`` is
    their fraction of the characters in all non-blank lines. ``n_repeat_words`` counts the words in
    trigrams that occur at least twice.
    """
    metrics = docs.select("doc_id", _metrics_column(docs, rules).alias("measures"))
    return metrics.select("doc_id", "measures.*").withColumns(
        {
            "base_failed": rules.fails_base(),
            "kept": rules.first_broken().isNull(),
            "broken_rule": rules.first_broken(),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass every quality rule."""
    metrics = wrap_rows_in_struct(docs, measures=_metrics_column(docs, rules)).select(
        "row", "measures.*"
    )
    return metrics.filter(rules.first_broken().isNull()).select("row.*")


def _metrics_column(docs: DataFrame, rules: QualityRules) -> Column:
    sizes = sorted(rules.max_coverage)
    if sizes and sizes[0] < 2:
        raise ValueError("an n-gram has at least two words")
    coverage_columns = ["line_coverage", *(f"coverage_{size}" for size in sizes)]
    fields = [f"{name} bigint" for name in _COUNT_COLUMNS] + [
        f"{name} double" for name in coverage_columns
    ]
    return map_texts(docs, partial(_compute_metrics, sizes=sizes), ", ".join(fields))


def _compute_metrics(texts: pa.StringArray, sizes: Sequence[int]) -> pa.StructArray:
    words, n_words = split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
    word_chars = ragged.sums(lengths, n_words)
    repeat_masks = dict(
        _repeated_ngram_masks(word_ids, n_words, {REPEAT_WINDOW, *sizes})
    )
    covered_chars = {
        size: ragged.sums(lengths * repeat_masks[size], n_words) for size in sizes
    }
    text_bytes, n_bytes = ragged.from_strings(texts)
    n_dup_lines, line_coverage = _duplicate_line_stats(texts)
    return ragged.to_structs(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=ragged.sums(_IS_SYMBOL[text_bytes], n_bytes),
        n_dup_lines=n_dup_lines,
        n_repeat_words=ragged.sums(repeat_masks[REPEAT_WINDOW], n_words),
        line_coverage=line_coverage,
        **{
            f"coverage_{size}": covered_chars[size] / np.maximum(word_chars, 1)
            for size in sizes
        },
    )


def _repeated_ngram_masks(
    word_ids: np.ndarray, n_words: np.ndarray, sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with a mask of the words in n-grams that repeat within the same text.

    Each n-gram's 64-bit rolling hash extends the hash of its first n - 1 words. An n-gram can only
    repeat if that prefix does, so the candidate set shrinks with each iteration.
    """
    word_hashes = _splitmix64(
        (ragged.parent_indices(n_words) << 32 | word_ids).view(np.uint64)
    )
    text_ends = np.repeat(ragged.offsets(n_words)[1:], n_words)
    starts = np.arange(len(word_ids))
    hashes = word_hashes
    for size in range(2, max(sizes) + 1):
        in_bounds = starts + size <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + size - 1]
        repeated = _is_repeated(hashes)
        starts = starts[repeated]
        hashes = hashes[repeated]
        if size in sizes:
            mask = np.zeros(len(word_ids), dtype=bool)
            for offset in range(size):
                mask[starts + offset] = True
            yield size, mask


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    equals_next = np.flatnonzero(np.diff(values[order]) == 0)
    repeated = np.zeros(len(values), dtype=bool)
    repeated[order[equals_next]] = repeated[order[equals_next + 1]] = True
    return repeated


def _duplicate_line_stats(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and character fraction of lines that duplicate an earlier one, per text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    n_lines = line_lists.value_lengths().to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    chars = pc.utf8_length(lines).to_numpy() * has_word
    keys = (
        ragged.parent_indices(n_lines) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    coverage = ragged.sums(chars * is_duplicate, n_lines) / np.maximum(
        ragged.sums(chars, n_lines), 1
    )
    return ragged.sums(is_duplicate, n_lines), coverage
