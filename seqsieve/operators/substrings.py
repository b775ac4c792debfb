"""Substring matching: find a pattern's line in a sequence's line, ignoring token boundaries.

The search runs on UTF-8 bytes, where slicing costs the same at any offset. For valid UTF-8
strings, byte-level and character-level substring matches are equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, instr, lit, when

from seqsieve.operators.anchors import BYTES, NeedleIndex
from seqsieve.operators.inline_needles import contains_any_pattern
from seqsieve.operators.rows import deduplicate_with_counts, with_flags, with_hits

# Sentinel byte that never occurs in valid UTF-8. It is prepended to every line and represents
# the empty pattern, so that pattern matches once per line through the normal search.
LINE_START = b"\xff"


def substring_occurrences(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one ``seq_id, pattern_id`` row per occurrence. Null lines never match."""
    return (
        _index(patterns)
        .search(_sequence_bodies(sequences))
        .select("seq_id", "pattern_id")
    )


def first_substring_offsets(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per matching pair with the pattern's ``first_offset``, in code points."""
    index = _index(patterns.withColumn("text", col("line")), "text")
    first_offset = (instr("line", col("text")) - 1).alias("first_offset")
    matches = index.search(_sequence_bodies(sequences, "line"), keep_body=True)
    return matches.select("seq_id", "pattern_id", first_offset).distinct()


def flag_by_substring(
    sequences: DataFrame, patterns: DataFrame, name: str = "matched"
) -> DataFrame:
    """Add a boolean column indicating whether each sequence contains any pattern's text."""
    return with_flags(
        sequences, {name: substring_predicate_or_hits(sequences, patterns)}
    )


def substring_predicate_or_hits(
    sequences: DataFrame, patterns: DataFrame
) -> Column | DataFrame:
    """Return a row-level predicate for a short pattern list, otherwise a DataFrame of matches."""
    predicate = contains_any_pattern(col("line"), patterns, col("line"))
    if predicate is not None:
        return predicate
    return substring_occurrences(
        sequences, deduplicate_with_counts(patterns, "pattern_id", "line")
    )


def substring_hits(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add ``hits``, the number of pattern rows a sequence contains, each counted once."""
    matches = _index(
        deduplicate_with_counts(patterns, "pattern_id", "line"), "copies"
    ).search(_sequence_bodies(sequences))
    return with_hits(
        sequences, matches.select("seq_id", "pattern_id", "copies").distinct(), "copies"
    )


def _index(patterns: DataFrame, *extra_cols: str) -> NeedleIndex:
    line = col("line")
    needle = when(line == "", lit(LINE_START)).otherwise(line.cast("binary"))
    return NeedleIndex(
        patterns.select("pattern_id", *extra_cols, needle.alias("needle")), BYTES
    )


def _sequence_bodies(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    body = concat(lit(LINE_START), col("line").cast("binary"))
    return sequences.select("seq_id", *extra_cols, body.alias("body"))
