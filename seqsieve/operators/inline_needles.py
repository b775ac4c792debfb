"""Substring and run matching for a short pattern list, as a single expression over a sequence."""

from __future__ import annotations

from base64 import b64encode

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, contains, exists, lit, substring

from seqsieve.functions.arrays import bind, json_literal
from seqsieve.operators.joins import fits_broadcast

MAX_INLINE_PATTERNS = 512
MAX_INLINE_PATTERN_BYTES = 4096
# An inline scan costs the same regardless of needle length, whereas the anchor join gets cheaper
# with longer needles. So the list is counted once per this many bytes of its shortest needle.
BYTES_PER_PASS = 8


def contains_any_pattern(
    text: Column, patterns: DataFrame, needle: Column
) -> Column | None:
    """Return whether ``text`` contains any pattern's ``needle``, or None if the list is too large.

    The size limits also bound how much data is collected to the driver. A null text or needle
    never matches.
    """
    if not fits_broadcast(
        patterns.sparkSession, MAX_INLINE_PATTERNS * MAX_INLINE_PATTERN_BYTES
    ):
        return None
    truncated = substring(needle.cast("binary"), 1, MAX_INLINE_PATTERN_BYTES + 1)
    raw_needles = [
        row[0]
        for row in patterns.select(truncated)
        .toDF("n")
        .dropna()
        .take(MAX_INLINE_PATTERNS + 1)
    ]
    sizes = [len(raw) for raw in raw_needles] or [0]
    scan_cost = len(raw_needles) * max(1, min(sizes) // BYTES_PER_PASS)
    if scan_cost > MAX_INLINE_PATTERNS or max(sizes) > MAX_INLINE_PATTERN_BYTES:
        return None
    # Try short needles first: they are the most likely to match, and the search short-circuits.
    encoded = dict.fromkeys(
        b64encode(raw).decode() for raw in sorted(raw_needles, key=len)
    )
    needles = json_literal(list(encoded), "array<binary>").cast("array<string>")
    has_match = bind(
        text, lambda haystack: exists(needles, lambda x: contains(haystack, x))
    )
    return coalesce(has_match, lit(False))
