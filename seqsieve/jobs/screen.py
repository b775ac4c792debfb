"""Prefilter sequences for possible token-run matches using a compact summary of a pattern list.

The summary stores short hashes and no text, so it can be shared with consumers who must not see
the patterns. It takes about three bytes per pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from seqsieve.functions.arrays import integers, window
from seqsieve.operators.joins import ROW_OVERHEAD_BYTES, WORD_BYTES, Lookup
from seqsieve.operators.rows import with_flag, with_tokens

SUMMARY_SCHEMA = "fingerprint bigint, full_len int, modulus bigint"
# Longer patterns get a second entry that maps their prefix to the full pattern length.
PREFIX_LENGTH = 8


def write_summary(patterns: DataFrame, path: str, precision_bits: int = 20) -> None:
    """Write the summary to a new ``path``.

    The false positive rate per non-matching run is about one in ``2 ** precision_bits``.
    """
    tokens = col("tokens")
    modulus = max(patterns.count(), 1) << precision_bits
    length = size(tokens)
    full = struct(
        _fingerprint(tokens, modulus), lit(None).cast("int").alias("full_len")
    )
    prefix = struct(
        _fingerprint(window(tokens, 0, PREFIX_LENGTH), modulus),
        length.alias("full_len"),
    )
    entries = when(length > PREFIX_LENGTH, array(full, prefix)).when(
        length > 0, array(full)
    )
    (
        with_tokens(patterns)
        .select(inline(entries), lit(modulus).cast("long").alias("modulus"))
        .distinct()
        .orderBy("fingerprint")
        # Parquet v2 delta-encodes integers, which keeps the sorted fingerprints compact.
        .write.option("parquet.writer.version", "v2")
        .parquet(path)
    )


def screen_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Add a ``maybe`` match flag, which can have false positives but no false negatives."""
    summary = sequences.sparkSession.read.schema(SUMMARY_SCHEMA).parquet(path)
    modulus, num_entries = summary.agg(
        coalesce(F.max("modulus"), lit(1)), count("*")
    ).first()
    lookup = Lookup.of_stored(
        summary.drop("modulus"), num_entries * (ROW_OVERHEAD_BYTES + 2 * WORD_BYTES)
    )

    tokens = col("tokens")
    start = col("start")
    width = col("width")
    tokenized = with_tokens(sequences).select("seq_id", "tokens")
    probes = (
        tokenized.withColumn("width", explode(integers(1, PREFIX_LENGTH)))
        .withColumn("start", explode(integers(0, size(tokens) - width)))
        .select("*", _fingerprint(window(tokens, start, width), modulus))
    )
    candidate_runs = lookup.probe(tokenized, probes, "fingerprint").select(
        "seq_id",
        _fingerprint(window(tokens, start, coalesce("full_len", width)), modulus),
    )
    full_patterns = lookup.rows.filter(col("full_len").isNull())
    possible_matches = candidate_runs.join(full_patterns, "fingerprint", "left_semi")
    return with_flag(sequences, possible_matches, "maybe")


def _fingerprint(tokens: Column, modulus: int) -> Column:
    return pmod(xxhash64(tokens), lit(modulus)).alias("fingerprint")
