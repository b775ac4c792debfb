"""Multiset containment: match patterns whose tokens all occur in a sequence, in any order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from seqsieve.functions.numbers import single_bit_mask
from seqsieve.operators.joins import Lookup, row_bytes
from seqsieve.operators.rows import (
    repartition_for_fan_out,
    deduplicate_with_counts,
    with_hits,
)
from seqsieve.operators.transitions import max_fan_out
from seqsieve.runtime import checkpoint, checkpoint_columnar, checkpoint_with_aggregates


def any_order_hits(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add ``hits`` and ``first_pattern_id`` for the patterns each sequence contains in any order.

    A sequence matches if it has each token at least as often as the pattern does. Required token
    counts are verified with a join, so the cost per check does not depend on line length.
    """
    token_counts = sequence_token_counts(sequences)
    matches = (
        any_order_candidates(token_counts, patterns)
        .select("*", size("demands").alias("wanted"), inline("demands"))
        .join(token_counts.hint("merge"), ["seq_id", "token"])
        .filter(col("held") >= col("needed"))
        .groupBy("seq_id", "pattern_id", "copies", "wanted")
        .count()
        .filter(col("count") == col("wanted"))
    )
    return with_hits(sequences, matches, "copies")


def sequence_token_counts(sequences: DataFrame) -> DataFrame:
    """Checkpoint each ``seq_id, token`` with its count ``held`` and signature ``held_bits``."""
    return checkpoint_columnar(
        repartition_for_fan_out(sequences.select("seq_id", "tokens"), "seq_id")
        .select("seq_id", explode("tokens").alias("token"))
        .groupBy("seq_id", "token")
        .agg(F.count("*").alias("held"))
        .withColumn("held_bits", _signature().over(Window.partitionBy("seq_id")))
    )


def any_order_candidates(token_counts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return candidate pairs of a sequence and a distinct bag (multiset) of pattern tokens.

    Each bag is joined to the sequences that contain its rarest token. If too many bags share that
    token, the join key is extended to the two rarest, and so on. The work per sequence therefore
    scales with the bags it nearly matches, not the pattern count, even for a small vocabulary.
    """
    frequencies = token_counts.groupBy("token").agg(F.count("*").alias("supply"))
    signature_matches = col("wanted_bits").bitwiseAND(bitwise_not("held_bits")) == 0
    candidates = reduce(
        DataFrame.unionByName,
        _candidates_by_depth(
            token_counts, _token_bags_by_rarity(patterns, frequencies)
        ),
    )
    return candidates.filter(signature_matches).select(
        "seq_id", "pattern_id", "copies", "demands"
    )


def _candidates_by_depth(
    token_counts: DataFrame, bags: DataFrame
) -> Iterator[DataFrame]:
    """Yield candidate pairs per depth, joined on ``key``, the hash of that many rarest tokens."""
    bags = bags.withColumn("key", lit(0))
    probes = token_counts.withColumn("key", lit(0))
    for depth in count(1):
        bags = checkpoint(
            bags.withColumn("key", xxhash64("key", col("demands")[depth - 1].token))
        )
        probes = probes.select(
            "seq_id", "held_bits", xxhash64("key", "token").alias("key")
        )
        has_more = size("demands") > depth
        bag_counts = (
            bags.filter(has_more).groupBy("key").agg(F.count("*").alias("bags"))
        )
        hot_keys, stats = checkpoint_with_aggregates(
            bag_counts.filter(col("bags") > max_fan_out(token_counts.sparkSession)),
            size=F.sum(row_bytes(bag_counts)),
        )
        if not stats["size"]:
            yield probes.join(Lookup.of_stored(bags).rows, "key")
            return
        hot_keys = Lookup.of_stored(hot_keys, stats["size"]).rows
        flagged = bags.join(hot_keys, "key", "left")
        needs_longer_key = has_more & isnotnull("bags")
        yield probes.join(
            Lookup.of(flagged.filter(~needs_longer_key).drop("bags")).rows, "key"
        )
        bags = flagged.filter(needs_longer_key).drop("bags")
        hot_probes = checkpoint(
            probes.join(hot_keys, "key", "left_semi").drop("held_bits")
        )
        probes = hot_probes.join(token_counts.hint("merge"), "seq_id")


def _token_bags_by_rarity(patterns: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return distinct token bags, rarest token first. Drop bags with a token no sequence has."""
    normalized = patterns.withColumn("tokens", sort_array("tokens"))
    bags = deduplicate_with_counts(normalized, "pattern_id", "tokens")
    required_tokens = sort_array(collect_list(struct("supply", "token", "needed")))
    return (
        bags.select("pattern_id", "copies", explode("tokens").alias("token"))
        .join(frequencies, "token", "left")
        .repartition("pattern_id")
        .groupBy("pattern_id", "copies", "token", "supply")
        .agg(F.count("*").alias("needed"))
        .groupBy("pattern_id", "copies")
        .agg(required_tokens.alias("demands"), _signature().alias("wanted_bits"))
        .filter(col("demands")[0].supply.isNotNull())
    )


def _signature() -> Column:
    """Aggregate tokens into a 64-bit mask, one bit each. A missing bit implies a missing token."""
    return bit_or(single_bit_mask(F.hash("token")))
