"""Exact multi-pattern search implemented as two equi-joins.

Needles (search patterns) and bodies (searched values) are token arrays or byte strings. Needles are
bucketed by length into *tiers*, and each is indexed by a few of its short windows, or *anchors*.

1. Candidate generation: join body windows with the anchors. A hit gives only a candidate start
   position and length, so an anchor shared by a million needles is still one row.
2. Verification: join the candidate slices with the full needles.

A body is never paired with a needle it does not contain, and the work per body is independent of
the number of needles. Short needles skip the first join when there are too many to broadcast.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from seqsieve.functions.arrays import integers, json_literal, window
from seqsieve.operators.joins import (
    Lookup,
    fits_broadcast,
    hashed_equal,
    rejoin_sequences,
    row_bytes,
)
from seqsieve.operators.key_filter import KeyFilter
from seqsieve.operators.rows import sample_sequences
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates

ANCHOR_ROW_BYTES = 96
MAX_ANCHOR_WIDTH = 64
MAX_SHORT_NEEDLE = 7
SAMPLE_STEP = 32
STRIDE_DIVISOR = 4
TIER_BITS = 5
TIERS_TYPE = (
    "array<struct<number:bigint,shortest:int,longest:int,width:int,stride:int>>"
)


class Tier(NamedTuple):
    """A bucket of similar-length needles that share an anchor ``width``.

    Each needle is indexed by its first ``stride`` windows, so only every ``stride``-th window of
    a body needs to be probed: exactly one of those is an anchor of each occurrence.
    """

    number: int
    shortest: int
    longest: int
    width: int
    stride: int


class SequenceUnit(NamedTuple):
    """The element type of bodies and needles. ``tier_floors`` holds each tier's minimum length."""

    length: Callable[[Column], Column]
    window: Callable[[Column, Column, Column], Column]
    tier_floors: tuple[int, ...]

    def tiers_for(self, lengths: Iterable[int]) -> list[Tier]:
        tiers = []
        for number, group in groupby(
            sorted(lengths), lambda n: bisect_right(self.tier_floors, n)
        ):
            tier_lengths = list(group)
            stride = max(1, tier_lengths[0] // STRIDE_DIVISOR)
            width = min(tier_lengths[0] - stride + 1, MAX_ANCHOR_WIDTH)
            tiers.append(Tier(number, tier_lengths[0], tier_lengths[-1], width, stride))
        return tiers


def _byte_window(text: Column, start: Column, length: Column) -> Column:
    return substring(text, start + 1, length)


TOKENS = SequenceUnit(F.size, window, (1, *(2 * 4**power for power in range(15))))
BYTES = SequenceUnit(
    F.length, _byte_window, (1, 2, 4, 8, *(16 * 4**power for power in range(14)))
)


class NeedleIndex:
    """A checkpointed search index over a DataFrame with a ``needle`` column.

    If the full index is too large to broadcast, its small tiers are still broadcast. These include
    the shortest needles, which are few but very frequent and would be hot keys in a shuffle.
    """

    def __init__(self, needles: DataFrame, unit: SequenceUnit):
        length = unit.length(col("needle"))
        size = _indexed_bytes(needles, unit)
        self.needles, stats = checkpoint_with_aggregates(
            needles.filter(length > 0), lengths=collect_set(length), size=size
        )
        self.longest: int = max(stats["lengths"], default=0)
        tiers = unit.tiers_for(stats["lengths"])
        if not tiers or fits_broadcast(needles.sparkSession, stats["size"]):
            self._groups = [_TierGroup(self.needles, unit, tiers, stats["size"])]
        else:
            size_by_length = dict(self.needles.groupBy(length).agg(size).collect())
            self._groups = _group_tiers_by_size(
                self.needles, unit, tiers, size_by_length
            )

    def search(self, bodies: DataFrame, keep_body: bool = False) -> DataFrame:
        """Find all occurrences in ``bodies`` (``seq_id``, ``body``), including overlapping ones.

        The result has the columns of both inputs, plus ``start_pos`` and ``needle_len``. Set
        ``keep_body`` to retain ``body``, or if ``bodies`` has other large columns.
        """
        matches = (group.search(bodies, keep_body) for group in self._groups)
        return reduce(DataFrame.unionByName, matches)


def _indexed_bytes(needles: DataFrame, unit: SequenceUnit) -> Column:
    """Return an aggregate estimating the broadcast size in bytes of needles and their anchors."""
    num_anchors = floor(unit.length(col("needle")) / STRIDE_DIVISOR) + 1
    return F.sum(row_bytes(needles) + num_anchors * ANCHOR_ROW_BYTES)


def _group_tiers_by_size(
    needles: DataFrame,
    unit: SequenceUnit,
    tiers: list[Tier],
    size_by_length: dict[int, int],
) -> list[_TierGroup | _ShortGroup]:
    """Group the smallest tiers into one broadcast and split the rest by needle length."""

    def total_bytes(*selected_tiers: Tier) -> int:
        return sum(
            size
            for length, size in size_by_length.items()
            if any(tier.shortest <= length <= tier.longest for tier in selected_tiers)
        )

    broadcast_tiers = []
    short_tiers = []
    long_tiers = []
    for tier in sorted(tiers, key=total_bytes):
        if fits_broadcast(needles.sparkSession, total_bytes(*broadcast_tiers, tier)):
            broadcast_tiers.append(tier)
        else:
            (short_tiers if tier.longest <= MAX_SHORT_NEEDLE else long_tiers).append(
                tier
            )
    groups = [
        _TierGroup(needles, unit, group, total_bytes(*group))
        for group in (broadcast_tiers, long_tiers)
        if group
    ]
    lengths = [
        n
        for tier in short_tiers
        for n in size_by_length
        if tier.shortest <= n <= tier.longest
    ]
    return (
        [*groups, _ShortGroup(needles, unit, sorted(lengths))]
        if short_tiers
        else groups
    )


class _ShortGroup:
    """Single-join search for needles of a few short ``lengths``, too numerous to broadcast.

    With this many needles, nearly every narrow window would match a prefix. Each full needle is
    therefore its own anchor, and body slices are prefiltered on needle hashes before the shuffle.

    Occurrences of frequent needles scale with bodies times needles, so the most frequent needles
    in a sample of the bodies are broadcast and only the rest are shuffled.
    """

    def __init__(self, needles: DataFrame, unit: SequenceUnit, lengths: list[int]):
        self._unit = unit
        self._lengths = lengths
        short_needles = needles.filter(unit.length(col("needle")).isin(lengths))
        self._needles = short_needles.withColumn("anchor", xxhash64("needle"))
        self._filter = KeyFilter(self._needles, col("anchor"), short_needles.count())

    def search(self, bodies: DataFrame, keep_body: bool) -> DataFrame:
        hot_needles, size = self._commonest(bodies)
        if not size:
            return self._shuffled(self._probes(bodies), bodies, keep_body)
        # Use an outer join: Catalyst would push an anti-join below the filter, onto every slice.
        hot_keys = broadcast(
            hot_needles.select("anchor", lit(True).alias("_common")).distinct()
        )
        probes = self._probes(bodies).join(hot_keys, "anchor", "left")
        shuffled_matches = self._shuffled(
            probes.filter("_common IS NULL").drop("_common"), bodies, keep_body
        )
        tiers = self._unit.tiers_for(self._lengths)
        broadcast_group = _TierGroup(
            hot_needles.drop("anchor"), self._unit, tiers, size
        )
        return shuffled_matches.unionByName(broadcast_group.search(bodies, keep_body))

    def _commonest(self, bodies: DataFrame) -> tuple[DataFrame | None, int]:
        """Return the most frequent needles that fit in a broadcast, and their size in bytes.

        Only needles occurring more than once in a sample of ``bodies`` are considered.
        """
        spark = bodies.sparkSession
        if not fits_broadcast(spark, ANCHOR_ROW_BYTES):
            return None, 0
        anchor_counts = (
            self._probes(sample_sequences(bodies, SAMPLE_STEP))
            .groupBy("anchor")
            .count()
        )
        ranks = anchor_counts.filter("count > 1").select(
            "anchor", floor(log2("count")).alias("_rank")
        )
        ranked = checkpoint(self._needles.join(Lookup.of(ranks).rows, "anchor"))
        sizes = (
            ranked.groupBy("_rank")
            .agg(_indexed_bytes(self._needles, self._unit))
            .collect()
        )
        hot_needles, total_bytes = None, 0
        for rank, size in sorted(sizes, reverse=True):
            if not fits_broadcast(spark, total_bytes + size):
                break
            hot_needles = ranked.filter(col("_rank") >= rank).drop("_rank")
            total_bytes = total_bytes + size
        return hot_needles, total_bytes

    def _probes(self, bodies: DataFrame) -> DataFrame:
        body = col("body")
        length = col("needle_len")
        unit = self._unit
        body_slice = unit.window(body, col("start_pos"), length)
        with_lengths = bodies.withColumn("needle_len", explode(lit(self._lengths)))
        probes = with_lengths.withColumn(
            "start_pos", explode(integers(0, unit.length(body) - length))
        )
        return (
            self._filter.thin(probes, xxhash64(body_slice))
            .withColumn("stretch", body_slice)
            .withColumn("anchor", xxhash64("stretch"))
        )

    def _shuffled(
        self, probes: DataFrame, bodies: DataFrame, keep_body: bool
    ) -> DataFrame:
        matches = (
            probes.join(self._needles.hint("merge"), "anchor")
            .filter(col("stretch").between(col("needle"), col("needle")))
            .drop("anchor", "stretch")
        )
        return rejoin_sequences(matches, bodies) if keep_body else matches.drop("body")


class _TierGroup:
    """Two-join search for a group of tiers whose needles and anchors fit in ``size`` bytes."""

    def __init__(
        self, needles: DataFrame, unit: SequenceUnit, tiers: list[Tier], size: int
    ):
        self._unit = unit
        self._tiers = json_literal([tier._asdict() for tier in tiers], TIERS_TYPE)
        tiered = (
            needles.withColumn("tier", explode(self._tiers))
            .withColumn("needle_len", unit.length(col("needle")))
            .filter("needle_len BETWEEN tier.shortest AND tier.longest")
        )
        # ``shapes`` holds each anchor's distinct (offset in needle, needle length) pairs.
        anchors = (
            tiered.withColumn("lead", explode(integers(0, col("tier.stride") - 1)))
            .groupBy(self._anchor(col("needle"), col("lead")).alias("anchor"))
            .agg(collect_set(struct("lead", "needle_len")).alias("shapes"))
        )
        self._anchors = Lookup.of(anchors, at_most=size)
        if not self._anchors.is_broadcast:
            stored_anchors = self._anchors.rows
            self._filter = KeyFilter(
                stored_anchors, col("anchor"), stored_anchors.count()
            )
        self._needles = Lookup.of(tiered.select(*needles.columns), at_most=size)

    def search(self, bodies: DataFrame, keep_body: bool) -> DataFrame:
        join_condition = hashed_equal(["stretch"], ["needle"])
        matches = (
            self._proposals(bodies)
            .join(self._needles.rows, join_condition)
            .drop("stretch")
        )
        if not keep_body:
            return matches.drop("body")
        if self._anchors.is_broadcast and self._needles.is_broadcast:
            return matches
        return rejoin_sequences(matches, bodies)

    def _proposals(self, bodies: DataFrame) -> DataFrame:
        """Expand ``bodies`` to one row per candidate slice (``stretch``), with start and length."""
        body = col("body")
        probe_pos = col("place")
        unit = self._unit
        probe_positions = integers(
            0, unit.length(body) - col("tier.width"), col("tier.stride")
        )
        probes = (
            bodies.withColumn("tier", explode(self._tiers))
            .withColumn("place", explode(probe_positions))
            .withColumn("anchor", self._anchor(body, probe_pos))
        )
        if self._anchors.is_broadcast:
            segment, start = body, col("start_pos")
        else:
            # Shuffle only the segment of the body that a needle in the probe's tier could span.
            segment_start = col("origin")
            probes = (
                self._filter.thin(probes, col("anchor"))
                .withColumn(
                    "origin", greatest(probe_pos + 1 - col("tier.stride"), lit(0))
                )
                .withColumn("reach", probe_pos - segment_start + col("tier.longest"))
                .withColumn("nearby", unit.window(body, segment_start, col("reach")))
            )
            segment = col("nearby")
            start = col("start_pos") - segment_start
        length = col("needle_len")
        body_slice = unit.window(segment, start, length).alias("stretch")
        return (
            probes.join(self._anchors.rows, "anchor")
            .select("*", inline("shapes"))
            .withColumn("start_pos", probe_pos - col("lead"))
            .filter((start >= 0) & (start + length <= unit.length(segment)))
            .select(*bodies.columns, "start_pos", length, body_slice)
        )

    def _anchor(self, values: Column, offset: Column) -> Column:
        # Reserve bits for the tier so that a hash collision cannot produce duplicate candidates.
        digest = xxhash64(self._unit.window(values, offset, col("tier.width")))
        tier_prefix = shiftleft("tier.number", 63 - TIER_BITS)
        return shiftrightunsigned(digest, TIER_BITS + 1).bitwiseOR(tier_prefix)
