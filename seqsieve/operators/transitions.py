"""Matching by shared transitions.

The *cocount* of a sequence and a pattern is the dot product of their per-topic occurrence counts.
The pattern matches when the cocount is at least ``max(1, tokens - 1)``. Every exact token run
matches; non-contiguous or repeated transitions can also match.
"""

from __future__ import annotations

import math
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from seqsieve.functions.topics import SINGLETON_MARKER, TOPIC_COLUMNS, sequence_topics
from seqsieve.operators.inline_list import InlineList
from seqsieve.operators.joins import Lookup, fits_broadcast, row_bytes
from seqsieve.operators.postings import (
    PATTERN_TOPIC_COLUMNS,
    Strategy,
    cocounts,
    counted_pattern_postings,
    counted_postings,
    postings,
    topic_join_condition,
    shuffled_topic_join,
)
from seqsieve.operators.prefix_index import PrefixIndex
from seqsieve.operators.rows import (
    repartition_by_row_count,
    deduplicate_with_counts,
    task_count,
    with_flags,
    with_hits,
    with_column_evaluated_once,
)
from seqsieve.operators.signatures import (
    may_match,
    with_pattern_signature,
    with_signature,
)
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates

# A topic is hot when its row count on the broadcast side exceeds this limit. A shuffle join
# concentrates a topic's pairs in a few tasks, so it allows only a fraction of the limit.
FAN_OUT_SETTING = "spark.seqsieve.maxTopicFanOut"
DEFAULT_FAN_OUT = 128
SHUFFLED_FAN_OUT_RATIO = 1 / 8


def max_fan_out(spark: SparkSession) -> int:
    """Return the maximum number of patterns a sequence may join to through one join key."""
    return int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT)))


class TransitionMatcher:
    """Profiles a pattern list once and matches it against any number of sequence tables.

    The statistics select among three execution paths that give the same results:

    * a short list is inlined into the plan, and the sequences are not shuffled at all;
    * a longer list is joined on topics, with candidate pairs pruned by signature;
    * patterns in a longer list that have a *hot* topic use a :class:`PrefixIndex` instead.

    Patterns may have a ``weight`` column, which is added to ``hits`` instead of 1.
    """

    def __init__(
        self,
        patterns: DataFrame,
        strategy: Strategy | str = Strategy.BROADCAST_PATTERNS,
        marker: str = SINGLETON_MARKER,
    ):
        weight = (col("weight") if "weight" in patterns.columns else lit(1)).cast(
            "long"
        )
        self._patterns = patterns.select("pattern_id", "tokens", weight.alias("weight"))
        self._strategy = Strategy(strategy)
        self._marker = marker
        self._fan_out = max_fan_out(patterns.sparkSession)
        self._indexes: dict[bool, PrefixIndex] = {}

    @property
    def is_inlined(self) -> bool:
        """Whether matching is a row-level expression, which also works on streaming input."""
        return self._inline is not None

    def flag(self, sequences: DataFrame, name: str = "matched") -> DataFrame:
        """Add a boolean column indicating whether any pattern matches each sequence."""
        return with_flags(sequences, {name: self.evidence(sequences)})

    def evidence(self, sequences: DataFrame) -> Column | DataFrame:
        """Return a row-level predicate for an inlined list, otherwise a DataFrame of matches."""
        if self._inline:
            return self._inline.any_matches(col("tokens"))
        return self._match_sequences(sequences, fold=True)

    def hits(self, sequences: DataFrame) -> DataFrame:
        """Add ``hits`` (the weighted count of matching patterns) and ``first_pattern_id``."""
        if self._inline:
            with_matches = with_column_evaluated_once(
                sequences, "_matches", self._inline.matches(col("tokens"))
            )
            hits = aggregate(
                "_matches.weight", lit(0).cast("long"), lambda acc, x: acc + x
            )
            first_id = get("_matches.pattern_id", 0)
            return with_matches.withColumns(
                {"hits": hits, "first_pattern_id": first_id}
            ).drop("_matches")
        return with_hits(
            sequences, self._match_sequences(sequences, fold=True), "weight"
        )

    def pairs(self, sequences: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``seq_id``, the sequence's ``extra_cols`` and ``pattern_id`` for every match."""
        if self._inline:
            ids = self._inline.matches(col("tokens")).pattern_id
            return sequences.select(
                "seq_id", *extra_cols, explode(ids).alias("pattern_id")
            )
        pairs = self._match_sequences(sequences, fold=False)
        if extra_cols:
            pairs = pairs.join(sequences.select("seq_id", *extra_cols), "seq_id")
        return pairs.select("seq_id", *extra_cols, "pattern_id")

    def match_postings(self, seq_postings: DataFrame, fold: bool = True) -> DataFrame:
        """Match ``seq_id, from_token, to_token`` rows and return ``seq_id, pattern_id, weight``.

        Use this for sequences too long to fit in one row. With ``fold``, one output row may
        represent several patterns.
        """
        # Repartition so a join back to the sequences does not inherit tasks sized for pairs alone.
        return self._match_by_crowding(seq_postings, fold).repartition("seq_id")

    def _match_by_crowding(self, seq_postings: DataFrame, fold: bool) -> DataFrame:
        regular_postings, hot_postings = self._by_crowding
        matches = self._join(seq_postings, self._folded if fold else regular_postings)
        if hot_postings is None:
            return matches
        if fold not in self._indexes:
            self._indexes[fold] = PrefixIndex(hot_postings, fold)
        return matches.unionByName(self._indexes[fold].matches(seq_postings))

    def _join(self, seq_postings: DataFrame, pattern_postings: DataFrame) -> DataFrame:
        has_signature = "signature" in seq_postings.columns
        stats = self._profile
        is_candidate = may_match() if has_signature else lit(True)
        if self._broadcasts_patterns:
            return _matched_pairs(
                seq_postings.join(
                    broadcast(pattern_postings), topic_join_condition() & is_candidate
                )
            )
        joined = shuffled_topic_join(
            seq_postings, pattern_postings, stats.rows, stats.topics, has_signature
        )
        return _matched_pairs(joined.filter(is_candidate))

    def _match_sequences(self, sequences: DataFrame, fold: bool) -> DataFrame:
        topics = sequence_topics(col("tokens"), self._marker)
        seqs_with_signature = with_signature(sequences.select("seq_id", "tokens"))
        seq_postings = postings(
            seqs_with_signature, topics, "seq_id", "signature"
        ).drop("pos")
        if self._strategy is not Strategy.BROADCAST_SEQUENCES:
            return self.match_postings(seq_postings, fold)

        seq_topic_counts = counted_postings(sequences, topics, "seq_id")
        stats = _PostingStats.of(seq_topic_counts, TOPIC_COLUMNS)
        if not fits_broadcast(sequences.sparkSession, stats.size):
            return self.match_postings(seq_postings, fold)
        if stats.fan_out > self._fan_out:
            candidate_postings = self._wanted.join(
                broadcast(seq_topic_counts), topic_join_condition(), "left_semi"
            )
            return PrefixIndex(candidate_postings, fold).matches(seq_postings)
        joined = self._wanted.join(broadcast(seq_topic_counts), topic_join_condition())
        topic_cocount = col("pattern_postings") * col("occurrences")
        return _matched_pairs(joined.withColumn("pattern_postings", topic_cocount))

    @cached_property
    def _inline(self) -> InlineList | None:
        if self._strategy is not Strategy.BROADCAST_PATTERNS:
            return None
        return InlineList.if_short(self._patterns, self._marker)

    @cached_property
    def _wanted(self) -> DataFrame:
        patterns = with_pattern_signature(self._patterns, self._marker)
        return counted_pattern_postings(
            patterns, "weight", "pattern_signature", marker=self._marker
        )

    @cached_property
    def _stored(self) -> DataFrame:
        return checkpoint(self._wanted)

    @cached_property
    def _profile(self) -> _PostingStats:
        return _PostingStats.of(self._stored, PATTERN_TOPIC_COLUMNS)

    @cached_property
    def _broadcasts_patterns(self) -> bool:
        can_broadcast = fits_broadcast(self._patterns.sparkSession, self._profile.size)
        return can_broadcast and self._strategy is not Strategy.SHUFFLE

    @property
    def _pattern_fan_out(self) -> int:
        ratio = 1 if self._broadcasts_patterns else SHUFFLED_FAN_OUT_RATIO
        return math.ceil(self._fan_out * ratio)

    @cached_property
    def _by_crowding(self) -> tuple[DataFrame, DataFrame | None]:
        """Postings of patterns without a hot topic, and of those with one (``None`` if absent)."""
        if self._profile.fan_out <= self._pattern_fan_out:
            return self._stored, None
        return self._split(self._stored, self._pattern_fan_out)

    @cached_property
    def _folded(self) -> DataFrame:
        """Postings for the topic join, with large groups of identical patterns deduplicated.

        Such a group gives its topics a high fan-out, so only patterns with such topics are shuffled.
        """
        regular_postings = self._by_crowding[0]
        threshold = math.ceil(self._fan_out * SHUFFLED_FAN_OUT_RATIO)
        if min(self._profile.fan_out, self._pattern_fan_out) <= threshold:
            return regular_postings
        low_fan_out, high_fan_out = self._split(regular_postings, threshold)
        num_partitions = task_count(high_fan_out.sparkSession, self._profile.rows)
        return low_fan_out.unionByName(
            checkpoint(
                _deduplicate_patterns(
                    high_fan_out.repartition(num_partitions, "pattern_id")
                )
            )
        )

    def _split(
        self, pattern_postings: DataFrame, threshold: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split postings into patterns with no topic fan-out above ``threshold``, and the rest."""
        hot_topic_stats = self._profile.per_topic.filter(col("fan_out") > threshold)
        hot_topics = Lookup.of(
            hot_topic_stats.select("topic_hash", lit(True).alias("busy"))
        ).rows
        tagged = pattern_postings.join(
            hot_topics, xxhash64(*PATTERN_TOPIC_COLUMNS) == col("topic_hash"), "left"
        )
        hot_ids = Lookup.of(
            tagged.filter("busy").selectExpr("pattern_id AS busy_id", "busy").distinct()
        )
        if hot_ids.is_broadcast:
            flagged = pattern_postings.join(
                hot_ids.rows, col("pattern_id").eqNullSafe(col("busy_id")), "left"
            )
        else:
            num_partitions = task_count(
                pattern_postings.sparkSession, self._profile.rows
            )
            has_hot_topic = F.max("busy").over(Window.partitionBy("pattern_id"))
            partitioned = tagged.drop("topic_hash").repartition(
                num_partitions, "pattern_id"
            )
            flagged = checkpoint(partitioned.withColumn("busy", has_hot_topic))
        flagged = flagged.select(*pattern_postings.columns, "busy")
        return flagged.filter("busy IS NULL").drop("busy"), flagged.filter("busy").drop(
            "busy"
        )


class _PostingStats(NamedTuple):
    """Statistics for one side's counted postings: bytes, rows, topics and maximum rows per topic.

    ``per_topic`` is the checkpointed table these are aggregated from.
    """

    size: int
    rows: int
    topics: int
    fan_out: int
    per_topic: DataFrame

    @classmethod
    def of(cls, posting_counts: DataFrame, topic_cols: list[str]) -> _PostingStats:
        per_topic, totals = checkpoint_with_aggregates(
            _per_topic_stats(posting_counts, topic_cols),
            size=F.sum("size"),
            rows=F.sum("fan_out"),
            topics=count("*"),
            fan_out=F.max("fan_out"),
        )
        return cls(per_topic=per_topic, **totals)


def _deduplicate_patterns(pattern_postings: DataFrame) -> DataFrame:
    """Merge patterns with identical postings, keeping the smallest id and the total weight."""
    posting = struct(*pattern_postings.drop("pattern_id").columns)
    per_pattern = pattern_postings.groupBy("pattern_id").agg(
        sort_array(collect_list(posting)).alias("content")
    )
    return (
        deduplicate_with_counts(per_pattern, "pattern_id", "content")
        .select("pattern_id", "copies", inline("content"))
        .withColumn("weight", col("weight") * col("copies"))
        .drop("copies")
    )


def _per_topic_stats(posting_counts: DataFrame, topic_cols: list[str]) -> DataFrame:
    return posting_counts.groupBy(xxhash64(*topic_cols).alias("topic_hash")).agg(
        F.sum(row_bytes(posting_counts)).alias("size"), count("*").alias("fan_out")
    )


def _matched_pairs(joined: DataFrame) -> DataFrame:
    shared_postings = joined.select(
        "seq_id", "pattern_id", "pattern_len", "weight", "pattern_postings"
    )
    pairs = cocounts(repartition_by_row_count(shared_postings, "seq_id"), "weight")
    return pairs.filter("matched").select("seq_id", "pattern_id", "weight")
