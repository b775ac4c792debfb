"""Prefix index for applying the transition rule when many patterns share a topic.

A plain topic join pairs every sequence that has a hot topic with every pattern that has it. This
index gives the same results without generating those pairs.

Sort each pattern's topic occurrences from most to least shared, and take the running sum of their
counts in a sequence. The pattern matches if the sum reaches its threshold, and the threshold is
crossed at exactly one *prefix* of that order. This allows two optimisations:

* Patterns with the same threshold and prefix are evaluated together, so they are merged into one
  *node*. Hot topics come first, so all their patterns collapse into a few nodes.
* The sum over ``i`` occurrences reaches the threshold only if the sequence has some topic at least
  ``threshold / i`` times. A sequence without repeats thus joins a pattern only on its rarest topic.

Nodes and sequences also carry a bitmask of their topics. The masks give an upper bound on the sum,
which prunes most of the remaining candidates during the join itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from seqsieve.functions.arrays import window
from seqsieve.functions.numbers import single_bit_mask
from seqsieve.functions.topics import match_threshold
from seqsieve.operators.joins import Lookup, fits_broadcast, row_bytes
from seqsieve.operators.postings import (
    PATTERN_TOPIC_COLUMNS,
    topic_join_condition,
    shuffled_topic_join,
)
from seqsieve.operators.rows import (
    repartition_by_row_count,
    task_count,
    with_column_evaluated_once,
)
from seqsieve.operators.sized_join import sized_join
from seqsieve.runtime import checkpoint_with_aggregates

# Prefixes grow one occurrence at a time and then double, which keeps the index linear in size.
PREFIX_ENDS = [*range(8), *(2**exponent for exponent in range(3, 31))]


class PrefixIndex:
    """Index over the counted postings of weighted patterns, for matching sequence postings.

    With ``fold``, a result row may represent many patterns: it has their total ``weight`` and their
    smallest ``pattern_id``. Otherwise there is one row per matching pair.
    """

    def __init__(self, pattern_postings_df: DataFrame, fold: bool):
        patterns_per_topic = pattern_postings_df.groupBy(*PATTERN_TOPIC_COLUMNS).agg(
            count("*").alias("shared_by")
        )
        topics_with_ids = patterns_per_topic.withColumn(
            "topic_id", monotonically_increasing_id()
        )
        self._topics, stats = checkpoint_with_aggregates(
            topics_with_ids,
            postings=F.sum("shared_by"),
            **_size_aggregates(topics_with_ids),
        )
        self._topic_count = stats["rows"]
        self._topic_lookup = Lookup.of_stored(self._topics, stats["size"])
        num_partitions = task_count(pattern_postings_df.sparkSession, stats["postings"])
        postings_with_ids = pattern_postings_df.join(
            self._topic_lookup.rows, PATTERN_TOPIC_COLUMNS
        )
        nodes = _build_prefix_nodes(
            postings_with_ids.repartition(num_partitions, "pattern_id"), fold
        )
        members = _node_topics(nodes.repartition(num_partitions, "pattern_id"))
        self._members, self._member_extent = checkpoint_with_aggregates(
            members, **_size_aggregates(members)
        )

    def matches(self, seq_postings_df: DataFrame) -> DataFrame:
        """Match sequence postings against the index and return ``seq_id, pattern_id, weight``."""
        seq_topics, seq_stats = checkpoint_with_aggregates(
            self._held(seq_postings_df), rows=count("*")
        )
        candidates, candidate_stats = checkpoint_with_aggregates(
            self._candidates(seq_topics), rows=F.sum("prefix_size")
        )
        num_partitions = task_count(
            seq_postings_df.sparkSession, seq_stats["rows"] + candidate_stats["rows"]
        )
        join_keys = ["seq_id", "topic_id"]
        threshold = col("threshold")
        distinct_candidates = (
            candidates.drop("prefix_size")
            .repartition(num_partitions, "seq_id", "node_id")
            .distinct()
        )
        return (
            self._join_members(distinct_candidates, self._members, "node_id")
            .repartition(num_partitions, *join_keys)
            .join(
                seq_topics.repartition(num_partitions, *join_keys).hint("merge"),
                join_keys,
            )
            .repartition(num_partitions, "seq_id")
            .groupBy("seq_id", "node_id", "pattern_id", "weight", "threshold")
            .agg(
                F.sum(col("held") * col("in_parent")).alias("before"),
                F.sum(col("held") * col("in_prefix")).alias("reached"),
            )
            .filter((col("before") < threshold) & (col("reached") >= threshold))
            .select("seq_id", "pattern_id", "weight")
        )

    def _held(self, seq_postings_df: DataFrame) -> DataFrame:
        """Count each indexed topic per sequence, adding the sequence's max count and bitmasks."""
        if self._topic_lookup.is_broadcast:
            joined = seq_postings_df.join(
                self._topic_lookup.rows, topic_join_condition()
            )
        else:
            topic_count = self._topic_count
            joined = shuffled_topic_join(
                seq_postings_df, self._topics, rows=topic_count, topics=topic_count
            )
        occurrences = joined.select("seq_id", "topic_id")
        counts = (
            repartition_by_row_count(occurrences, "seq_id")
            .groupBy(*occurrences.columns)
            .agg(count("*").alias("held"))
        )
        bit = _topic_bit(col("topic_id"))
        seq_window = Window.partitionBy("seq_id")
        repeated_bit = when(col("held") > 1, bit).otherwise(0)
        return counts.select(
            "*",
            F.max("held").over(seq_window).alias("peak"),
            bit_or(bit).over(seq_window).alias("held_bits"),
            bit_or(repeated_bit).over(seq_window).alias("repeated_bits"),
        )

    def _candidates(self, seq_topics: DataFrame) -> DataFrame:
        """Return the sequence-node pairs that might reach the threshold, possibly with duplicates."""
        entries = self._members.filter(col("peak_needed").isNotNull())
        entries = entries.withColumn("level", _repeat_bucket(col("peak_needed")))
        probes = seq_topics.withColumn(
            "level", explode(sequence(lit(0), _repeat_bucket(col("peak"))))
        )
        return (
            self._join_members(probes, entries, "topic_id", "level")
            .filter(_may_reach_threshold())
            .select("seq_id", "node_id", "prefix_size")
        )

    def _join_members(
        self, probes: DataFrame, members: DataFrame, *join_keys: str
    ) -> DataFrame:
        if fits_broadcast(probes.sparkSession, self._member_extent["size"]):
            return probes.join(broadcast(members), list(join_keys))
        member_keys = [f"member_{key}" for key in join_keys]
        members = members.withColumnsRenamed(
            dict(zip(join_keys, member_keys, strict=True))
        )
        joined = sized_join(
            probes, list(join_keys), members, member_keys, self._member_extent["rows"]
        )
        return joined.drop(*member_keys)


def _size_aggregates(df: DataFrame) -> dict[str, Column]:
    return {"size": F.sum(row_bytes(df)), "rows": count("*")}


def _build_prefix_nodes(pattern_postings_df: DataFrame, fold: bool) -> DataFrame:
    """Build one node per pattern and prefix, or per distinct threshold and prefix with ``fold``.

    ``parent_len`` is the length of the previous prefix.
    """
    occurrences = array_repeat("topic_id", col("pattern_postings").cast("int")).alias(
        "ids"
    )
    topics_by_frequency = sort_array(
        collect_list(struct("shared_by", occurrences)), asc=False
    )
    prefix_bounds = arrays_zip(
        lit(PREFIX_ENDS[:-1]).alias("parent_len"),
        lit(PREFIX_ENDS[1:]).alias("prefix_len"),
    )
    nodes = (
        pattern_postings_df.withColumn("threshold", match_threshold(col("pattern_len")))
        .groupBy("pattern_id", "weight", "threshold")
        .agg(flatten(topics_by_frequency["ids"]).alias("topic_ids"))
        .select("*", inline(prefix_bounds))
        .filter(col("parent_len") < size("topic_ids"))
        .withColumn("prefix", window(col("topic_ids"), 0, col("prefix_len")))
    )
    if fold:
        nodes = nodes.groupBy("threshold", "parent_len", "prefix").agg(
            F.min("pattern_id").alias("pattern_id"), F.sum("weight").alias("weight")
        )
    return nodes.withColumn("node_id", struct("pattern_id", "parent_len"))


def _node_topics(nodes: DataFrame) -> DataFrame:
    """Return one row per node and topic. Topics the node adds to its parent have ``peak_needed``."""
    node_cols = [
        "node_id",
        "pattern_id",
        "weight",
        "threshold",
        "prefix_size",
        "prefix_bits",
    ]
    empty_mask = lit(0).cast("long")
    prefix_bits = aggregate(
        "prefix", empty_mask, lambda acc, topic_id: acc.bitwiseOR(_topic_bit(topic_id))
    )
    nodes = with_column_evaluated_once(
        nodes.withColumn("prefix_size", size("prefix")), "prefix_bits", prefix_bits
    )
    in_parent = col("at") < col("parent_len")
    required_count = ceil(col("threshold") / (col("at") + 1))
    return (
        nodes.select(
            *node_cols, "parent_len", posexplode("prefix").alias("at", "topic_id")
        )
        .groupBy(*node_cols, "topic_id")
        .agg(
            count_if(in_parent).alias("in_parent"),
            count("*").alias("in_prefix"),
            F.min(when(~in_parent, required_count)).alias("peak_needed"),
        )
    )


def _topic_bit(topic_id: Column) -> Column:
    return single_bit_mask(xxhash64(topic_id))


def _may_reach_threshold() -> Column:
    """Check whether the upper bound on a sequence's sum over the prefix reaches the threshold."""
    prefix_bits = col("prefix_bits")
    missing_count = bit_count(prefix_bits.bitwiseAND(bitwise_not("held_bits")))
    max_count = when(
        prefix_bits.bitwiseAND(col("repeated_bits")) != 0, col("peak")
    ).otherwise(1)
    is_reachable = (col("prefix_size") - missing_count) * max_count >= col("threshold")
    return (max_count >= col("peak_needed")) & is_reachable


def _repeat_bucket(repeat_count: Column) -> Column:
    """Bucket a repeat count by log2, so that the join key covers most of the repeat check."""
    return ceil(log2(repeat_count)).cast("int")
