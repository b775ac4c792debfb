"""A persisted inverted index from topics to sequences, for matching without reading the lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, xxhash64

from seqsieve.functions.numbers import pushdown_isin
from seqsieve.functions.topics import TOPIC_COLUMNS, sequence_topics
from seqsieve.jobs.edited_lines import VersionedLineTable
from seqsieve.operators.postings import (
    PATTERN_TOPIC_COLUMNS,
    cocounts,
    counted_pattern_postings,
    join_topics,
    marked_postings,
    topic_totals,
)
from seqsieve.operators.rows import (
    deduplicate_with_counts,
    expand_to_duplicates,
    with_tokens,
)
from seqsieve.runtime import checkpoint
from seqsieve.sources.versioned import VersionedTable

POSTINGS_SCHEMA = "topic_hash bigint, from_token string, to_token string, seq_id bigint, is_first boolean"
# Lookups with at most this many distinct topics push them down as filters on the Parquet scan.
MAX_PUSHDOWN_TOPICS = 8192
# More topics in one filter would exceed the codegen method size limit.
TOPICS_PER_SCAN = 1024


class TopicIndex:
    """One posting per topic occurrence, clustered by topic so lookups skip files and pages."""

    def __init__(self, spark: SparkSession, path: str):
        self._postings = VersionedTable(
            spark,
            f"{path}/postings",
            POSTINGS_SCHEMA,
            ["seq_id"],
            arrange=_cluster_by_topic,
            many_per_key=True,
        )
        self._edited = VersionedLineTable(spark, f"{path}/edited", "seq_id")

    def create(self, sequences: DataFrame) -> None:
        """Build the index for ``sequences``. No-op if it already exists."""
        self._postings.replace(_build_postings(with_tokens(sequences)), 0)

    def apply(self, edits: DataFrame) -> None:
        """Replace or delete the postings of the sequences changed by ``edits``."""
        self._postings.require_written()
        self._edited.merge(edits)
        changed = self._edited.keys_changed_after(self._postings.version)
        lines = self._edited.read().join(changed, "seq_id", "left_semi")
        updates = _build_postings(with_tokens(lines)).unionByName(
            changed, allowMissingColumns=True
        )
        self._postings.upsert(
            updates, self._edited.version, removed=col("topic_hash").isNull()
        )

    def topics(self) -> DataFrame:
        """Return each topic's posting count, distinct sequence count and min/max ``seq_id``."""
        return topic_totals(
            self._postings.read(),
            F.min("seq_id").alias("min_seq_id"),
            F.max("seq_id").alias("max_seq_id"),
        )

    def lookup(self, patterns: DataFrame) -> DataFrame:
        """Return each pattern's candidate count, match count and lowest matching ``seq_id``.

        A candidate is a sequence that shares at least one topic with the pattern.
        """
        self._postings.require_written()
        patterns = with_tokens(patterns)
        distinct_patterns = checkpoint(
            deduplicate_with_counts(patterns, "pattern_id", "tokens")
        )
        pattern_postings = counted_pattern_postings(distinct_patterns)
        seq_postings = self._postings.read()
        hashes = (
            pattern_postings.select(xxhash64(*PATTERN_TOPIC_COLUMNS))
            .distinct()
            .take(MAX_PUSHDOWN_TOPICS + 1)
        )
        if len(hashes) <= MAX_PUSHDOWN_TOPICS:
            seq_postings = _filter_by_topic_hashes(
                seq_postings, sorted(row[0] for row in hashes)
            )
        match_stats = (
            cocounts(join_topics(seq_postings, pattern_postings))
            .groupBy("pattern_id")
            .agg(
                count("*").alias("candidate_count"),
                count_if("matched").alias("matched_count"),
                F.min(when(col("matched"), col("seq_id"))).alias("first_seq_id"),
            )
        )
        return (
            expand_to_duplicates(patterns, distinct_patterns, match_stats)
            .select(*match_stats.columns)
            .fillna(0, ["candidate_count", "matched_count"])
        )


def _build_postings(sequences: DataFrame) -> DataFrame:
    postings = marked_postings(sequences, sequence_topics(col("tokens")), "seq_id")
    return postings.withColumn("topic_hash", xxhash64(*TOPIC_COLUMNS))


def _cluster_by_topic(rows: DataFrame) -> DataFrame:
    """Range-partition and sort by topic hash. Hot topics are split across files by ``seq_id``."""
    # Hashes do not compress, so drop them before the shuffle and recompute them afterwards.
    topic_hash = xxhash64(*TOPIC_COLUMNS)
    partitioned = rows.drop("topic_hash").repartitionByRange(topic_hash, "seq_id")
    hashed = partitioned.withColumn("topic_hash", topic_hash).select(*rows.columns)
    return hashed.sortWithinPartitions("topic_hash", "seq_id")


def _filter_by_topic_hashes(postings: DataFrame, hashes: list[int]) -> DataFrame:
    offsets = range(0, max(len(hashes), 1), TOPICS_PER_SCAN)
    predicates = (
        pushdown_isin("topic_hash", hashes[i : i + TOPICS_PER_SCAN]) for i in offsets
    )
    return reduce(DataFrame.union, map(postings.where, predicates))
