"""Persisted transition-match results that are updated incrementally as edits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from seqsieve.jobs.edited_lines import VersionedLineTable
from seqsieve.operators.edits import new_revisions, revision_schema, initial_revisions
from seqsieve.operators.rows import with_tokens
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.runtime import checkpoint
from seqsieve.sources.versioned import VersionedTable


class IncrementalPatternMatcher:
    """Maintain hit counts for fixed ``sequences`` against a changing pattern list.

    An update matches only the added and removed patterns, weighted +1 and -1 respectively, and
    rewrites only the sequences whose count changed.
    """

    def __init__(self, spark: SparkSession, path: str, sequences: DataFrame):
        self._sequences = with_tokens(sequences).select("seq_id", "tokens")
        self._patterns = VersionedLineTable(spark, f"{path}/patterns", "pattern_id")
        self._hits = VersionedTable(
            spark, f"{path}/hits", "seq_id bigint, hits bigint", ["seq_id"]
        )

    def create(self, patterns: DataFrame) -> None:
        """Write the initial pattern list and its hit counts as version 0."""
        self._patterns.create(patterns)
        self._hits.replace(
            TransitionMatcher(with_tokens(patterns)).hits(self._sequences), 0
        )

    def apply(self, edits: DataFrame) -> None:
        """Merge ``edits`` into the pattern list and update the hit counts to the new version.

        If an earlier call was interrupted between the two steps, its changes are applied as well.
        """
        self._hits.require_written()
        self._patterns.merge(edits)
        hit_deltas = (
            TransitionMatcher(self._net_changes(self._hits.version))
            .hits(self._sequences)
            .filter(col("hits") != 0)
            .select("seq_id", col("hits").alias("move"))
        )
        updated = self._hits.read().join(hit_deltas, "seq_id")
        self._hits.upsert(
            updated.withColumn("hits", col("hits") + col("move")),
            self._patterns.version,
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return ``seq_id, hits, matched`` at version ``as_of`` (the latest by default)."""
        return self._hits.read(as_of).withColumn("matched", col("hits") > 0)

    def _net_changes(self, since_version: int) -> DataFrame:
        previous = self._patterns.read(as_of=since_version).withColumn(
            "weight", lit(-1)
        )
        current = self._patterns.read().withColumn("weight", lit(1))
        changes = (
            previous.unionByName(current)
            .join(
                self._patterns.keys_changed_after(since_version),
                "pattern_id",
                "left_semi",
            )
            .groupBy("line")
            .agg(F.sum("weight").alias("weight"))
            .filter(col("weight") != 0)
            .withColumn("pattern_id", monotonically_increasing_id())
        )
        return with_tokens(checkpoint(changes))


class IncrementalSequenceMatcher:
    """Maintain match flags for changing sequences against a fixed pattern list."""

    def __init__(self, spark: SparkSession, path: str, patterns: DataFrame):
        schema = f"{revision_schema('seq_id')}, matched boolean"
        self._table = VersionedTable(spark, path, schema, ["seq_id"])
        self._matcher = TransitionMatcher(with_tokens(patterns))

    def create(self, sequences: DataFrame) -> None:
        """Match the initial sequences and write them as version 0."""
        self._table.replace(
            self._matcher.flag(with_tokens(initial_revisions(sequences, "seq_id"))), 0
        )

    def apply(self, edits: DataFrame) -> None:
        """Rematch only the sequences changed by ``edits``, and upsert or delete their rows."""
        self._table.require_written()
        revisions = new_revisions(self._table.read(), edits, "seq_id")
        self._table.upsert(
            self._matcher.flag(with_tokens(revisions)), self._table.version + 1
        )

    def read(self) -> DataFrame:
        """Return ``seq_id, line, matched`` for every non-deleted sequence."""
        return (
            self._table.read()
            .filter(~col("deleted"))
            .select("seq_id", "line", "matched")
        )
