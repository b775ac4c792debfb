"""Versioned Parquet tables that jobs can update safely without a table format.

Every write is a versioned commit. Writes are idempotent: repeating a version is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from seqsieve.operators.joins import Lookup
from seqsieve.sources.commits import (
    INCREMENT,
    SUCCESS_MARKER_OPTIONS,
    SNAPSHOT,
    Commit,
    iter_commit_attempts,
    latest_version,
    iter_live_commits,
    new_commit_path,
)
from seqsieve.sources.files import stored_bytes

# Maximum number of increments a read has to merge. At this limit, the next write compacts them.
MAX_INCREMENTS = 16
# Compaction rewrites the snapshot only once the increments reach this fraction of its size.
COMPACTION_RATIO = 0.5


class VersionedTable:
    """A merge-on-read table stored as a snapshot plus subsequent increments.

    Amortized write cost scales with the size of the change. With ``keys``, an increment replaces
    all earlier rows for the keys it contains; otherwise it is appended. ``arrange`` partitions and
    sorts the rows before each write.

    Set ``many_per_key`` if a key has many rows. Reads then check the size of the changed key set
    and broadcast it if it is small enough, to avoid shuffling the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
        many_per_key: bool = False,
    ):
        self._many_per_key = many_per_key
        self._arrange = arrange
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first write."""
        return latest_version(self._spark, self._path)

    def require_written(self) -> None:
        """Raise ``FileNotFoundError`` if the table has no committed version."""
        if self.version < 0:
            raise FileNotFoundError(f"no table has been created at {self._path}")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of`` (default: latest)."""
        snapshots, increments = self._live_commits(as_of)
        if not increments:
            return self._scan(snapshots).select(*self._columns)
        changes = self._scan(increments)
        latest = self._newest(changes) if len(increments) > 1 else changes
        return self._applied(snapshots, changes, latest).select(*self._columns)

    def keys_written_after(self, version: int) -> DataFrame:
        """Return the keys that may have changed after ``version``, possibly with duplicates."""
        newer_commits = [
            c for c in iter_live_commits(self._spark, self._path) if c.version > version
        ]
        return (
            self._scan(newer_commits)
            .filter(col("_version") > version)
            .select(*self._keys)
        )

    def superseded_paths(self) -> list[str]:
        """List directories the current version no longer uses, for a retention policy to expire."""
        live_commits = list(iter_live_commits(self._spark, self._path))
        attempts = iter_commit_attempts(self._spark, self._path) if live_commits else []
        return [
            c.path
            for c in attempts
            if c.version <= live_commits[0].version and c not in live_commits
        ]

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        if version > self.version:
            self._write(self._stamped(df, version, removed=False), version, SNAPSHOT)

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` to a table without keys."""
        self.upsert(df, version)

    def upsert(
        self, df: DataFrame, version: int, removed: Column | bool = False
    ) -> None:
        """Upsert ``df`` by key. Rows where ``removed`` is true are tombstones for their key."""
        if version <= self.version:
            return
        changes = self._stamped(df, version, removed)
        snapshots, increments = self._live_commits(None)
        if len(increments) < MAX_INCREMENTS:
            self._write(changes, version, INCREMENT)
            return
        sizes = [stored_bytes(self._spark, commit.path) for commit in increments]
        if sum(sizes) >= COMPACTION_RATIO * sum(
            stored_bytes(self._spark, c.path) for c in snapshots
        ):
            changes = changes.unionByName(self._scan(increments))
            self._write(
                self._applied(snapshots, changes, self._newest(changes)),
                version,
                SNAPSHOT,
            )
        else:
            # Size-tiered compaction: merge an older increment only once the newer ones total at
            # least its size, so each row is rewritten a logarithmic number of times.
            merge_count = (
                max(
                    n
                    for n in range(1, len(sizes))
                    if n == 1 or sizes[n] <= sum(sizes[:n])
                )
                + 1
            )
            merged = self._newest(
                changes.unionByName(self._scan(increments[:merge_count]))
            )
            self._write(merged, version, INCREMENT, increments[merge_count - 1].since)

    def _stamped(
        self, df: DataFrame, version: int, removed: Column | bool
    ) -> DataFrame:
        version_col = lit(version).cast("long").alias("_version")
        return df.select(*self._columns, version_col, lit(removed).alias("_removed"))

    def _newest(self, changes: DataFrame) -> DataFrame:
        if not self._keys:
            return changes
        max_version = F.max("_version").over(Window.partitionBy(*self._keys))
        return (
            changes.withColumn("_newest", max_version)
            .filter("_version = _newest")
            .drop("_newest")
        )

    def _applied(
        self, snapshots: list[Commit], changes: DataFrame, latest: DataFrame
    ) -> DataFrame:
        unchanged = self._scan(snapshots)
        if self._keys:
            changed_keys = changes.select(*self._keys)
            if self._many_per_key:
                changed_keys = Lookup.of_stored(changed_keys.distinct()).rows
            unchanged = unchanged.join(changed_keys, self._keys, "left_anti")
        return latest.filter("NOT _removed").unionByName(unchanged)

    def _write(
        self, df: DataFrame, version: int, kind: str, since: int | None = None
    ) -> None:
        commit_dir = new_commit_path(self._path, version, kind, since)
        self._arrange(df).write.options(**SUCCESS_MARKER_OPTIONS).parquet(commit_dir)

    def _live_commits(self, as_of: int | None) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot, if any, and the subsequent increments, newest first."""
        commits = list(iter_live_commits(self._spark, self._path, as_of))
        return tuple(
            [c for c in commits if c.kind == kind] for kind in (SNAPSHOT, INCREMENT)
        )

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = f"{self._schema}, _version bigint, _removed boolean"
        if not commits:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that Catalyst recognizes as an empty relation."""
    null_struct = lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)
