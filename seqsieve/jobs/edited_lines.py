"""A persisted table of lines, maintained from a change feed of upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seqsieve.operators.edits import (
    is_valid_edit,
    new_revisions,
    revision_schema,
    initial_revisions,
)
from seqsieve.sources.versioned import VersionedTable


class VersionedLineTable:
    """A table of lines keyed by ``key``. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._key = key
        self._table = VersionedTable(spark, path, revision_schema(key), [key])

    @property
    def version(self) -> int:
        return self._table.version

    def create(self, lines: DataFrame) -> None:
        """Write the initial snapshot of the lines. No-op if it already exists."""
        self._table.replace(initial_revisions(lines, self._key), 0)

    def merge(self, edits: DataFrame) -> None:
        """Apply the valid ``edits`` that supersede stored rows. Only changed rows are written."""
        revisions = new_revisions(self._table.read(), edits, self._key)
        self._table.upsert(revisions, max(self.version, 0) + 1)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the key, ``line`` and effective ``edit_id`` of every non-deleted row."""
        active_rows = self._table.read(as_of).filter(~col("deleted"))
        return active_rows.select(self._key, "line", "edit_id")

    def keys_changed_after(self, version: int) -> DataFrame:
        """Return the keys whose rows may have changed since ``version``."""
        return self._table.keys_written_after(version).distinct()


class EditQuarantine:
    """A deduplicated table of invalid edits, retained for the producer to correct."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        schema = (
            f"edit_id bigint, {key} bigint, edit_kind string, line string, "
            "edited_at timestamp_ntz, arrived_at timestamp_ntz"
        )
        self._key = key
        self._table = VersionedTable(spark, path, schema, ["edit_id"])

    def set_aside(self, edits: DataFrame) -> None:
        """Upsert the invalid rows of ``edits`` into the quarantine table."""
        invalid = edits.filter(~is_valid_edit(self._key)).distinct()
        self._table.upsert(invalid, self._table.version + 1)

    def read(self) -> DataFrame:
        return self._table.read()


class PatternList:
    """A persisted pattern list with a quarantine table for its change feed."""

    def __init__(self, spark: SparkSession, path: str):
        self.patterns = VersionedLineTable(spark, f"{path}/patterns", "pattern_id")
        self.quarantine = EditQuarantine(spark, f"{path}/quarantine", "pattern_id")

    def merge(self, edits: DataFrame) -> None:
        """Quarantine the invalid ``edits`` and apply the valid ones."""
        self.quarantine.set_aside(edits)
        self.patterns.merge(edits)
