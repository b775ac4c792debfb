"""Change feeds of puts (upserts) and deletes, which may be late, out of order or duplicated.

An edit has ``edit_id``, the key of the target row, ``edit_kind``, ``line``, ``edited_at`` and
``arrived_at``. Valid edits to a row are resolved by last-write-wins on ``(edited_at, edit_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

PUT, DELETE = "put", "delete"
VERSION_COLUMNS = ["edited_at", "edit_id"]


def is_valid_edit(key: str) -> Column:
    """Check that an edit has a non-null key and is exactly a put or a delete. Never null."""
    return col(key).isNotNull() & coalesce(
        col("edit_kind").isin(PUT, DELETE), lit(False)
    )


def revision_schema(key: str) -> str:
    """Return the schema of a versioned line. Deletes leave tombstones that supersede older puts."""
    return f"{key} bigint, line string, edited_at timestamp_ntz, edit_id bigint, deleted boolean"


def initial_revisions(lines: DataFrame, key: str) -> DataFrame:
    """Convert ``lines`` to revisions with a null version, so any edit supersedes them."""
    return lines.select(
        key,
        "line",
        lit(None).cast("timestamp_ntz").alias("edited_at"),
        lit(None).cast("long").alias("edit_id"),
        lit(False).alias("deleted"),
    )


def new_revisions(stored: DataFrame, edits: DataFrame, key: str) -> DataFrame:
    """Return the latest valid edit per key as a revision, unless ``stored`` is at least as new."""
    is_delete = col("winner.edit_kind") == DELETE
    latest_edits = (
        edits.filter(is_valid_edit(key))
        .groupBy(key)
        .agg(F.max(struct(*VERSION_COLUMNS, "edit_kind", "line")).alias("winner"))
        .select(
            key,
            when(~is_delete, col("winner.line")).alias("line"),
            "winner.edited_at",
            "winner.edit_id",
            is_delete.alias("deleted"),
        )
    )
    applied = stored.filter(col("edit_id").isNotNull()).select(
        col(key).alias("applied_key"), struct(*VERSION_COLUMNS).alias("applied_stamp")
    )
    is_stale = struct(*VERSION_COLUMNS) <= col("applied_stamp")
    return latest_edits.join(
        applied, (col(key) == col("applied_key")) & is_stale, "left_anti"
    )
