"""Validate input lines and quarantine those that would silently change match results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from seqsieve.functions.issues import line_issues

CLEAN, QUARANTINE = "clean", "quarantine"


class ValidationResult(NamedTuple):
    """The two output tables. Both have the input columns; ``quarantine`` also has ``issues``."""

    clean: DataFrame
    quarantine: DataFrame


def validate_lines(lines: DataFrame, path: str) -> ValidationResult:
    """Write each row, unchanged, to the clean or the quarantine partition of a new ``path``.

    A single write populates both tables, so every row lands in exactly one.
    """
    status = when(size("issues") == 0, CLEAN).otherwise(QUARANTINE)
    validated = lines.withColumn("issues", line_issues(col("line"))).withColumn(
        "verdict", status
    )
    validated.write.partitionBy("verdict").parquet(path)
    stored = lines.sparkSession.read.schema(validated.schema).parquet(path)
    return ValidationResult(
        stored.filter(col("verdict") == CLEAN).select(*lines.columns),
        stored.filter(col("verdict") == QUARANTINE).select(*lines.columns, "issues"),
    )
