"""Backfill historical match results into a date-partitioned table, in resumable batches."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, to_date

from seqsieve.operators.joins import Lookup
from seqsieve.operators.rows import with_tokens
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.sources.versioned import VersionedTable, empty_table

RESULT_SCHEMA = "log_date date, seq_id bigint, line string, matched boolean"
LEDGER_SCHEMA = "log_date date, attempt string"


class DailyBackfill:
    """Match flags partitioned by ``log_date``, with a ledger of completed days.

    A sequence is assigned to the date of ``logged_at``, falling back to ``arrived_at``. Each
    attempt writes its own ``attempt`` subpartition, and the ledger records the committed one.
    """

    def __init__(
        self, spark: SparkSession, path: str, sequences: DataFrame, patterns: DataFrame
    ):
        self._spark = spark
        self._result_path = f"{path}/result"
        self._ledger = VersionedTable(
            spark, f"{path}/finished", LEDGER_SCHEMA, ["log_date"]
        )
        self._sequences = sequences.withColumn(
            "log_date", to_date(coalesce("logged_at", "arrived_at"))
        )
        self._matcher = TransitionMatcher(with_tokens(patterns))

    def run(self, days_per_step: int = 31, max_days: int | None = None) -> list[date]:
        """Process up to ``max_days`` pending days, oldest first, and return them."""
        days = self.unfinished_days()[:max_days]
        for offset in range(0, len(days), days_per_step):
            self.redo(days[offset : offset + days_per_step])
        return days

    def unfinished_days(self) -> list[date]:
        """Return the days that have sequences but no ledger entry."""
        days = self._sequences.select("log_date").distinct()
        pending = days.join(self._ledger.read(), "log_date", "left_anti")
        return sorted(row.log_date for row in pending.collect())

    def redo(self, days: Sequence[date]) -> None:
        """Recompute ``days`` and commit them to the ledger, superseding any previous results."""
        attempt = lit(f"try-{uuid.uuid4().hex[:12]}").alias("attempt")
        batch = self._sequences.filter(
            _date_range_filter(days) & col("log_date").isin(*days)
        )
        (
            self._matcher.flag(with_tokens(batch))
            .select("seq_id", "line", "matched", "log_date", attempt)
            .hint("rebalance", "log_date")
            .write.mode("append")
            .partitionBy("log_date", "attempt")
            .parquet(self._result_path)
        )
        ledger_entries = self._spark.range(1, numPartitions=1).select(
            explode(lit(list(days))).alias("log_date"), attempt
        )
        self._ledger.upsert(ledger_entries, self._ledger.version + 1)

    def read(self) -> DataFrame:
        """Return the rows of completed days, excluding partial and superseded attempts."""
        if self._ledger.version < 0:
            return empty_table(self._spark, RESULT_SCHEMA)
        reader = self._spark.read.schema(f"{RESULT_SCHEMA}, attempt string")
        committed = Lookup.of(self._ledger.read()).rows
        stored = reader.parquet(self._result_path)
        return stored.join(committed, ["log_date", "attempt"], "left_semi").drop(
            "attempt"
        )


def _date_range_filter(days: Sequence[date]) -> Column:
    """Build a range predicate on ``logged_at`` so Parquet statistics can be used to skip data."""
    logged_at = col("logged_at")
    start, end = (
        lit(day).cast("timestamp_ntz") for day in (min(days), max(days) + timedelta(1))
    )
    return logged_at.isNull() | ((logged_at >= start) & (logged_at < end))
