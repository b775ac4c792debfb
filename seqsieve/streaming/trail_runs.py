"""Alert on pattern matches in trails whose events arrive individually and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    isnotnull,
    isnull,
    reverse,
    row_number,
    size,
    when,
    zeroifnull,
)

from seqsieve.functions.arrays import integers, window
from seqsieve.functions.numbers import epoch_micros, to_micros
from seqsieve.operators.histories import find_history_runs, trail_segments
from seqsieve.operators.joins import Lookup, hashed_equal
from seqsieve.operators.rows import with_tokens
from seqsieve.operators.runs import RunFinder
from seqsieve.runtime import checkpoint
from seqsieve.sources.tables import SCHEMAS
from seqsieve.streaming.job import ALLOWED_LATENESS, WatermarkJob, is_on_time

PIECE_SCHEMA = (
    "history_id bigint, logged_at timestamp_ntz, piece_id bigint, tokens array<string>"
)
ALERT_SCHEMA = (
    "first_event_id bigint, pattern_id bigint, last_event_id bigint, trail_id bigint"
)


class TrailRunAlerts(WatermarkJob):
    """Appends one alert for each occurrence of a pattern as a contiguous run in a trail.

    An event is buffered until no on-time event can still precede it; it is then *finalized*. A run
    is emitted by the batch that finalizes its last event. To match across batches, a trail retains
    its last finalized events (its *tail*) only if they form a pattern prefix. Buffered events and
    tails are stored in tables rather than per-key state, so many tasks can share one hot trail.

    The feed must be ordered by arrival time. Rejected events go to a dead-letter table.
    """

    def __init__(self, spark: SparkSession, path: str, patterns: DataFrame):
        super().__init__(spark, path)
        self._finder = RunFinder(with_tokens(patterns))
        self._openings = Lookup.of(_openings(with_tokens(patterns))).rows
        self._waiting = self._table("waiting", PIECE_SCHEMA)
        self._tails = self._table("tails", PIECE_SCHEMA, "history_id")
        self._alerts = self._table("alerts", ALERT_SCHEMA)
        self._set_aside = self._table(
            "set_aside", f"{SCHEMAS['token_events']}, reason string"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        prev_watermark, watermark = self._advance(
            batch, epoch_micros(col("arrived_at")), version
        )
        deadline = epoch_micros(col("logged_at")) + to_micros(ALLOWED_LATENESS)
        reject_reason = (
            when(
                isnull("trail_id") | isnull("token") | isnull("logged_at"), "incomplete"
            )
            .when(~is_on_time(), "late")
            .when(deadline < prev_watermark, "overtaken")
        )
        classified = batch.filter(isnull("complete_before")).withColumn(
            "reason", reject_reason
        )
        self._set_aside.append(classified.filter(isnotnull("reason")), version)
        incoming = trail_segments(classified.filter(isnull("reason")))
        events = checkpoint(
            self._waiting.read(as_of=version - 1).unionByName(incoming).distinct()
        )
        finalized = events.filter(deadline < watermark)
        active_ids = finalized.select("history_id").distinct()
        tails = self._tails.read(as_of=version - 1).join(
            active_ids, "history_id", "left_semi"
        )
        trails = finalized.unionByName(tails)

        self._alerts.append(self._runs_ending_in(finalized, trails), version)
        self._tails.upsert(self._latest_events(trails), version, removed=col("spent"))
        self._waiting.replace(events.filter(deadline >= watermark), version)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def set_aside(self) -> DataFrame:
        """Return the rejected events, each with its ``reason``.

        The reason is ``incomplete``, ``late`` or ``overtaken``. An overtaken event arrived on time
        but was read after its position was finalized: it is a duplicate, or its file was delivered
        out of order.
        """
        return self._set_aside.read()

    def _runs_ending_in(self, finalized: DataFrame, trails: DataFrame) -> DataFrame:
        last_events = finalized.select(col("piece_id").alias("last_piece_id"))
        return (
            find_history_runs(trails, self._finder)
            .join(last_events, "last_piece_id", "left_semi")
            .select(
                col("first_piece_id").alias("first_event_id"),
                "pattern_id",
                col("last_piece_id").alias("last_event_id"),
                col("history_id").alias("trail_id"),
            )
        )

    def _latest_events(self, trails: DataFrame) -> DataFrame:
        """Return the events in each trail's longest suffix that is a proper prefix of a pattern.

        If there is no such suffix, return the trail's last event flagged as ``spent``.
        """
        trail_window = Window.partitionBy("history_id")
        latest_first = trail_window.orderBy(desc("logged_at"), desc("piece_id"))
        recency_rank = col("age")
        tail_length = F.max(array_size("opening")).over(trail_window)
        return (
            trails.withColumn("age", row_number().over(latest_first))
            .filter(recency_rank < self._finder.longest)
            .withColumn(
                "ending", reverse(flatten(collect_list("tokens").over(latest_first)))
            )
            .join(self._openings, hashed_equal(["ending"], ["opening"]), "left")
            .withColumn("spent", recency_rank > zeroifnull(tail_length))
            .filter(~col("spent") | (recency_rank == 1))
        )


def _openings(patterns: DataFrame) -> DataFrame:
    """Return the distinct non-empty proper prefixes of the patterns."""
    lengths = patterns.withColumn("length", explode(integers(1, size("tokens") - 1)))
    return lengths.select(
        window(col("tokens"), 0, col("length")).alias("opening")
    ).distinct()
