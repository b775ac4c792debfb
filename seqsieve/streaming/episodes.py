"""Sessionize each source's matching sequences into episodes, with one alert per episode."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from seqsieve.functions.numbers import epoch_micros, floor_div, to_micros
from seqsieve.operators.rows import with_tokens
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.runtime import checkpoint
from seqsieve.streaming.job import StreamJob, is_on_time

EPISODE_SCHEMA = (
    "source_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, seq_count bigint"
)


class AlertEpisodes(StreamJob):
    """Upserts episodes incrementally. Inactivity longer than ``gap`` starts a new episode.

    Spark's session windows emit a session only after it closes, and send all rows of a hot source
    to one task. This job pre-aggregates rows into ``gap``-sized buckets and exposes open episodes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        patterns: DataFrame,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, path)
        self._matcher = TransitionMatcher(with_tokens(patterns))
        self._gap = gap
        self._episodes = self._table(
            "episodes", EPISODE_SCHEMA, "source_id", "first_at"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        valid_rows = batch.filter(is_on_time() & col("source_id").isNotNull())
        time_bucket = floor_div(epoch_micros(col("logged_at")), to_micros(self._gap))
        partial_episodes = checkpoint(
            self._matcher.flag(with_tokens(valid_rows))
            .filter("matched")
            .groupBy("source_id", time_bucket.alias("stretch"))
            .agg(
                F.min("logged_at").alias("first_at"),
                F.max("logged_at").alias("last_at"),
                count("*").alias("seq_count"),
            )
            .drop("stretch")
        )
        min_event_time = partial_episodes.agg(F.min("first_at")).scalar()
        recent_episodes = self._episodes.read(as_of=version - 1).filter(
            col("last_at") >= min_event_time - self._gap
        )
        affected_episodes = recent_episodes.join(
            partial_episodes, "source_id", "left_semi"
        )
        merged = _merge(partial_episodes.unionByName(affected_episodes), self._gap)
        self._episodes.upsert(merged, version, removed=col("absorbed"))

    def result(self) -> DataFrame:
        return self._episodes.read()


def _merge(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each source's intervals that are at most ``gap`` apart.

    An episode's first interval is extended to cover all of it. The rest are flagged ``absorbed``.
    """
    source_window = Window.partitionBy("source_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    episode_window = Window.partitionBy("source_id", "episode")
    return (
        intervals.withColumn("opens", col("first_at") > previous_end + gap)
        .withColumn("episode", count_if("opens").over(source_window))
        .select(
            "source_id",
            "first_at",
            F.max("last_at").over(episode_window).alias("last_at"),
            F.sum("seq_count").over(episode_window).alias("seq_count"),
            (col("first_at") > F.min("first_at").over(episode_window)).alias(
                "absorbed"
            ),
        )
        .distinct()
    )
