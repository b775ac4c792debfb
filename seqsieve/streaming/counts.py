"""Running counts over a stream of sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from seqsieve.functions.numbers import hour_start
from seqsieve.functions.topics import TOPIC_COLUMNS, sequence_topics
from seqsieve.operators.postings import marked_postings, topic_totals
from seqsieve.operators.rows import with_tokens
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.runtime import checkpoint
from seqsieve.sources.tables import SCHEMAS
from seqsieve.streaming.job import StreamJob, is_on_time


class TopicCounts(StreamJob):
    """Track each topic's posting count, distinct sequence count and earliest ``logged_at``.

    Late rows are never dropped. The counts are kept in Spark's state store, which
    ``build_session`` configures to use RocksDB on disk.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "from_token string, to_token string, postings bigint, seq_count bigint, "
            "first_logged_at timestamp_ntz"
        )
        self._counts = self._table("counts", schema, *TOPIC_COLUMNS)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        sequences = with_tokens(super().prepare(*streams))
        postings = marked_postings(
            sequences, sequence_topics(col("tokens")), "logged_at"
        )
        return topic_totals(postings, F.min("logged_at").alias("first_logged_at"))

    def process(self, batch: DataFrame, version: int) -> None:
        # State is updated only when the batch is evaluated, so materialize it even on a replay.
        self._counts.upsert(checkpoint(batch), version)

    def result(self) -> DataFrame:
        return self._counts.read()


class HourlyPatternHits(StreamJob):
    """Count each pattern's transition matches in hourly tumbling windows on ``logged_at``.

    Rows with a null ``logged_at``, or over an hour late, go to a side table. Lateness is checked
    per row because one source with clock skew could advance a watermark too far.
    """

    KEYS = ["hour_start", "pattern_id"]

    def __init__(self, spark: SparkSession, path: str, patterns: DataFrame):
        super().__init__(spark, path)
        self._matcher = TransitionMatcher(with_tokens(patterns))
        schema = "hour_start timestamp_ntz, pattern_id bigint, seq_count bigint"
        self._counts = self._table("counts", schema, *self.KEYS)
        self._set_aside = self._table("set_aside", SCHEMAS["seq_lines"])

    def process(self, batch: DataFrame, version: int) -> None:
        self._set_aside.append(batch.filter(~is_on_time()), version)
        on_time = batch.filter(is_on_time()).withColumn(
            "hour_start", hour_start(col("logged_at"))
        )
        totals = (
            self._matcher.pairs(with_tokens(on_time), "hour_start")
            .groupBy(*self.KEYS)
            .count()
            .join(self._counts.read(as_of=version - 1), self.KEYS, "left")
            .withColumn("seq_count", col("count") + zeroifnull("seq_count"))
        )
        self._counts.upsert(totals, version)

    def result(self) -> DataFrame:
        return self._counts.read()

    def set_aside(self) -> DataFrame:
        """Return the rows excluded from the counts for arriving late or missing a timestamp."""
        return self._set_aside.read()
