"""Transition matching where one side is a stream and the other is static."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, struct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from seqsieve.operators.postings import Strategy
from seqsieve.operators.rows import with_tokens
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.sources.files import exists
from seqsieve.sources.text import split_files
from seqsieve.streaming.job import StreamJob


class _AppendedFlags(StreamJob):
    """Stateless job that flags incoming rows against static patterns.

    With a short pattern list this is a plain streaming query into Spark's Parquet sink, so any
    reader can load ``<path>/result``. A long list needs a per-batch aggregation, which requires
    ``foreachBatch``. A job cannot switch between the two sinks across restarts.
    """

    schema: str

    def __init__(self, spark: SparkSession, path: str, patterns: DataFrame):
        super().__init__(spark, path)
        self._matcher = TransitionMatcher(with_tokens(patterns))
        self._sink = f"{path}/result"
        self._batches = self._table("flags", self.schema)

    def process(self, batch: DataFrame, version: int) -> None:
        self._batches.append(self._flag(batch), version)

    def result(self) -> DataFrame:
        if exists(self._spark, self._sink):
            return self._spark.read.schema(self.schema).parquet(self._sink)
        return self._batches.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if self._matcher.is_inlined and self._batches.version < 0:
            return (
                self._flag(stream)
                .writeStream.format("parquet")
                .option("path", self._sink)
            )
        if exists(self._spark, self._sink):
            raise ValueError(
                f"the job at {self._path} began with a short list; use a new path"
            )
        return super()._writer(stream)

    @abstractmethod
    def _flag(self, df: DataFrame) -> DataFrame:
        """Return the output rows for a micro-batch or a streaming DataFrame."""


class SequenceFlags(_AppendedFlags):
    """Appends ``seq_id, line, matched`` for each incoming sequence, using static patterns."""

    schema = "seq_id bigint, line string, matched boolean"

    def _flag(self, df: DataFrame) -> DataFrame:
        return self._matcher.flag(with_tokens(df)).select("seq_id", "line", "matched")


class FileFlags(_AppendedFlags):
    """Appends ``file_name, line_no, matched`` for each line of each incoming ``file_text``.

    Use :func:`seqsieve.sources.text.stream_text_files` to create the stream from a directory.
    """

    schema = "file_name string, line_no bigint, matched boolean"

    def _flag(self, df: DataFrame) -> DataFrame:
        line_id = struct("file_name", "line_no")
        lines = split_files(df, "file_name").withColumn("seq_id", line_id)
        return self._matcher.flag(with_tokens(lines)).select(
            "file_name", "line_no", "matched"
        )


class ProbeHits(StreamJob):
    """Maintains running hit counts for a small static set of sequences as patterns arrive."""

    def __init__(self, spark: SparkSession, path: str, sequences: DataFrame):
        super().__init__(spark, path)
        self._sequences = with_tokens(sequences).select("seq_id", "tokens")
        schema = "seq_id bigint, hits bigint, first_pattern_id bigint"
        self._hits = self._table("hits", schema, "seq_id")

    def process(self, batch: DataFrame, version: int) -> None:
        matcher = TransitionMatcher(with_tokens(batch), Strategy.BROADCAST_SEQUENCES)
        previous = self._hits.read(as_of=version - 1).toDF(
            "seq_id", "earlier_hits", "earlier_id"
        )
        updates = (
            matcher.hits(self._sequences)
            .join(previous, "seq_id", "left")
            .filter((col("hits") > 0) | col("earlier_hits").isNull())
            .withColumn("hits", col("hits") + zeroifnull("earlier_hits"))
            .withColumn("first_pattern_id", least("first_pattern_id", "earlier_id"))
        )
        self._hits.upsert(updates, version)

    def result(self) -> DataFrame:
        matched = (col("hits") > 0).alias("matched")
        return self._hits.read().select("seq_id", "hits", matched, "first_pattern_id")
