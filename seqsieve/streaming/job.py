"""Base classes for streaming jobs that commit micro-batches as numbered table versions.

Spark replays an unfinished batch with the same id and rows. A job reads its state as of the
previous batch and writes every table under the current batch's version. Writes are idempotent per
version, so processing is exactly-once regardless of where the job was interrupted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from seqsieve.functions.numbers import MIN_TIME_MICROS, MAX_TIME_MICROS, to_micros
from seqsieve.sources.versioned import VersionedTable

ALLOWED_LATENESS = timedelta(hours=1)


def is_on_time(lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check that ``arrived_at`` is at most ``lateness`` after ``logged_at``. False on nulls."""
    return coalesce(col("arrived_at") <= col("logged_at") + lateness, lit(False))


class ParquetInbox:
    """A landing directory for Parquet files that can be read as a stream."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path)

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(
            f"{self._path}/*.parquet"
        )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self._writer(self.prepare(*streams)).outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self._path}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def finish(self, *streams: DataFrame) -> None:
        """Like :meth:`catch_up`, for streams that will receive no more data."""
        self.catch_up(*streams)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Union the inputs into the single stream whose batches :meth:`process` receives."""
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Process ``batch`` and commit the output as ``version`` (1-based) of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda df, batch_id: self.process(df, batch_id + 1)
        )

    def _table(self, name: str, schema: str, *keys: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._path}/{name}", schema, keys)


class WatermarkJob(StreamJob):
    """A job that buffers rows until the watermark of an arrival-ordered feed passes them.

    The watermark (stored as ``frontier``) is the arrival time before which the feed is known to be
    complete. New rows advance it. An idle feed needs :meth:`declare_complete` to flush the buffer.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._marks = ParquetInbox(spark, f"{path}/marks", "complete_before bigint")
        self._frontier = self._table("frontier", "frontier bigint")

    def declare_complete(self, before: datetime | None = None) -> None:
        """Mark the feed complete for arrivals earlier than ``before``, or for all if omitted."""
        watermark = (
            MAX_TIME_MICROS
            if before is None
            else to_micros(before - datetime(1970, 1, 1))
        )
        self._marks.deliver(self._one_row(watermark, "complete_before"))

    def finish(self, *streams: DataFrame) -> None:
        self.declare_complete()
        super().finish(*streams)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return super().prepare(self._marks.stream(), *streams)

    def _advance(
        self, batch: DataFrame, arrival_time: Column, version: int
    ) -> tuple[int, int]:
        """Store the watermark after ``batch`` and return its previous and new values."""
        state = self._frontier.read(as_of=version - 1).first()
        previous = state.frontier if state else MIN_TIME_MICROS
        batch_max = batch.agg(F.max(greatest(arrival_time, "complete_before"))).first()[
            0
        ]
        watermark = previous if batch_max is None else max(previous, batch_max)
        self._frontier.replace(self._one_row(watermark, "frontier"), version)
        return previous, watermark

    def _one_row(self, value: int, name: str) -> DataFrame:
        return self._spark.range(value, value + 1, numPartitions=1).toDF(name)
