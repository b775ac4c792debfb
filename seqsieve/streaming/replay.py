"""Replay historical data in arrival order to bootstrap or rebuild a streaming job."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from seqsieve.functions.numbers import (
    MIN_TIME_MICROS,
    MAX_TIME_MICROS,
    epoch_micros,
    hash_fraction,
)
from seqsieve.runtime import scratch_path, scratch_scope
from seqsieve.streaming.job import ParquetInbox, StreamJob

NUM_BATCHES = 2


def build_batch_filters(df: DataFrame, deliveries: int = NUM_BATCHES) -> list[Column]:
    """Return filters that split all rows into ``deliveries`` consecutive batches.

    Batches are equal-width ranges of ``arrived_at``, or hash buckets if that column is missing.
    """
    if "arrived_at" not in df.columns:
        bucket = floor(hash_fraction(df.columns[0]) * deliveries)
        return [bucket == i for i in range(deliveries)]
    time_range = df.agg(
        epoch_micros(F.min("arrived_at")), epoch_micros(F.max("arrived_at"))
    ).first()
    min_time = time_range[0] or 0
    max_time = time_range[1] or 0
    bounds = [
        min_time + (max_time - min_time) * i // deliveries for i in range(1, deliveries)
    ]
    arrival_time = epoch_micros(col("arrived_at"))
    return [
        (arrival_time >= start) & (arrival_time < end)
        for start, end in pairwise([MIN_TIME_MICROS, *bounds, MAX_TIME_MICROS])
    ]


@scratch_scope()
def replay(
    job: StreamJob, *tables: DataFrame, deliveries: int = NUM_BATCHES
) -> DataFrame:
    """Stream all rows of ``tables`` through ``job`` and return its result.

    The job is stopped after each batch and resumed from its checkpoint for the next. The staged
    input files are cleaned up at the end.
    """
    spark = tables[0].sparkSession
    inboxes = [
        ParquetInbox(spark, scratch_path(spark, "inbox"), table.schema)
        for table in tables
    ]
    for batch_num, batch_filter in enumerate(
        build_batch_filters(tables[0], deliveries), start=1
    ):
        for inbox, table in zip(inboxes, tables, strict=True):
            inbox.deliver(table.filter(batch_filter))
        run = job.finish if batch_num == deliveries else job.catch_up
        run(*(inbox.stream() for inbox in inboxes))
    return job.result()
