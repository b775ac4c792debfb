"""Time-bounded traversals: a trail matches a pattern's tokens in order, with gaps allowed."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    get,
    posexplode,
    sequence,
    size,
    when,
)

from seqsieve.functions.numbers import epoch_micros, floor_div, to_micros
from seqsieve.operators.joins import Lookup
from seqsieve.runtime import checkpoint

# Trails are partitioned into time blocks of this many times the maximum traversal duration.
BLOCK_FACTOR = 12
STEPS_PER_PASS = 8

SEARCH_KEYS = ["history_id", "pattern_id", "block"]


def find_fastest_traversals(
    segments: DataFrame, patterns: DataFrame, within: timedelta
) -> DataFrame:
    """Return ``history_id, pattern_id, fastest_us`` for pairs traversed in at most ``within``.

    ``segments`` are single-token events. The fastest traversal to reach a step at a given event is
    the one that started last, so each step is a running maximum of the previous step's start times.
    These windows share one sort, and time blocks partition arbitrarily long trails.
    """
    max_duration_us = to_micros(within)
    candidates = _join_events_to_steps(segments, patterns, max_duration_us)
    step, start_time = col("step"), col("began")
    is_complete = (step == col("last_step")) & start_time.isNotNull()
    completed_dfs = []
    for first_step in count(1, STEPS_PER_PASS):
        for current_step in range(first_step, first_step + STEPS_PER_PASS):
            candidates = _advance(candidates, current_step, max_duration_us)
        in_progress = bool_or(start_time.isNotNull() & ~is_complete).over(
            Window.partitionBy(*SEARCH_KEYS)
        )
        candidates = checkpoint(
            candidates.withColumn("keep", is_complete | in_progress).filter("keep")
        )
        completed_dfs.append(candidates.filter(is_complete))
        candidates = candidates.filter(~is_complete)
        if candidates.isEmpty():
            break
    return (
        reduce(DataFrame.unionByName, completed_dfs)
        .groupBy("history_id", "pattern_id")
        .agg(F.min(col("at") - start_time).alias("fastest_us"))
    )


def _join_events_to_steps(
    segments: DataFrame, patterns: DataFrame, max_duration_us: int
) -> DataFrame:
    """Return one row per event, matching pattern step and time block the event can contribute to."""
    steps = patterns.select(
        "pattern_id",
        (size("tokens") - 1).alias("last_step"),
        posexplode("tokens").alias("step", "token"),
    )
    event_time = col("at")
    block_us = max(max_duration_us, 1) * BLOCK_FACTOR
    blocks = sequence(
        floor_div(event_time - max_duration_us, block_us),
        floor_div(event_time, block_us),
    )
    return (
        segments.select(
            "history_id",
            "piece_id",
            epoch_micros(col("logged_at")).alias("at"),
            get("tokens", 0).alias("token"),
        )
        .join(Lookup.of_stored(steps).rows, "token")
        .drop("token")
        .withColumn("block", explode(blocks))
        .withColumn("began", when(col("step") == 0, event_time))
    )


def _advance(
    candidates: DataFrame, current_step: int, max_duration_us: int
) -> DataFrame:
    """Set ``began`` on the candidates for ``current_step`` and drop rows no longer needed."""
    step, start_time = col("step"), col("began")
    # Sort an event's later steps first, so it never matches two steps of the same traversal.
    window_spec = (
        Window.partitionBy(*SEARCH_KEYS)
        .orderBy("at", "piece_id", step.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_start = F.max(when(step == current_step - 1, start_time)).over(window_spec)
    is_within_limit = (step == current_step) & (
        col("at") - latest_start <= max_duration_us
    )
    return candidates.withColumn(
        "began", when(is_within_limit, latest_start).otherwise(start_time)
    ).filter(
        (step > current_step)
        | (
            start_time.isNotNull()
            & ((step == current_step) | (step == col("last_step")))
        )
    )
