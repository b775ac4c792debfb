"""As-of matching: match each sequence against the pattern versions active at a point in time.

Times are in microseconds. A lifetime is the half-open validity interval ``[born, ended)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from seqsieve.functions.arrays import integers
from seqsieve.functions.numbers import MIN_TIME_MICROS, MAX_TIME_MICROS, epoch_micros
from seqsieve.operators.edits import PUT, VERSION_COLUMNS, is_valid_edit
from seqsieve.operators.joins import Lookup, row_bytes
from seqsieve.operators.key_filter import KeyFilter
from seqsieve.operators.ordering import with_preceding_min
from seqsieve.operators.rows import with_hits, with_tokens
from seqsieve.operators.runs import RunFinder
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates

# A run with more distinct lifetimes than this is looked up by time cell instead of being scanned.
MAX_SCANNED_LIFETIMES = 64
CELL_LEVELS = 63


def initial_lifetimes(patterns: DataFrame) -> DataFrame:
    """Return the :func:`pattern_lifetimes` of a pattern list with no edits."""
    bounds = lit(MIN_TIME_MICROS).alias("born"), lit(MAX_TIME_MICROS).alias("ended")
    return with_tokens(patterns).select("pattern_id", "tokens", *bounds)


def pattern_lifetimes(patterns: DataFrame, edits: DataFrame, clock: str) -> DataFrame:
    """Return ``pattern_id, tokens, born, ended`` for every version of each pattern.

    An edit takes effect at its ``clock`` column, ``edited_at`` or ``arrived_at``. It is valid until
    the earliest time a higher-versioned edit takes effect, which may never happen or may already
    have happened.
    """
    valid_edits = edits.filter(is_valid_edit("pattern_id")).select(
        "pattern_id",
        "line",
        "edit_kind",
        *VERSION_COLUMNS,
        epoch_micros(col(clock)).alias("born"),
    )
    latest_first = [desc(name) for name in VERSION_COLUMNS]
    edited = with_preceding_min(
        valid_edits.distinct(), "ended", col("born"), ["pattern_id"], latest_first
    )
    first_edits = valid_edits.groupBy("pattern_id").agg(F.min("born").alias("ended"))
    original = patterns.join(first_edits, "pattern_id", "left").withColumn(
        "born", lit(MIN_TIME_MICROS)
    )
    columns = ["pattern_id", "line", "born", "ended"]
    lifetimes = (
        original.select(*columns)
        .unionByName(edited.filter(col("edit_kind") == PUT).select(*columns))
        .withColumn("ended", coalesce("ended", lit(MAX_TIME_MICROS)))
        .filter(col("born") < col("ended"))
    )
    return with_tokens(lifetimes).drop("line")


def with_run_hits_as_of(
    sequences: DataFrame,
    as_of: Column,
    lifetimes: DataFrame,
    max_scanned: int = MAX_SCANNED_LIFETIMES,
) -> DataFrame:
    """Add ``hits`` and ``first_pattern_id`` for the patterns that each sequence contains as runs
    and that were active at ``as_of``. A null timestamp is treated as earlier than all edits.

    Identical patterns are searched for once, and their lifetimes are aggregated at each match.
    If a run has many lifetimes, they are split into cells (aligned, power-of-two intervals) and
    summed per cell. A sequence then reads one cell per level, regardless of the number of versions.
    """
    spans = checkpoint(
        lifetimes.groupBy("tokens", "born", "ended").agg(
            F.min("pattern_id").alias("pattern_id"), count("*").alias("copies")
        )
    )
    counted_spans, max_span_count = _with_span_counts(spans)
    timestamped = sequences.withColumn(
        "at", coalesce(epoch_micros(as_of), lit(MIN_TIME_MICROS))
    )
    exceeds_scan_limit = col("span_count") > max_scanned
    hits = _active_hits_by_scan(timestamped, counted_spans.filter(~exceeds_scan_limit))
    if max_span_count > max_scanned:
        hits = hits.unionByName(
            _active_hits_by_cell(timestamped, counted_spans.filter(exceeds_scan_limit))
        )
    return with_hits(sequences, hits, "copies")


def _with_span_counts(spans: DataFrame) -> tuple[DataFrame, int]:
    """Return ``spans`` with each run's ``span_count``, along with the maximum count.

    Only hashes are shuffled. A collision inflates a count, which only affects the lookup strategy.
    """
    hashed = spans.withColumn("run_hash", xxhash64("tokens"))
    multi_span_runs = hashed.groupBy("run_hash").count().filter(col("count") > 1)
    multi_span_runs, metrics = checkpoint_with_aggregates(
        multi_span_runs, size=F.sum(row_bytes(multi_span_runs)), most=F.max("count")
    )
    counted_spans = hashed.join(
        Lookup.of_stored(multi_span_runs, metrics["size"]).rows, "run_hash", "left"
    )
    span_count = coalesce("count", lit(1)).alias("span_count")
    return counted_spans.select(*spans.columns, span_count), max(metrics["most"], 1)


def _active_hits_by_scan(sequences: DataFrame, spans: DataFrame) -> DataFrame:
    def add_if_active(acc: Column, span: Column) -> Column:
        is_active = (span.born <= col("at")) & (col("at") < span.ended)
        min_id = least(acc.pattern_id, span.pattern_id).alias("pattern_id")
        updated = struct(min_id, (acc.copies + span.copies).alias("copies"))
        return when(is_active, updated).otherwise(acc)

    span = struct("pattern_id", "copies", "born", "ended")
    is_single_span = col("span_count") == 1
    runs = (
        spans.filter(~is_single_span)
        .groupBy("tokens")
        .agg(F.min("pattern_id").alias("pattern_id"), collect_list(span).alias("spans"))
        .union(spans.filter(is_single_span).select("tokens", "pattern_id", array(span)))
    )
    null_id = lit(None).cast(spans.schema["pattern_id"].dataType)
    initial_value = struct(
        null_id.alias("pattern_id"), lit(0).cast("long").alias("copies")
    )
    return (
        RunFinder(runs, "spans")
        .occurrences(sequences, "at")
        .select(
            "seq_id", inline(array(aggregate("spans", initial_value, add_if_active)))
        )
        .filter(col("copies") > 0)
        .distinct()
    )


def _active_hits_by_cell(sequences: DataFrame, spans: DataFrame) -> DataFrame:
    def to_cell(time: Column) -> Column:
        return call_function("shiftright", time, col("level"))

    distinct_runs = spans.select("tokens").distinct()
    runs = checkpoint(distinct_runs.withColumn("run_id", monotonically_increasing_id()))
    # At each level, only the first and last cells inside a lifetime can lack the sibling
    # needed to merge into a parent cell at the next level.
    start_cell = -to_cell(-col("born"))
    end_cell = to_cell(col("ended"))
    unpaired = array(
        when(start_cell % 2 != 0, start_cell), when(end_cell % 2 != 0, end_cell - 1)
    )
    levels = explode(integers(0, CELL_LEVELS - 1))
    cells = (
        spans.join(runs, "tokens")
        .withColumn("level", levels)
        .filter(start_cell < end_cell)
        .withColumn("cell", explode(unpaired))
        .dropna(subset="cell")
        .groupBy("run_id", "level", "cell")
        .agg(F.min("pattern_id").alias("pattern_id"), F.sum("copies").alias("copies"))
    )
    probes = (
        RunFinder(runs.withColumnRenamed("run_id", "pattern_id"))
        .held(sequences, "at")
        .select(
            "seq_id", "at", col("pattern_id").alias("run_id"), levels.alias("level")
        )
        .withColumn("cell", to_cell(col("at")))
    )
    join_keys = ["run_id", "level", "cell"]
    lookup = Lookup.of(cells)
    if not lookup.is_broadcast:
        bloom_filter = KeyFilter(lookup.rows, xxhash64(*join_keys), lookup.rows.count())
        probes = bloom_filter.thin(probes, xxhash64(*join_keys))
    return probes.join(lookup.rows, join_keys).select("seq_id", "pattern_id", "copies")
