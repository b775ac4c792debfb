"""Token run matching: a sequence contains a pattern if its tokens appear contiguously, in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    flatten,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from seqsieve.functions.arrays import after, integers, window
from seqsieve.functions.tokens import to_delimited_text, join_tokens
from seqsieve.operators.anchors import TOKENS, NeedleIndex
from seqsieve.operators.inline_needles import contains_any_pattern
from seqsieve.operators.key_filter import KeyFilter
from seqsieve.operators.rows import deduplicate_with_counts, with_flags
from seqsieve.runtime import checkpoint_with_aggregates


class RunFinder:
    """Indexes patterns once so they can be searched for in any number of sequence tables.

    ``keep_cols`` names the pattern columns to include in the results besides ``pattern_id``.
    """

    def __init__(self, patterns: DataFrame, *keep_cols: str):
        needles = patterns.select(
            "pattern_id", *keep_cols, col("tokens").alias("needle")
        )
        self._index = NeedleIndex(needles, TOKENS)

    @classmethod
    def for_distinct(cls, patterns: DataFrame) -> RunFinder:
        """Create a finder over patterns deduplicated by tokens, keeping the smallest id."""
        return cls(deduplicate_with_counts(patterns, "pattern_id", "tokens"))

    @property
    def patterns(self) -> DataFrame:
        """The indexed patterns. Patterns without tokens are excluded."""
        return self._index.needles.withColumnRenamed("needle", "tokens")

    @property
    def longest(self) -> int:
        """The number of tokens in the longest pattern."""
        return self._index.longest

    def occurrences(self, sequences: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``seq_id, pattern_id, start_pos, pattern_len`` and ``keep_cols`` per occurrence."""
        extra_cols = [name for name in keep_cols if name != "tokens"]
        bodies = sequences.select("seq_id", *extra_cols, col("tokens").alias("body"))
        matches = self._index.search(bodies, keep_body="tokens" in keep_cols).drop(
            "needle"
        )
        return matches.withColumnsRenamed(
            {"needle_len": "pattern_len", "body": "tokens"}
        )

    def held(self, sequences: DataFrame, *keep_cols: str) -> DataFrame:
        """Like :meth:`occurrences`, but with one row per sequence-pattern pair and no ``start_pos``."""
        return self.occurrences(sequences, *keep_cols).drop("start_pos").distinct()


def flag_by_run(
    sequences: DataFrame, patterns: DataFrame, name: str = "matched"
) -> DataFrame:
    """Add a boolean column indicating whether each sequence contains any pattern as a token run."""
    return with_flags(sequences, {name: run_predicate_or_hits(sequences, patterns)})


def run_predicate_or_hits(
    sequences: DataFrame, patterns: DataFrame
) -> Column | DataFrame:
    """Return a row predicate if the pattern list is short, otherwise a DataFrame of hits."""
    predicate = contains_any_pattern(
        to_delimited_text(col("tokens")), patterns, to_delimited_text(col("tokens"))
    )
    return (
        RunFinder.for_distinct(patterns).occurrences(sequences)
        if predicate is None
        else predicate
    )


def runs_with_context(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return every occurrence with its previous and next token, null at the sequence boundaries."""
    start = col("start_pos")
    occurrences = RunFinder(patterns).occurrences(sequences, "tokens")
    return occurrences.select(
        "seq_id",
        "pattern_id",
        "start_pos",
        get("tokens", start - 1).alias("token_before"),
        get("tokens", start + col("pattern_len")).alias("token_after"),
    )


def longest_runs(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each sequence's longest occurrence, breaking ties by earliest start, then smallest id."""
    sort_key = struct(
        (-col("pattern_len")).alias("shortness"), "start_pos", "pattern_id"
    )
    occurrences = RunFinder.for_distinct(patterns).occurrences(sequences)
    return (
        occurrences.groupBy("seq_id")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "seq_id",
            "best.pattern_id",
            "best.start_pos",
            (-col("best.shortness")).alias("pattern_len"),
        )
    )


def covered_spans(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Merge overlapping occurrences into spans. Occurrences that are only adjacent stay separate."""
    seq_window = Window.partitionBy("seq_id").orderBy("start_pos", "end_pos")
    prev_max_end = F.max("end_pos").over(
        seq_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    occurrences = RunFinder.for_distinct(patterns).occurrences(sequences)
    return (
        occurrences.withColumn("end_pos", col("start_pos") + col("pattern_len") - 1)
        .withColumn("opens_span", col("start_pos") > prev_max_end)
        .withColumn("span", count_if("opens_span").over(seq_window))
        .groupBy("seq_id", "span")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            count("*").alias("occurrences"),
        )
        .drop("span")
    )


def replace_runs(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Replace runs with ``<pattern_id>`` from left to right and return ``seq_id, line, replaced``.

    Among occurrences with the same start, the longest is chosen, with ties broken by smallest id.
    Lines with no replacements are returned unchanged.
    """
    start = col("start_pos")
    length = col("pattern_len")
    best_match = F.min(struct((-start - length).alias("reach"), "pattern_id")).alias(
        "best"
    )
    run = struct(
        start.alias("start"), (-col("best.reach")).alias("end"), "best.pattern_id"
    )
    runs = (
        RunFinder.for_distinct(patterns)
        .occurrences(sequences)
        .repartition("seq_id")
        .groupBy("seq_id", start)
        .agg(best_match)
        .groupBy("seq_id")
        .agg(sort_array(collect_list(run)).alias("runs"))
    )
    tokens = col("tokens")
    selected_runs = col("taken")

    def build_segment(run: Column, index: Column) -> Column:
        prev_end = zeroifnull(get(selected_runs, index - 1).end)
        placeholder = concat(lit("<"), run.pattern_id, lit(">"))
        return array_append(window(tokens, prev_end, run.start - prev_end), placeholder)

    trailing_tokens = after(tokens, element_at(selected_runs, -1).end)
    line = join_tokens(
        concat(flatten(transform(selected_runs, build_segment)), trailing_tokens)
    )
    replacements = runs.select(
        "seq_id", _drop_overlapping_runs(col("runs")).alias("taken")
    )
    return sequences.join(replacements.hint("merge"), "seq_id", "left").select(
        "seq_id",
        when(selected_runs.isNull(), col("line")).otherwise(line).alias("line"),
        zeroifnull(array_size(selected_runs)).cast("long").alias("replaced"),
    )


def _drop_overlapping_runs(runs: Column) -> Column:
    """Greedily select non-overlapping runs from ``runs``, which must be sorted by start.

    Appending copies the array, so runs are processed in blocks to keep the copies small.
    """

    def make_state(selected_runs: Column, end: Column) -> Column:
        return struct(selected_runs.alias("taken"), end.alias("end"))

    def accumulate_run(acc: Column, run: Column) -> Column:
        appended = make_state(concat(acc.taken, array(run)), run.end)
        return when(run.start >= acc.end, appended).otherwise(acc)

    def accumulate_block(acc: Column, block_start: Column) -> Column:
        return aggregate(
            window(runs, block_start, block_size),
            make_state(empty_runs, acc.end),
            accumulate_run,
            lambda block_acc: make_state(
                concat(acc.taken, block_acc.taken), block_acc.end
            ),
        )

    empty_runs = window(runs, 0, 0)
    block_size = ceil(sqrt(size(runs)) + 16).cast("int")
    block_starts = integers(0, size(runs) - 1, block_size)
    return aggregate(
        block_starts, make_state(empty_runs, lit(0)), accumulate_block
    ).taken


def nested_runs(finder: RunFinder) -> DataFrame:
    """Find every occurrence of one indexed pattern (``inner_id``) in another (``outer_id``)."""
    occurrences = finder.occurrences(
        finder.patterns.withColumnRenamed("pattern_id", "seq_id")
    )
    return occurrences.filter(col("seq_id") != col("pattern_id")).select(
        col("seq_id").alias("outer_id"), col("pattern_id").alias("inner_id")
    )


def find_containing_sequences(sequences: DataFrame) -> DataFrame:
    """Return the smallest ``container_id`` for each sequence fully contained in a longer one."""
    as_patterns = sequences.select(col("seq_id").alias("pattern_id"), "tokens")
    finder = RunFinder.for_distinct(as_patterns)
    min_container_ids = (
        nested_runs(finder)
        .groupBy(col("inner_id").alias("pattern_id"))
        .agg(F.min("outer_id").alias("container_id"))
    )
    contained = _prefiltered_join(
        finder.patterns, min_container_ids, "pattern_id"
    ).select("tokens", "container_id")
    return _prefiltered_join(as_patterns, contained, "tokens").select(
        col("pattern_id").alias("seq_id"), "container_id"
    )


def _prefiltered_join(
    large_df: DataFrame, small_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join on ``join_key``, dropping most unmatched ``large_df`` rows before the shuffle."""
    small_df, stats = checkpoint_with_aggregates(small_df, rows=count("*"))
    key_filter = KeyFilter(small_df, xxhash64(join_key), stats["rows"])
    return key_filter.thin(large_df, xxhash64(join_key)).join(
        small_df.hint("merge"), join_key
    )
