"""Mine frequent contiguous runs and subsequences. Tokens must not contain the separator.

The *support* of a pattern is the number of rows that contain it. A pattern is frequent when its
support is at least ``min_rows`` and at least ``min_share`` of the non-empty rows.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    instr,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
)

from seqsieve.functions.arrays import integers, window
from seqsieve.functions.tokens import SEPARATOR, join_tokens
from seqsieve.operators.joins import Lookup
from seqsieve.operators.rows import repartition_for_fan_out, deduplicate_with_counts
from seqsieve.operators.runs import RunFinder
from seqsieve.runtime import (
    checkpoint,
    checkpoint_columnar,
    checkpoint_with_aggregates,
    scratch_scope,
)

# Factor by which the maximum run length grows with each pass.
LENGTH_GROWTH = 4


def mine_runs(
    sequences: DataFrame, min_rows: int = 5, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return all frequent runs of two or more tokens as ``line, pattern_len, support, closed``.

    A run is closed when no run one token longer contains it and has the same support. Every
    sub-run of a frequent run is frequent, so each pass scans only the spans contiguously covered
    by the previous pass's longest runs. The number of passes is logarithmic in the run length.
    """
    lines, min_support = _lines_and_threshold(sequences, min_rows, min_share)
    full_span = struct(lit(0).alias("first"), size("tokens").alias("beyond"))
    lines = lines.withColumn("stretches", array(full_span))
    runs_by_pass, min_length, max_length = [], 2, 2
    while True:
        counts = _count_runs(lines, min_length, max_length)
        runs_by_pass.append(checkpoint(counts.filter(col("support") >= min_support)))
        extendable = runs_by_pass[-1].filter(col("pattern_len") == max_length)
        if extendable.isEmpty():
            return _with_closed(reduce(DataFrame.unionByName, runs_by_pass))
        lines = checkpoint(_narrow_stretches(lines, extendable, max_length))
        min_length = max_length + 1
        max_length = max_length * LENGTH_GROWTH


def _lines_and_threshold(
    sequences: DataFrame, min_rows: int, min_share: Fraction
) -> tuple[DataFrame, int]:
    """Return the deduplicated non-empty lines with their ``copies``, and the minimum support."""
    deduplicated = deduplicate_with_counts(sequences, "seq_id", "tokens").filter(
        size("tokens") > 0
    )
    lines, metrics = checkpoint_with_aggregates(deduplicated, rows=F.sum("copies"))
    return lines, max(min_rows, math.ceil(metrics["rows"] * min_share))


def _count_runs(lines: DataFrame, min_length: int, max_length: int) -> DataFrame:
    span_start = col("first")
    span_end = col("beyond")
    length = col("pattern_len")
    lengths = integers(min_length, least(span_end - span_start, lit(max_length)))
    run = join_tokens(window(col("tokens"), col("start"), length))
    return (
        repartition_for_fan_out(lines, "seq_id")
        .select("*", inline("stretches"))
        .withColumn("pattern_len", explode(lengths))
        .withColumn("start", explode(integers(span_start, span_end - length)))
        .select("seq_id", "copies", run.alias("line"), "pattern_len")
        .distinct()
        .groupBy("line", "pattern_len")
        .agg(F.sum("copies").alias("support"))
    )


def _narrow_stretches(lines: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Keep lines with ``runs`` at consecutive positions, setting ``stretches`` to those spans."""
    patterns = runs.select(lit(0), split("line", SEPARATOR)).toDF(
        "pattern_id", "tokens"
    )
    position_window = Window.partitionBy("seq_id").orderBy("start_pos")
    span_id = col("start_pos") - row_number().over(position_window)
    spans = (
        RunFinder(patterns)
        .occurrences(lines)
        .withColumn("streak", span_id)
        .groupBy("seq_id", "streak")
        .agg(
            F.min("start_pos").alias("first"),
            (F.max("start_pos") + length).alias("beyond"),
        )
        .filter(col("beyond") - col("first") > length)
        .groupBy("seq_id")
        .agg(collect_list(struct("first", "beyond")).alias("stretches"))
    )
    return lines.drop("stretches").join(spans, "seq_id")


def _with_closed(runs: DataFrame) -> DataFrame:
    tokens = split("line", SEPARATOR)
    sub_runs = [
        join_tokens(window(tokens, start, col("pattern_len") - 1)) for start in (0, 1)
    ]
    non_closed = runs.select(
        explode(array(*sub_runs)).alias("line"), "support"
    ).distinct()
    flagged = runs.join(
        non_closed.withColumn("closed", lit(False)), ["line", "support"], "left"
    )
    return flagged.select("line", "pattern_len", "support", "closed").fillna(
        True, ["closed"]
    )


@scratch_scope()
def mine_subsequences(
    sequences: DataFrame,
    max_length: int = 5,
    min_rows: int = 10,
    min_share: Fraction = Fraction(1, 400),
) -> DataFrame:
    """Return all frequent subsequences of 2 to ``max_length`` tokens, allowing gaps of any size.

    Each pass extends the prefixes by one token. A *state* holds a frequent prefix and the earliest
    position at which it ends in a line, so lines are never copied. A candidate is counted only if
    the subsequence left by dropping its first token is frequent.
    """
    lines, min_support = _lines_and_threshold(sequences, min_rows, min_share)

    def find_frequent(candidates: DataFrame, key: str) -> DataFrame:
        counts = candidates.groupBy(key).agg(F.sum("copies").alias("support"))
        return checkpoint(counts.filter(col("support") >= min_support))

    def to_lookup(frequent: DataFrame, join_key: str) -> DataFrame:
        return Lookup.of_stored(frequent.drop("support").toDF(join_key)).rows

    token = explode(array_distinct("tokens")).alias("token")
    frequent_tokens = find_frequent(lines.select("copies", token), "token")
    token_positions = checkpoint_columnar(
        _places(lines, to_lookup(frequent_tokens, "token"))
    )
    states = token_positions.select("seq_id", "token", get("positions", 0)).toDF(
        "seq_id", "prefix", "pos"
    )
    levels = []
    for length in range(2, max_length + 1):
        candidates = (
            repartition_for_fan_out(states, "seq_id")
            .join(token_positions.hint("merge"), "seq_id")
            .filter(col("last") > col("pos"))
            .withColumn("line", concat("prefix", lit(SEPARATOR), "token"))
            .withColumn("shorter", substr("line", instr("line", SEPARATOR) + 1))
        )
        pruned_candidates = (
            candidates.join(to_lookup(levels[-1], "shorter"), "shorter")
            if levels
            else candidates
        )
        levels.append(find_frequent(pruned_candidates, "line"))
        if length < max_length:
            next_pos = array_min(
                F.filter("positions", lambda position: position > col("pos"))
            )
            next_states = candidates.join(to_lookup(levels[-1], "line"), "line").select(
                "seq_id", "line", next_pos
            )
            states = checkpoint_columnar(next_states.toDF(*states.columns))
    return reduce(DataFrame.unionByName, levels).select(
        "line", size(split("line", SEPARATOR)).alias("pattern_len"), "support"
    )


def _places(lines: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return the sorted ``positions`` and ``last`` position of each frequent token in each line."""
    return (
        repartition_for_fan_out(lines, "seq_id")
        .select("seq_id", "copies", posexplode("tokens").alias("pos", "token"))
        .join(frequent_tokens, "token")
        .groupBy("seq_id", "copies", "token")
        .agg(
            sort_array(collect_list("pos")).alias("positions"),
            F.max("pos").alias("last"),
        )
    )
