"""Match token runs in which a wildcard matches any single token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    zip_with,
)

from seqsieve.functions.arrays import integers, window
from seqsieve.operators.joins import Lookup
from seqsieve.operators.rows import with_column_evaluated_once
from seqsieve.operators.runs import RunFinder
from seqsieve.operators.tolerant.parts import select_rarest_parts


def wildcard_runs(
    sequences: DataFrame, patterns: DataFrame, wildcard: str = "*"
) -> DataFrame:
    """Return ``seq_id, pattern_id, first_pos, occurrences`` for each matching pair."""
    anchored_runs = _runs_around_literals(sequences, patterns, wildcard)
    wildcard_only = patterns.filter(array_distinct("tokens") == array(lit(wildcard)))
    max_length = wildcard_only.agg(F.max(size("tokens"))).first()[0]
    if max_length is None:
        return anchored_runs
    return anchored_runs.unionByName(
        _wildcard_only_runs(sequences, wildcard_only, max_length)
    )


def _runs_around_literals(
    sequences: DataFrame, patterns: DataFrame, wildcard: str
) -> DataFrame:
    finder = RunFinder(
        select_rarest_parts(_literal_parts(patterns, wildcard)), "pattern", "lead"
    )
    start = col("start_pos") - col("lead")
    length = size("pattern")
    in_bounds = (start >= 0) & (start + length <= size("tokens"))
    candidates = finder.occurrences(sequences, "tokens").filter(in_bounds)
    candidates = with_column_evaluated_once(
        candidates, "seen", window(col("tokens"), start, length)
    )
    token_matches = zip_with(
        "pattern", "seen", lambda expected, actual: expected.isin(wildcard, actual)
    )
    return (
        with_column_evaluated_once(candidates, "fits", array_min(token_matches))
        .filter("fits")
        .groupBy("seq_id", "pattern_id")
        .agg(F.min(start).alias("first_pos"), count("*").alias("occurrences"))
    )


def _literal_parts(patterns: DataFrame, wildcard: str) -> DataFrame:
    """Split each pattern on wildcards into non-empty literal parts."""
    pattern = col("pattern")
    offset = col("opening") + 1
    boundaries = F.filter(
        sequence(lit(-1), size(pattern)),
        lambda pos: coalesce(get(pattern, pos) == wildcard, lit(True)),
    )
    return (
        patterns.select("pattern_id", col("tokens").alias("pattern"))
        .withColumn("breaks", boundaries)
        .select("*", posexplode("breaks").alias("nth", "opening"))
        .withColumn(
            "tokens", window(pattern, offset, get("breaks", col("nth") + 1) - offset)
        )
        .filter(size("tokens") > 0)
        .select("pattern_id", "pattern", offset.alias("lead"), "tokens")
    )


def _wildcard_only_runs(
    sequences: DataFrame, patterns: DataFrame, max_length: int
) -> DataFrame:
    """Join wildcard-only patterns on length, since they match at every in-bounds position."""
    lengths = patterns.select("pattern_id", size("tokens").alias("pattern_len"))
    return (
        sequences.select("seq_id", size("tokens").alias("seq_len"))
        .withColumn(
            "pattern_len", explode(integers(1, least("seq_len", lit(max_length))))
        )
        .join(Lookup.of(lengths).rows, "pattern_len")
        .select(
            "seq_id",
            "pattern_id",
            lit(0).alias("first_pos"),
            (col("seq_len") - col("pattern_len") + 1).cast("long").alias("occurrences"),
        )
    )
