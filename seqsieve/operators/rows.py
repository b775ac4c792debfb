"""Helpers to tokenise, repartition, deduplicate and flag sequence and pattern rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from seqsieve.functions.tokens import tokenize
from seqsieve.runtime import checkpoint_with_aggregates

TASK_ROWS_SETTING = "spark.seqsieve.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000


def with_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens`` by tokenising ``line``, unless the column already exists."""
    if "tokens" in df.columns:
        return df
    return df.withColumn("tokens", tokenize(col("line")))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter and lambda that uses it, which makes
    array code quadratic. Wrapping the expression in a generator prevents this.
    """
    return df.select("*", explode(array(expr)).alias(name))


def repartition_for_fan_out(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` into at least one partition per core, ahead of a fan-out.

    Adaptive execution would size the partitions by their bytes before the fan-out and create too few.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), key
    )


def sample_sequences(df: DataFrame, step: int) -> DataFrame:
    """Sample about one in ``step`` sequences by id hash. The filter runs before any explode."""
    return df.filter(pmod(xxhash64("seq_id"), lit(step)) == 0)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and sorts or groups the rows in bounded memory."""
    return max(
        row_count // rows_per_task(spark) + 1, spark.sparkContext.defaultParallelism
    )


def repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint and count ``df``, then repartition by ``keys`` into :func:`task_count` partitions.

    Adaptive execution uses the compressed size, but rows of ids are many times larger in memory.
    """
    checkpointed, stats = checkpoint_with_aggregates(df, rows=count("*"))
    return checkpointed.repartition(task_count(df.sparkSession, stats["rows"]), *keys)


def deduplicate_with_counts(df: DataFrame, id_column: str, *key_cols: str) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping each group's smallest id and its size as ``copies``.

    Downstream work then does not grow with the number of duplicates.
    """
    return df.groupBy(*key_cols).agg(
        F.min(id_column).alias(id_column), count("*").alias("copies")
    )


def expand_to_duplicates(
    patterns: DataFrame, deduplicated: DataFrame, results: DataFrame
) -> DataFrame:
    """Join the ``results`` of the ``deduplicated`` rows back to all patterns, null where missing."""
    key_cols = [
        name for name in deduplicated.columns if name not in ("pattern_id", "copies")
    ]
    results_by_key = (
        deduplicated.drop("copies").join(results, "pattern_id").drop("pattern_id")
    )
    return patterns.join(results_by_key, key_cols, "left")


def with_flag(
    sequences: DataFrame, hits: DataFrame, name: str = "matched"
) -> DataFrame:
    """Add a boolean column indicating whether the sequence's ``seq_id`` occurs in ``hits``."""
    flags = hits.select("seq_id").distinct().withColumn(name, lit(True))
    return fill_flags(attach_flags(sequences, flags), name)


def with_flags(
    sequences: DataFrame, flag_sources: Mapping[str, Column | DataFrame]
) -> DataFrame:
    """Add a boolean column for each name, from either a row predicate or a DataFrame of hits.

    All hits are combined in one aggregation and joined back once.
    """
    hits_by_flag = {
        name: source
        for name, source in flag_sources.items()
        if isinstance(source, DataFrame)
    }
    for name, predicate in flag_sources.items():
        if name not in hits_by_flag:
            sequences = with_column_evaluated_once(sequences, name, predicate)
    if not hits_by_flag:
        return sequences
    tagged_hits = (
        hits.select("seq_id", lit(name).alias("flag"))
        for name, hits in hits_by_flag.items()
    )
    flags = (
        reduce(DataFrame.union, tagged_hits)
        .groupBy("seq_id")
        .agg(*(bool_or(col("flag") == name).alias(name) for name in hits_by_flag))
    )
    return reduce(fill_flags, hits_by_flag, attach_flags(sequences, flags))


def with_hits(
    sequences: DataFrame, matches: DataFrame, weight_column: str
) -> DataFrame:
    """Add ``first_pattern_id`` and ``hits``, the sum of ``weight_column`` over a sequence's matches."""
    hit_counts = matches.groupBy("seq_id").agg(
        F.sum(weight_column).alias("hits"),
        F.min("pattern_id").alias("first_pattern_id"),
    )
    return attach_flags(sequences, hit_counts).fillna(0, ["hits"])


def attach_flags(sequences: DataFrame, flags: DataFrame) -> DataFrame:
    """Join per-sequence results back to all sequences. Those without a result get nulls."""
    return sequences.join(flags, "seq_id", "left")


def fill_flags(sequences: DataFrame, name: str = "matched") -> DataFrame:
    """Fill null flags with false, since a sequence without candidates matches nothing."""
    return sequences.withColumn(name, coalesce(name, lit(False)))
