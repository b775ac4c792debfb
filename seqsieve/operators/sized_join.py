"""A sort-merge join that keeps the rows sorted per task near or below a fixed limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from seqsieve.operators.joins import hashed_equal
from seqsieve.operators.rows import sample_sequences, rows_per_task, task_count
from seqsieve.runtime import checkpoint_with_aggregates

SAMPLED_ROWS_PER_TASK = 2000


def sample_step(spark: SparkSession) -> int:
    """Return the sampling interval N: join size is estimated from one in N sequences."""
    return max(1, rows_per_task(spark) // SAMPLED_ROWS_PER_TASK)


def sized_join(
    probes: DataFrame,
    keys: list[str],
    lookup: DataFrame,
    lookup_keys: list[str],
    lookup_rows: int,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join ``probes``, which must have a ``seq_id``, with a large ``lookup``.

    Adaptive execution sizes tasks by compressed bytes and never exceeds the session's shuffle
    partition count. This join derives the partition count from row counts instead. A skewed key
    with more probe rows than fit in a task is salted, and its lookup rows are replicated for each
    salt value. Probe counts are estimated from a sample, which affects only partitioning, not the
    result. Pass ``sample`` to reuse one already drawn at :func:`sample_step`.
    """
    spark = probes.sparkSession
    probe_exprs = [xxhash64(*keys)]
    lookup_exprs = [xxhash64(*lookup_keys)]
    condition = hashed_equal(keys, lookup_keys)
    target_rows = rows_per_task(spark)
    step = sample_step(spark)
    sample = sample_sequences(probes, step) if sample is None else sample
    by_key = sample.groupBy(probe_exprs[0].alias("_key"))
    key_counts, stats = checkpoint_with_aggregates(
        by_key.agg((count("*") * step).alias("load")),
        rows=F.sum("load"),
        heaviest=F.max("load"),
    )
    if stats["heaviest"] > target_rows:
        salt_counts = key_counts.select(
            "_key", ceil(col("load") / target_rows).alias("_shares")
        )
        hot_keys = broadcast(salt_counts.filter("_shares > 1"))
        num_salts = coalesce("_shares", lit(1))
        probe_salt = pmod(F.hash("seq_id"), num_salts).alias("_share")
        lookup_salt = explode(sequence(lit(0), num_salts - 1)).alias("_lookup_share")
        probes = probes.join(hot_keys, probe_exprs[0] == col("_key"), "left").select(
            *probes.columns, probe_salt
        )
        lookup = lookup.join(hot_keys, lookup_exprs[0] == col("_key"), "left").select(
            *lookup.columns, lookup_salt
        )
        probe_exprs.append(col("_share"))
        lookup_exprs.append(col("_lookup_share"))
        condition &= probe_exprs[1] == lookup_exprs[1]
    num_partitions = task_count(spark, stats["rows"] + lookup_rows)
    partitioned_lookup = lookup.repartition(num_partitions, *lookup_exprs).hint("merge")
    return (
        probes.repartition(num_partitions, *probe_exprs)
        .join(partitioned_lookup, condition)
        .drop("_share", "_lookup_share")
    )
