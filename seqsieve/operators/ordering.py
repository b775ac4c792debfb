"""Running aggregates that remain parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from seqsieve.runtime import checkpoint_with_aggregates

Aggregate = Callable[[Column | str], Column]
PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_preceding_sum(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same ``keys``; 0 for the first."""
    return _with_running_aggregate(
        df,
        name,
        value,
        keys,
        order_by,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def with_preceding_min(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the minimum ``value`` over preceding rows with the same ``keys``; null for the first."""
    return _with_running_aggregate(df, name, value, keys, order_by, F.min, least)


def _with_running_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregate: Aggregate,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per range partition and combine it with the aggregate carried
    over from preceding partitions. A plain window over ``keys`` would send each key to one task.

    ``keys`` must not be null, and ``order_by`` must uniquely order the rows within each key.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slab", spark_partition_id()
    )
    checkpointed, metrics = checkpoint_with_aggregates(
        partitioned, last_slab=F.max("_slab")
    )
    if metrics["last_slab"]:
        # Only a partition's first key can continue from an earlier partition, so there is at most
        # one carry-over row per partition.
        carryover = broadcast(
            _preceding_partition_aggregates(checkpointed, value, keys, aggregate)
        )
        with_carryover = checkpointed.join(carryover, [*keys, "_slab"], "left")
    else:
        with_carryover = checkpointed.withColumn("_carry", lit(None))
    window_spec = (
        Window.partitionBy(*keys, "_slab")
        .orderBy(*order_by)
        .rowsBetween(*PRECEDING_ROWS)
    )
    running_value = combine(aggregate(value).over(window_spec), col("_carry"))
    return with_carryover.select(*df.columns, running_value.alias(name))


def _preceding_partition_aggregates(
    df: DataFrame, value: Column, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    window_spec = (
        Window.partitionBy(*keys).orderBy("_slab").rowsBetween(*PRECEDING_ROWS)
    )
    return (
        df.groupBy(*keys, "_slab")
        .agg(aggregate(value).alias("_total"))
        .select(*keys, "_slab", aggregate("_total").over(window_spec).alias("_carry"))
        .dropna(subset="_carry")
    )
