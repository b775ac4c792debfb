"""Join strategy selection based on measured data size.

Spark's size estimates ignore ``explode``, which produces nearly every table here. The lookup side
of a join is therefore measured, then broadcast if it fits the budget and shuffled otherwise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from seqsieve.runtime import checkpoint_with_aggregates

BROADCAST_SETTING = "spark.seqsieve.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

UNBOUNDED = math.inf
ROW_OVERHEAD_BYTES = 32
WORD_BYTES = 8


def fits_broadcast(spark: SparkSession, size: float) -> bool:
    """Return whether ``size`` bytes fit the broadcast budget. A budget of 0 rejects any size."""
    return size < int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on each row's memory usage in a join's hash table."""
    field_sizes = (_value_bytes(col(field.name), field.dataType) for field in df.schema)
    return sum(field_sizes, lit(ROW_OVERHEAD_BYTES).cast("long"))


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return 2 * WORD_BYTES + sum(
            _value_bytes(value[f.name], f.dataType) for f in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif not isinstance(data_type, ArrayType):
        return WORD_BYTES
    elif isinstance(data_type.elementType, StringType):
        payload_bytes = (
            octet_length(concat_ws("", value)) + array_size(value) * 2 * WORD_BYTES
        )
    else:
        payload_bytes = aggregate(
            value, lit(0), lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
    return 3 * WORD_BYTES + coalesce(payload_bytes, lit(0))


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Run one aggregation to estimate the memory needed to broadcast ``df``."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


@dataclass(frozen=True)
class Lookup:
    """The lookup side of a join, with a broadcast or sort-merge join hint.

    A side that is too large to broadcast is read from storage. Both join inputs then come
    directly from a shuffle, the only plan shape in which adaptive execution splits a skewed key.
    """

    rows: DataFrame
    is_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, at_most: float = UNBOUNDED) -> Lookup:
        """Checkpoint and measure ``df``, unless its byte bound ``at_most`` fits the budget."""
        if fits_broadcast(df.sparkSession, at_most):
            return cls(broadcast(df), True)
        checkpointed, metrics = checkpoint_with_aggregates(
            df, size=F.sum(row_bytes(df))
        )
        return cls.of_stored(checkpointed, metrics["size"])

    @classmethod
    def of_stored(cls, df: DataFrame, size: float | None = None) -> Lookup:
        """Build a lookup from a ``df`` read directly from storage, measuring ``size`` if omitted."""
        if fits_broadcast(
            df.sparkSession, estimate_broadcast_bytes(df) if size is None else size
        ):
            return cls(broadcast(df), True)
        return cls(df.hint("merge"), False)

    def probe(
        self, sequences: DataFrame, probes: DataFrame, on: str | Column
    ) -> DataFrame:
        """Join ``probes`` (``sequences`` exploded by join key) to the lookup, keeping all columns."""
        hits = probes.join(self.rows, on)
        return hits if self.is_broadcast else rejoin_sequences(hits, sequences)


def rejoin_sequences(hits: DataFrame, sequences: DataFrame) -> DataFrame:
    """Drop the sequence columns from ``hits`` and join them back from ``sequences``.

    This lets Catalyst prune those columns from the upstream shuffles, so a long sequence is not
    shuffled once per join key.
    """
    payload_columns = [name for name in sequences.columns if name != "seq_id"]
    return hits.drop(*payload_columns).join(sequences.hint("merge"), "seq_id")


def hashed_equal(left: list[str], right: list[str]) -> Column:
    """Build an exact equi-join condition whose join key is a single 64-bit hash of the columns.

    Spark probes and sorts a single long about twice as fast as strings or arrays. The values are
    still compared, using ``between`` so that Catalyst does not add them to the join key.
    """
    condition = xxhash64(*left) == xxhash64(*right)
    for left_name, right_name in zip(left, right, strict=True):
        condition &= col(left_name).between(col(right_name), col(right_name))
    return condition
