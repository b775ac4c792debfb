"""Exact integer arithmetic on ids and timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    make_dt_interval,
    shiftrightunsigned,
    to_date,
    xxhash64,
)

# Sentinel bounds for open-ended time ranges, in microseconds. No real timestamp reaches them.
MIN_TIME_MICROS = -(2**62)
MAX_TIME_MICROS = 2**62
# Longest IN list that Spark pushes down to Parquet as individual values by default.
MAX_PUSHDOWN_IN_VALUES = 10


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. Exact even for negative and 64-bit values."""
    divisor_column = lit(divisor).cast("long")
    truncated = call_function("div", value, divisor_column)
    return truncated - (value % divisor_column < 0).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, regardless of the session time zone."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this ignores the session time zone."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of :func:`epoch_micros`."""
    return duration // timedelta(microseconds=1)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def pushdown_isin(name: str, values: Sequence[int]) -> Column:
    """Build an IN predicate over sorted ``values`` that supports Parquet page skipping.

    A long IN list is pushed down only as a min/max range. A balanced tree of short IN lists pushes
    down every value and needs few comparisons per row.
    """

    def to_sql(subset: Sequence[int]) -> str:
        if len(subset) <= MAX_PUSHDOWN_IN_VALUES:
            return f"{name} IN ({', '.join(f'{value}L' for value in subset) or 'NULL'})"
        lo = subset[: len(subset) // 2]
        hi = subset[len(subset) // 2 :]
        return f"({name} <= {lo[-1]}L AND {to_sql(lo)} OR {name} >= {hi[0]}L AND {to_sql(hi)})"

    return expr(to_sql(values))


def single_bit_mask(bit_index: Column) -> Column:
    """Return a long with one bit set, at the position in the low six bits of ``bit_index``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
