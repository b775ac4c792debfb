"""Array helpers. Indices are zero-based, and out-of-range indices never raise an error."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    from_json,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def window(values: Column, start: Column | int, length: Column | int) -> Column:
    """Return up to ``length`` elements from ``start``. Negative arguments are clamped to zero."""
    return F.slice(values, _clamp_non_negative(start) + 1, _clamp_non_negative(length))


def _clamp_non_negative(value: Column | int) -> Column | int:
    return max(value, 0) if isinstance(value, int) else greatest(value, lit(0))


def after(values: Column, count: Column | int) -> Column:
    """Return the array without its first ``count`` elements."""
    return window(values, count, size(values))


def reverse_slice_before(values: Column, end: Column, length: Column) -> Column:
    """Return up to ``length`` elements immediately before index ``end``, in reverse order."""
    return reverse(window(values, end - length, least(end, length)))


def integers(first: Column | int, last: Column | int, step: Column | int = 1) -> Column:
    """Return ``first`` to ``last`` inclusive. Unlike ``sequence``, empty if ``last < first``."""
    first, last = lit(first), lit(last)
    return when(first <= last, sequence(first, last, lit(step))).otherwise(array())


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def json_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON, which avoids one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
