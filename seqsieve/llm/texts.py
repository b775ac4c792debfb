"""Helpers for running Arrow UDFs over whole texts in bounded memory and building row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from seqsieve.llm import ragged
from seqsieve.runtime import checkpoint_columnar, ship_package

CHUNK_BYTES = 2**21


def chunk_texts(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.StringArray]:
    """Yield chunks of whole texts totalling about ``target_bytes``. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for chunk in ragged.chunk_slices(sizes, target_bytes):
        yield texts[chunk].cast(pa.string()).fill_null("")


def map_texts(
    df: DataFrame,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to chunks of ``column`` as an Arrow UDF that returns ``return_type``."""
    ship_package(df.sparkSession)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, chunk_texts(batch))

    # Mark the UDF nondeterministic so Catalyst does not copy it into every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(
        col(column).cast("string")
    )


def materialise_scan(docs: DataFrame, scan: Column) -> DataFrame:
    """Checkpoint the fields of ``scan`` with ``doc_id`` and a unique ``row`` id as a join key."""
    row_id = monotonically_increasing_id().alias("row")
    scanned = docs.select(row_id, "doc_id", scan.alias("scan"))
    return checkpoint_columnar(scanned.select("row", "doc_id", "scan.*"))


def row_key() -> Column:
    """Build a composite key of document id and text hash, as ids may be null or duplicated.

    Keys are never null, so they are safe to join on. They sort by id, with null ids last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def wrap_rows_in_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so that ``columns`` can be added without name collisions."""
    aliased = (value.alias(name) for name, value in columns.items())
    return docs.select(struct("*").alias("row"), *aliased)
