"""Convert order line items, clickstreams and documents to token sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    lit,
    posexplode,
    struct,
    to_date,
)

from seqsieve.functions.tokens import join_tokens, words
from seqsieve.operators.histories import concatenate, concatenate_by_time
from seqsieve.operators.rows import with_tokens


def order_sequences(lineitem: DataFrame) -> DataFrame:
    """Build a sequence of integer quantities for each order, sorted by line number.

    ``seq_id`` is the order key. Duplicate line items are pre-aggregated to reduce the number of
    rows collected for very large orders.
    """
    quantity = col("l_quantity")
    token = quantity.cast("long").cast("string")
    token_chunks = (
        lineitem.filter((quantity >= -(2.0**63)) & (quantity < 2.0**63))
        .groupBy(col("l_orderkey").alias("seq_id"), "l_linenumber", "l_quantity")
        .agg(count("*").cast("int").alias("repeats"))
        .withColumn("tokens", array_repeat(token, col("repeats")))
    )
    nulls_last = col("l_linenumber").isNull().alias("unnumbered")
    orders = concatenate(
        token_chunks, ["seq_id"], [nulls_last, "l_linenumber", "l_quantity"]
    )
    return orders.withColumn("line", join_tokens(col("tokens")))


def click_sequences(events: DataFrame) -> DataFrame:
    """Build time-ordered event type sequences with ``(user_id, event_date)`` as ``seq_id``."""
    token_chunks = events.dropna(subset=["user_id", "ts", "event_type"]).withColumns(
        {"event_date": to_date("ts"), "tokens": array("event_type")}
    )
    return concatenate_by_time(
        token_chunks, ["user_id", "event_date"], "ts", "event_id"
    ).select(
        struct("user_id", "event_date").alias("seq_id"),
        "tokens",
        join_tokens(col("tokens")).alias("line"),
    )


def tokenize_words(texts: DataFrame, id_column: str, id_alias: str) -> DataFrame:
    """Tokenize ``text`` into words, returning the ID (as ``id_alias``), ``line`` and ``tokens``."""
    return texts.select(id_column, "text", words(col("text"))).toDF(
        id_alias, "line", "tokens"
    )


def create_pattern_table(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Create a small pattern table from comma-separated ``lines``, with zero-based IDs."""
    exploded = posexplode(lit(list(lines)).cast("array<string>")).alias(
        "pattern_id", "line"
    )
    patterns = spark.range(1, numPartitions=1).select(exploded)
    return with_tokens(
        patterns.withColumn("pattern_id", col("pattern_id").cast("long"))
    )
