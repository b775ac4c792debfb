"""Select the part of a pattern to use as the join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size, struct

from seqsieve.operators.joins import Lookup


def select_rarest_parts(parts: DataFrame) -> DataFrame:
    """Select each pattern's least frequent part across all patterns, to avoid hot join keys.

    A part is the slice ``tokens`` at offset ``lead`` in the ``pattern`` of a ``pattern_id``.
    """
    part_counts = parts.groupBy("tokens").agg(count("*").alias("shared_by"))
    negated_length = (-size("tokens")).alias("shortness")
    return (
        parts.join(Lookup.of(part_counts).rows, "tokens")
        .groupBy("pattern_id")
        .agg(
            F.min(
                struct("shared_by", negated_length, "lead", "tokens", "pattern")
            ).alias("best")
        )
        .select("pattern_id", "best.pattern", "best.lead", "best.tokens")
    )
