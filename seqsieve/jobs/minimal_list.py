"""Remove patterns that are redundant for any-pattern token-run matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seqsieve.operators.pattern_lists import classify_redundancy
from seqsieve.operators.rows import with_tokens
from seqsieve.runtime import checkpoint


def write_minimal_list(patterns: DataFrame, path: str) -> DataFrame:
    """Write the non-redundant patterns to a new ``path``.

    Returns ``status`` and ``covered_by`` for every input pattern.
    """
    classified = checkpoint(classify_redundancy(with_tokens(patterns)).drop("tokens"))
    classified.filter(col("status") == "kept").drop(
        "status", "covered_by"
    ).write.parquet(path)
    return classified.select("pattern_id", "status", "covered_by")
