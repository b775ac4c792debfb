"""Mask or shorten sequences by replacing matched token runs with pattern ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seqsieve.operators.rows import with_tokens
from seqsieve.operators.runs import replace_runs


def write_rewritten(sequences: DataFrame, patterns: DataFrame, path: str) -> DataFrame:
    """Write ``seq_id, line, replaced`` as a new Parquet table at ``path``, and return it."""
    rewritten = replace_runs(with_tokens(sequences), with_tokens(patterns))
    rewritten.write.parquet(path)
    return sequences.sparkSession.read.schema(rewritten.schema).parquet(path)
