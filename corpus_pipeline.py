"""Prepare training tokens from raw documents: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, including extra columns of any name. Empty input
produces empty output at every stage, and text is never truncated.

Usage: spark-submit corpus_pipeline.py DATA_FOLDER RESULT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from seqsieve.llm.bpe import BpeCodec
from seqsieve.llm.mixing import mix_sources
from seqsieve.llm.quality import drop_low_quality
from seqsieve.llm.queries import MIX, WORD_TOKENIZER, read_table
from seqsieve.llm.secret_scan import redact_secrets
from seqsieve.llm.simhash import SimHashSettings, drop_near_duplicates
from seqsieve.llm.token_ids import tokenizer_file
from seqsieve.runtime import (
    build_session,
    checkpoint_columnar,
    scratch_path,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact leaked credentials and update ``n_chars``. Keeps all rows; null text stays null."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so each source, including null, reaches its target share of the words."""
    return mix_sources(docs, MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` and hash the decoded text. Null text has no tokens."""
    encoded = BpeCodec.compile(docs, tokenizer_file(WORD_TOKENIZER)).encode(
        docs, decoded=True
    )
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


@scratch_scope()
def write(spark: SparkSession, sf_dir: str, result: str) -> None:
    """Run all stages on the documents in ``sf_dir`` and write a new Parquet table to ``result``.

    Intermediate tables are checkpointed to the shared directory and released at the end.
    """
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir)
    for stage in upstream_stages:
        docs = checkpoint_columnar(stage(spark, docs, sf_dir))
    final_stage(spark, docs, sf_dir).write.parquet(result)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the result."""
    result_path = scratch_path(spark, "tokens")
    write(spark, sf_dir, result_path)
    return spark.read.parquet(result_path)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    write(build_session(), *sys.argv[1:])
