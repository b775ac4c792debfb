"""Reports that run each corpus operator with production settings on a directory of Parquet tables.

Long outputs such as ids and spans are reduced to digests, so that two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from seqsieve.llm.bpe import BpeCodec
from seqsieve.llm.class_lm import ClassModel
from seqsieve.llm.embedding_dedup import embedding_groups
from seqsieve.llm.license_scan import scan_licenses
from seqsieve.llm.mixing import MixSettings, allocate_copies, cyclic_weights
from seqsieve.llm.quality import assess_quality
from seqsieve.llm.simhash import simhash_groups
from seqsieve.llm.style_tree import extract_main_text
from seqsieve.llm.token_ids import IdLayout, tokenizer_file
from seqsieve.llm.token_records import read_records, write_records
from seqsieve.runtime import scratch_path

MIX = MixSettings(cyclic_weights(5, 2, 1), share=1.0, max_repeats=3)
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
FOLDS = 10


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 5, 2, 1."""
    return allocate_copies(read_table(spark, data_dir), MIX)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's duplicate group and links at cosine similarity 0.95 or higher."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document.

    ``score`` is 1 for a phrase match, otherwise the highest containment score.
    """
    has_phrase = (size("places") > 0).cast("double")
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        greatest(has_phrase, array_max("matches.containment")).alias("score"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's BPE token ids and decoded text."""
    docs = read_table(spark, data_dir)
    codec = BpeCodec.compile(docs, tokenizer_file(WORD_TOKENIZER))
    return codec.encode(docs, IdLayout.PACKED, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class model trained on a 90% split. Null ids are held out."""
    docs = read_table(spark, data_dir)
    held_out = zeroifnull(crc32(col("doc_id").cast("string"))) % FOLDS == 0
    model = ClassModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, and report each one as it is read back."""
    path = scratch_path(spark, "records")
    write_records(
        read_table(spark, data_dir), path, tokenizer_file(BYTE_TOKENIZER), END_ID
    )
    return read_records(spark, path, IdLayout.PACKED).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    results = assess_quality(read_table(spark, data_dir))
    coverage_columns = [name for name in results.columns if "coverage" in name]
    return results.select(*results.drop(*coverage_columns).columns, *coverage_columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text extracted from each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and duplicate group, using a Hamming radius of 3."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_groups(read_table(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


REPORTS = [
    source_mix,
    embedding_duplicates,
    license_findings,
    bpe_round_trip,
    class_model_scores,
    record_round_trip,
    quality_verdicts,
    page_texts,
    simhash_duplicates,
]
