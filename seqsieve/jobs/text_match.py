"""End-to-end text jobs that read sequence and pattern lines and write one flag per sequence.

Each input is a file, directory or glob of UTF-8 text. A job writes headerless tab-separated rows
``line_no, line, true|false`` and returns the output directory.

The output goes to a new directory under the result path. Once complete, it fully supersedes the
previous result and is returned by :func:`seqsieve.sources.text.latest_result_path`. With
``direct``, the output goes to the result path itself, which must not exist yet. No job deletes or
overwrites anything under the result path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from seqsieve.operators.postings import Strategy
from seqsieve.operators.rules import Rule, contains_any
from seqsieve.runtime import checkpoint, scratch_scope
from seqsieve.sources.files import glob, qualify_path
from seqsieve.sources.text import (
    read_numbered_lines,
    read_text_lines,
    write_ordered_result,
    write_result_folder,
)


@scratch_scope()
def match_substrings(
    spark: SparkSession,
    sequences: str,
    patterns: str,
    result: str,
    direct: bool = False,
) -> str:
    """Flag lines that contain any pattern as a substring; write the result in input order."""
    flagged = flag_text(spark, sequences, patterns, result, Rule.SUBSTRING)
    return write_ordered_result(flagged, result, direct)


@scratch_scope()
def match_few_patterns(
    spark: SparkSession,
    sequences: str,
    patterns: str,
    result: str,
    direct: bool = False,
) -> str:
    """Match a large input against a small pattern file by shared transitions."""
    flagged = flag_text(spark, sequences, patterns, result, Rule.TRANSITION)
    return write_result_folder(flagged, result, direct)


@scratch_scope()
def match_few_sequences(
    spark: SparkSession,
    sequences: str,
    patterns: str,
    result: str,
    direct: bool = False,
    single_file: bool = True,
) -> str:
    """Match a small file against a large pattern input; write one part file in input order.

    The output is a single file regardless of size, unless ``single_file`` is false.
    """
    strategy = Strategy.BROADCAST_SEQUENCES
    flagged = flag_text(spark, sequences, patterns, result, Rule.TRANSITION, strategy)
    return write_ordered_result(flagged, result, direct, single_file)


@scratch_scope()
def match_both_large(
    spark: SparkSession,
    sequences: str,
    patterns: str,
    result: str,
    direct: bool = False,
) -> str:
    """Match two large inputs by shared transitions using a shuffle join."""
    flagged = flag_text(
        spark, sequences, patterns, result, Rule.TRANSITION, Strategy.SHUFFLE
    )
    return write_result_folder(flagged, result, direct)


@scratch_scope()
def match_runs(
    spark: SparkSession,
    sequences: str,
    patterns: str,
    result: str,
    direct: bool = False,
) -> str:
    """Flag lines that contain any pattern as a contiguous run of tokens."""
    flagged = flag_text(spark, sequences, patterns, result, Rule.RUN)
    return write_result_folder(flagged, result, direct)


def flag_text(
    spark: SparkSession,
    sequences: str,
    patterns: str,
    result: str,
    rule: Rule,
    strategy: Strategy = Strategy.BROADCAST_PATTERNS,
) -> DataFrame:
    """Validate the input and output paths and return the flagged rows to write to ``result``."""
    check_paths(spark, [sequences, patterns], result)
    sequence_df = read_numbered_lines(spark, sequences).withColumnRenamed(
        "line_no", "seq_id"
    )
    pattern_lines = read_text_lines(spark, patterns)
    if strategy is not Strategy.BROADCAST_SEQUENCES:
        # Duplicate patterns do not affect the flags. With few sequences, keeping them is cheaper
        # than the shuffle needed to deduplicate.
        pattern_lines = pattern_lines.distinct()
    pattern_df = checkpoint(
        pattern_lines.withColumn("pattern_id", monotonically_increasing_id())
    )
    return contains_any(sequence_df, pattern_df, rule, strategy).withColumnRenamed(
        "seq_id", "line_no"
    )


def check_paths(spark: SparkSession, inputs: list[str], result: str) -> None:
    """Raise an error unless all inputs exist and none overlaps ``result``."""
    if not all([*inputs, result]):
        raise ValueError(
            "the paths of the sequences, the patterns and the result are all required"
        )
    target = f"{qualify_path(spark, result)}/"
    for path in inputs:
        sources = [f"{source}/" for source in glob(spark, path)]
        if not sources:
            raise FileNotFoundError(f"input does not exist: {path}")
        if any(
            source.startswith(target) or target.startswith(source) for source in sources
        ):
            raise ValueError(f"result {result} overlaps input {path}")
