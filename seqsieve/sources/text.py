"""Read numbered lines from text files, and read and write match results as TSV."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    replace,
    size,
    substring,
    substring_index,
    url_decode,
    when,
)

from seqsieve.functions.tokens import file_lines
from seqsieve.operators.joins import Lookup
from seqsieve.operators.ordering import with_preceding_sum
from seqsieve.runtime import checkpoint, checkpoint_columnar
from seqsieve.sources.commits import (
    SUCCESS_MARKER_OPTIONS,
    SNAPSHOT,
    latest_version,
    iter_live_commits,
    new_commit_path,
)
from seqsieve.sources.files import exists, write_bytes

RESULT_COLUMNS = ["line_no", "line", "matched"]
RESULT_SCHEMA = "line_no bigint, line string, matched boolean"

# Quote only where needed, escape quotes by doubling them, and preserve all other characters. An
# empty string is written as "", and a null as an empty field.
TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark silently returns no rows for a directory with only subdirectories. This guard file is plain
# text with a .gz extension, so such a read fails instead, with the file name in the error.
READ_GUARD = "read-the-newest-finished-subfolder-not-this-folder.gz"
READ_GUARD_TEXT = b"Each run has a numbered subfolder here. The result is the last one with a _SUCCESS file.\n"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a ``line`` column, preserving blank lines and quotes."""
    return spark.read.text(path).select(make_valid_utf8("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a consecutive, zero-based ``line_no`` across files in path order.

    A line's number is its position in its file split plus the line count of all preceding splits,
    so the lines themselves are neither sorted nor shuffled. The scan is checkpointed because split
    boundaries can change between scans, for example after the cluster scales down.
    """
    raw_lines = checkpoint_columnar(
        spark.read.text(path).select(
            lit(path).alias("input"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("scan_id"),
            make_valid_utf8("value").alias("line"),
        )
    )
    # The window stays small: one row per split, and Spark already lists those to plan the scan.
    decoded_path = _decode_uri(col("file"))
    running_count = F.sum("lines").over(
        Window.partitionBy("input").orderBy(decoded_path, "split")
    )
    offsets = (
        raw_lines.groupBy("input", "file", "split")
        .agg(F.max("scan_id").alias("last_id"), count("*").alias("lines"))
        .select("file", "split", (running_count - 1 - col("last_id")).alias("shift"))
    )
    return raw_lines.join(Lookup.of(offsets).rows, ["file", "split"]).select(
        (col("scan_id") + col("shift")).alias("line_no"), "line"
    )


def stream_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream one ``file_name, file_text`` row for each file that arrives in ``path``."""
    return spark.readStream.text(path, wholetext=True).select(
        _decode_uri(col("_metadata.file_name")).alias("file_name"),
        make_valid_utf8("value").alias("file_text"),
    )


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def split_files(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``file_text`` into ``*keep_cols, line_no, line`` rows, numbered within each file."""
    lines = posexplode(file_lines(col("file_text"))).alias("line_no", "line")
    return files.select(*keep_cols, lines).withColumn(
        "line_no", col("line_no").cast("long")
    )


def number_file_lines(files: DataFrame) -> DataFrame:
    """Like :func:`split_files`, but number lines across each ``folder`` in ``file_name`` order."""
    line_count = size(file_lines(col("file_text"))).alias("lines")
    line_counts = checkpoint(files.select("folder", "file_name", line_count))
    offsets = with_preceding_sum(
        line_counts, "offset", col("lines"), ["folder"], ["file_name"]
    )
    files_with_offsets = files.join(offsets, ["folder", "file_name"])
    return split_files(files_with_offsets, "folder", "file_name", "offset").select(
        "folder", (col("offset") + col("line_no")).alias("line_no"), "file_name", "line"
    )


def latest_result_path(spark: SparkSession, path: str) -> str:
    """Return the directory containing the part files of the latest committed result at ``path``."""
    if exists(spark, f"{path}/_SUCCESS"):
        return path
    for commit in iter_live_commits(spark, path):
        return commit.path
    raise FileNotFoundError(f"no finished result at {path}")


def _next_result_path(spark: SparkSession, path: str, direct: bool) -> str:
    if exists(spark, path if direct else f"{path}/_SUCCESS"):
        raise FileExistsError(
            f"{path} is in use, and nothing there is ever overwritten"
        )
    if direct:
        return path
    if not exists(spark, f"{path}/{READ_GUARD}"):
        write_bytes(spark, f"{path}/{READ_GUARD}", READ_GUARD_TEXT)
    return new_commit_path(path, latest_version(spark, path) + 1, SNAPSHOT)


def write_result_folder(result: DataFrame, path: str, direct: bool = False) -> str:
    """Write TSV part files, quoting lines where needed, and return the output directory.

    By default, output goes to a new subdirectory of ``path`` that supersedes earlier ones once
    committed. With ``direct``, it goes to ``path`` itself, which must not already exist.
    """
    output_dir = _next_result_path(result.sparkSession, path, direct)
    result.select(*RESULT_COLUMNS).write.options(
        **TSV_OPTIONS, **SUCCESS_MARKER_OPTIONS
    ).csv(output_dir)
    return output_dir


def read_result_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest output of :func:`write_result_folder`, failing on malformed rows."""
    # Spark also parses a quoted empty field as null, so set nullValue to a unique sentinel.
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    reader = spark.read.schema(RESULT_SCHEMA).options(**TSV_OPTIONS, **strict_options)
    return reader.csv(latest_result_path(spark, path))


def write_ordered_result(
    result: DataFrame, path: str, direct: bool = False, single_file: bool = False
) -> str:
    """Like :func:`write_result_folder`, but unquoted and sorted by ``line_no`` across part files.

    The write fails if a line is null or contains a line break, as this format cannot represent
    either. With ``single_file``, one task writes a single part file.
    """
    output_dir = _next_result_path(result.sparkSession, path, direct)
    partitioned = (
        result.repartition(1) if single_file else result.repartitionByRange("line_no")
    )
    row = concat_ws("\t", *(col(name).cast("string") for name in RESULT_COLUMNS))
    is_valid = ~col("line").contains("\n") & ~col("line").contains("\r")
    error = raise_error(
        format_string("line %s is null or holds a line break", "line_no")
    )
    rows = partitioned.sortWithinPartitions("line_no").select(
        when(is_valid, row).otherwise(error)
    )
    rows.write.options(**SUCCESS_MARKER_OPTIONS).text(output_dir)
    return output_dir


def read_ordered_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest output of :func:`write_ordered_result`, splitting on first and last tab."""
    row = col("value")
    line_no = substring_index(row, "\t", 1)
    matched = substring_index(row, "\t", -1)
    line_length = length(row) - length(line_no) - length(matched) - 2
    return spark.read.text(latest_result_path(spark, path)).select(
        line_no.cast("long").alias("line_no"),
        substring(row, length(line_no) + 2, line_length).alias("line"),
        matched.cast("boolean").alias("matched"),
    )
