"""Data ingestion: line numbering for raw files and line-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from seqsieve.jobs.validation import validate_lines
from seqsieve.plans import sql
from seqsieve.runtime import scratch_path
from seqsieve.sources.tables import Tables, repartition_input
from seqsieve.sources.text import number_file_lines


def numbered_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the input files, numbered consecutively within each folder."""
    return number_file_lines(Tables(spark, data_dir).read("line_files"))


NUMBERED_FILE_LINES_SQL = f"""
WITH {sql.FILE_LINES}
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_name, line_no) - 1 AS line_no,
       file_name, line
FROM file_lines"""


def line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine sequence and bulk pattern lines that fail validation, and list their issues."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "validated")

    def validate_table(side: str, table: str, key: str) -> DataFrame:
        quarantine = validate_lines(
            repartition_input(tables.read(table), key), f"{path}/{table}"
        ).quarantine
        issues = quarantine.select(lit(side), key, explode("issues"))
        return issues.toDF("side", "line_id", "issue")

    return validate_table("A", "seq_lines", "seq_id").union(
        validate_table("B", "bulk_patterns", "pattern_id")
    )


LINE_VALIDATION_SQL = """
WITH lines AS (
    SELECT 'A' AS side, seq_id AS line_id, line FROM seq_lines
    UNION ALL SELECT 'B', pattern_id, line FROM bulk_patterns),
fields AS (
    SELECT side, line_id, unnest(string_split(rtrim(line, ','), ',')) AS field
    FROM lines WHERE rtrim(line, ',') <> '')
SELECT side, line_id, 'null' AS issue FROM lines WHERE line IS NULL
UNION SELECT side, line_id, 'empty' FROM lines WHERE line = ''
UNION SELECT side, line_id, 'trailing_comma' FROM lines WHERE ends_with(line, ',')
UNION SELECT side, line_id, 'empty_token' FROM fields WHERE field = ''
UNION SELECT side, line_id, 'marker' FROM fields WHERE field = 'NA'
UNION SELECT side, line_id, 'leading_zero' FROM fields WHERE regexp_full_match(field, '0[0-9]+')
UNION SELECT side, line_id, 'white_space' FROM lines
      WHERE contains(line, ' ') OR contains(line, chr(9))
UNION SELECT side, line_id, 'non_ascii' FROM lines WHERE strlen(line) > length(line)"""
