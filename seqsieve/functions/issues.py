"""Data quality checks for lines that are valid input but affect match results unexpectedly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when

ISSUE_PATTERNS = {
    "empty": r"\A\z",
    "trailing_comma": r",\z",
    "empty_token": r"(?:\A|,),[^,]",
    "marker": r"(?:\A|,)NA(?:,|\z)",
    "leading_zero": r"(?:\A|,)0[0-9]+(?:,|\z)",
    "white_space": r"[ \t]",
    "non_ascii": r"[^\x00-\x7F]",
}


def line_issues(line: Column) -> Column:
    """Return the names of the line's issues, or an empty array if there are none."""
    checks = [
        when(line.rlike(regex), lit(name)) for name, regex in ISSUE_PATTERNS.items()
    ]
    return array_compact(array(when(line.isNull(), lit("null")), *checks))
