"""Split file contents into lines and lines into tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    lit,
    regexp_replace,
    rtrim,
    size,
    split,
    when,
)

SEPARATOR = ","
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def tokenize(line: Column) -> Column:
    """Split a line on commas into untrimmed tokens.

    Trailing empty tokens are dropped; leading and interior ones are kept. An empty line yields one
    empty token. A null line or a line containing only commas yields no tokens.
    """
    trimmed = rtrim(line, lit(SEPARATOR))
    return (
        when(line == "", array(lit("")))
        .when(trimmed != "", split(trimmed, SEPARATOR))
        .otherwise(array())
    )


def join_tokens(tokens: Column) -> Column:
    """Join ``tokens`` into a comma-separated line."""
    return array_join(tokens, SEPARATOR)


def to_delimited_text(tokens: Column) -> Column:
    """Encode ``tokens`` so that a substring match is equivalent to a contiguous token match.

    Each token is delimited on both sides by 0xFF, which never occurs in valid UTF-8. Returns null
    if there are no tokens.
    """
    delim = lit(b"\xff").cast("string")
    empty = lit("")
    return when(
        size(tokens) > 0, call_function("concat_ws", delim, empty, tokens, empty)
    )


def words(text: Column) -> Column:
    """Split text on each space, keeping empty tokens. Null text yields an empty array."""
    return coalesce(split(text, " "), array())


def file_lines(text: Column) -> Column:
    """Split the contents of a file into lines, as a line reader would.

    One leading byte-order mark is stripped. CRLF, LF and a lone CR are all line terminators. Text
    after the last terminator counts as a line unless it is empty.
    """
    body = regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    trimmed = regexp_replace(body, r"(?:\r\n|\n|\r)\z", "")
    return when(body != "", split(trimmed, r"\r\n|\n|\r")).otherwise(array())
