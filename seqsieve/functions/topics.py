"""Topics: the join keys of the transition rule.

A topic is a ``(from_token, to_token)`` pair. It is either a *transition* (two adjacent tokens) or
a *singleton* (a token paired with a marker).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    concat,
    greatest,
    instr,
    left,
    length,
    lit,
    size,
    substr,
    when,
)

from seqsieve.functions.arrays import window
from seqsieve.functions.tokens import SEPARATOR

TOPIC_COLUMNS = ["from_token", "to_token"]

# Default to_token of a singleton. It is indistinguishable from a literal NA token.
SINGLETON_MARKER = "NA"
# Marker that cannot collide with any token of a comma-separated line.
CLEAN_MARKER = SEPARATOR


def transitions(tokens: Column) -> Column:
    """Return the ``n - 1`` pairs of adjacent tokens, in line order."""
    num_pairs = size(tokens) - 1
    return _topics(window(tokens, 0, num_pairs), window(tokens, 1, num_pairs))


def singletons(tokens: Column, marker: str = SINGLETON_MARKER) -> Column:
    """Return one ``(token, marker)`` pair per token, in line order."""
    return _topics(tokens, array_repeat(lit(marker), size(tokens)))


def sequence_topics(tokens: Column, marker: str = SINGLETON_MARKER) -> Column:
    """Return a sequence's topics: its transitions followed by its singletons."""
    return concat(transitions(tokens), singletons(tokens, marker))


def pattern_topics(tokens: Column, marker: str = SINGLETON_MARKER) -> Column:
    """Return a pattern's topics: its transitions, or its singleton if it has only one token."""
    return when(size(tokens) == 1, singletons(tokens, marker)).otherwise(
        transitions(tokens)
    )


def match_threshold(pattern_len: Column) -> Column:
    """Return the cocount required for a match, which is the pattern's number of topics."""
    return greatest(pattern_len - 1, lit(1))


def topic_text(from_token: Column, to_token: Column) -> Column:
    """Serialize a topic as a length-prefixed string that is unambiguous for any token content."""
    return concat(length(from_token).cast("string"), lit(":"), from_token, to_token)


def parse_topic_text(text: Column) -> list[Column]:
    """Parse the output of :func:`topic_text` into ``from_token`` and ``to_token`` columns."""
    colon_pos = instr(text, ":")
    from_len = left(text, colon_pos - 1).cast("int")
    return [
        substr(text, colon_pos + 1, from_len).alias("from_token"),
        substr(text, colon_pos + 1 + from_len).alias("to_token"),
    ]


def _topics(from_tokens: Column, to_tokens: Column) -> Column:
    return arrays_zip(from_tokens.alias("from_token"), to_tokens.alias("to_token"))
