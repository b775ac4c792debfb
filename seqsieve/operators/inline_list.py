"""Transition matching for a short pattern list, as a single expression over a sequence's tokens.

The list is inlined in the plan as a literal lookup table, so matching needs no join or shuffle.
Each topic occurrence that a sequence shares with a pattern counts as a *vote* for that pattern. A
pattern matches if the sorted votes contain it at both some index ``i`` and ``i + threshold - 1``.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    get,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from seqsieve.functions.arrays import bind, json_literal
from seqsieve.functions.topics import TOPIC_COLUMNS, pattern_topics
from seqsieve.operators.joins import fits_broadcast
from seqsieve.operators.postings import postings

# A pattern list is only inlined if it is within all three limits.
MAX_POSTINGS = 2048
MAX_POSTINGS_PER_TOKEN = 128
MAX_TOPIC_BYTES = 2048

# Spark map lookups are linear scans, so the table is an array of this many small maps.
BUCKETS = 2**10


class InlineList:
    """An inline lookup table of a short pattern list's postings, keyed by their first token."""

    def __init__(self, posting_rows: list[Row], marker: str):
        thresholds = Counter((row.pattern_id, row.weight) for row in posting_rows)
        patterns = sorted(thresholds)
        index_by_id = {
            pattern_id: index for index, (pattern_id, _) in enumerate(patterns)
        }
        buckets = [defaultdict(list) for _ in range(BUCKETS)]
        for row in posting_rows:
            entries = buckets[row.bucket][row.topic.from_token]
            entries.append(
                {"vote": index_by_id[row.pattern_id], "next": row.topic.to_token}
            )
            if row.topic.to_token == marker:
                # The token's singleton also matches this posting, regardless of the next token.
                entries.append({"vote": index_by_id[row.pattern_id], "next": None})

        self._table = json_literal(
            buckets, "array<map<string,array<struct<vote:int,next:string>>>>"
        )
        self._thresholds = json_literal(
            [thresholds[pattern] for pattern in patterns], "array<int>"
        )
        self._patterns = json_literal(
            [
                {"pattern_id": pattern_id, "weight": weight}
                for pattern_id, weight in patterns
            ],
            "array<struct<pattern_id:bigint,weight:bigint>>",
        )

    @classmethod
    def if_short(cls, patterns: DataFrame, marker: str) -> InlineList | None:
        """Build the table from weighted ``patterns``, or return None if they cannot be inlined.

        The size limits also bound how much data is collected to the driver.
        """
        if not fits_broadcast(patterns.sparkSession, MAX_POSTINGS * MAX_TOPIC_BYTES):
            return None
        if dict(patterns.dtypes)["pattern_id"] != "bigint":
            return None
        topic = when(
            octet_length(concat(*TOPIC_COLUMNS)) <= MAX_TOPIC_BYTES,
            struct(*TOPIC_COLUMNS),
        )
        bucket = _bucket(col("from_token"))
        posting_rows = (
            postings(
                patterns, pattern_topics(col("tokens"), marker), "pattern_id", "weight"
            )
            .select(
                "pattern_id", "weight", topic.alias("topic"), bucket.alias("bucket")
            )
            .take(MAX_POSTINGS + 1)
        )
        if len(posting_rows) > MAX_POSTINGS or any(
            row.topic is None for row in posting_rows
        ):
            return None
        postings_per_token = Counter(row.topic.from_token for row in posting_rows)
        if max(postings_per_token.values(), default=0) > MAX_POSTINGS_PER_TOKEN:
            return None
        return cls(posting_rows, marker)

    def any_matches(self, tokens: Column) -> Column:
        """Return whether any pattern matches."""
        return size(self._winning_votes(tokens)) > 0

    def matches(self, tokens: Column) -> Column:
        """Return the matching patterns as ``(pattern_id, weight)``, in ascending id order."""
        matched_indices = array_distinct(self._winning_votes(tokens))
        return transform(matched_indices, lambda index: get(self._patterns, index))

    def _winning_votes(self, tokens: Column) -> Column:
        def look_up_votes(token: Column, pos: Column) -> Column:
            entries = try_element_at(get(self._table, _bucket(token)), token)
            next_token = get(tokens, pos + 1)
            matched = F.filter(
                entries, lambda entry: entry.next.isNull() | (entry.next == next_token)
            )
            return coalesce(matched.vote, array())

        def filter_by_threshold(votes: Column) -> Column:
            return F.filter(
                votes,
                lambda vote, pos: get(votes, pos + get(self._thresholds, vote) - 1)
                == vote,
            )

        return bind(
            sort_array(flatten(transform(tokens, look_up_votes))), filter_by_threshold
        )


def _bucket(token: Column) -> Column:
    return F.hash(token).bitwiseAND(BUCKETS - 1)
