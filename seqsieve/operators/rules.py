"""A single entry point for the three containment rules."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame

from seqsieve.functions.topics import SINGLETON_MARKER
from seqsieve.operators.postings import Strategy
from seqsieve.operators.rows import with_flags, with_tokens
from seqsieve.operators.runs import flag_by_run, run_predicate_or_hits
from seqsieve.operators.substrings import flag_by_substring, substring_predicate_or_hits
from seqsieve.operators.transitions import TransitionMatcher


class Rule(str, Enum):
    """The rule that decides whether a sequence contains a pattern."""

    SUBSTRING = "substring"
    TRANSITION = "transition"
    RUN = "run"


def contains_any(
    sequences: DataFrame,
    patterns: DataFrame,
    rule: Rule | str = Rule.TRANSITION,
    strategy: Strategy | str = Strategy.BROADCAST_PATTERNS,
    marker: str = SINGLETON_MARKER,
) -> DataFrame:
    """Add a ``matched`` column indicating whether each sequence contains at least one pattern.

    Both tables need a unique id (``seq_id``, ``pattern_id``) and either a comma-separated ``line``
    or a ``tokens`` column. ``strategy`` and ``marker`` apply only to the transition rule.
    """
    rule = Rule(rule)
    if rule is Rule.SUBSTRING:
        flagged = flag_by_substring(sequences, patterns)
    elif rule is Rule.RUN:
        flagged = flag_by_run(with_tokens(sequences), with_tokens(patterns))
    else:
        matcher = TransitionMatcher(with_tokens(patterns), strategy, marker)
        flagged = matcher.flag(with_tokens(sequences))
    return flagged.select(*sequences.columns, "matched")


def flag_by_every_rule(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add the ``by_substring``, ``by_transition`` and ``by_run`` flags to ``sequences``.

    A short pattern list takes one pass and no join. A longer one needs an extra scan of the
    sequences per rule.
    """
    flag_sources = {
        "by_substring": substring_predicate_or_hits(sequences, patterns),
        "by_transition": TransitionMatcher(patterns).evidence(sequences),
        "by_run": run_predicate_or_hits(sequences, patterns),
    }
    return with_flags(sequences, flag_sources).select(*sequences.columns, *flag_sources)
