"""Match token sequences against patterns on Apache Spark."""

from seqsieve.functions.topics import CLEAN_MARKER
from seqsieve.operators.postings import Strategy
from seqsieve.operators.rows import with_tokens
from seqsieve.operators.rules import Rule, contains_any
from seqsieve.operators.runs import RunFinder
from seqsieve.operators.transitions import TransitionMatcher
from seqsieve.runtime import build_session

__all__ = [
    "CLEAN_MARKER",
    "Rule",
    "RunFinder",
    "Strategy",
    "TransitionMatcher",
    "build_session",
    "contains_any",
    "with_tokens",
]
