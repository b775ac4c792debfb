"""Fuzzy token run matching: wildcards, single edits, gaps and any token order.

Each operator generates candidates by equi-joining on a part of the pattern that every match must
contain, then verifies the rest of the pattern against the candidate sequence's tokens.
"""

from seqsieve.operators.tolerant.any_order import any_order_hits
from seqsieve.operators.tolerant.gaps import gapped_runs
from seqsieve.operators.tolerant.one_edit import one_edit_runs
from seqsieve.operators.tolerant.wildcards import wildcard_runs

__all__ = ["any_order_hits", "gapped_runs", "one_edit_runs", "wildcard_runs"]
