"""Test the three containment rules on fixed examples and against brute force on random data."""

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from seqsieve import Rule, RunFinder, Strategy, TransitionMatcher, contains_any
from seqsieve.functions.topics import CLEAN_MARKER
from seqsieve.operators.postings import (
    cocounts,
    counted_pattern_postings,
    join_topics,
    sequence_postings,
)
from seqsieve.operators.rules import flag_by_every_rule
from seqsieve.operators.substrings import first_substring_offsets, substring_occurrences
from tests import brute_force
from tests.support import (
    to_multiset,
    create_patterns_df,
    create_sequences_df,
    create_df,
)

EXAMPLE_PATTERNS = [
    "44,1",
    "100,33",
    "2,3",
    "7,28",
    "99,100,101",
    "100,101",
    "7",
    "1,44,3",
]
EXAMPLE_FLAGS = {
    "1,2,3": True,
    "2,3": True,
    "1,44,3": True,
    "100,6,33": False,
    "7": True,
    "98,99,100,101": True,
    "98,99,100": False,
    "98,99,100,101,102": True,
    "6,7": True,
}

# (sequence, pattern, expected cocount, rules under which the sequence contains the pattern)
EDGE_CASES = [
    ("17,3", "7", 0, {"substring"}),
    ("12,34", "2,3", 0, {"substring"}),
    ("07", "7", 0, {"substring"}),
    ("1,2,9,2,3", "1,2,3", 2, {"transition"}),
    ("2,3,1,2", "1,2,3", 2, {"transition"}),
    ("1,2,1,2", "1,2,3", 2, {"transition"}),
    ("1,1", "1,1,1", 2, {"transition"}),
    ("5", "5,NA", 1, {"transition"}),
    ("1,2", "", 0, {"substring"}),
    ("1,,2", "", 1, {"substring", "transition", "run"}),
    ("", "", 1, {"substring", "transition", "run"}),
    ("1,2", "1,2,", 1, {"transition", "run"}),
    ("1,2", ",", 0, {"substring"}),
    ("1, 2", "1,2", 0, set()),
    ("100,6,33", "100,33", 0, set()),
    ("1,44", "44,1", 0, set()),
    ("7,7,7", "7", 3, {"substring", "transition", "run"}),
    ("1,44", "1,44,3", 1, set()),
    (None, "", 0, set()),
    ("", None, 0, set()),
]


def random_lines(max_tokens, count):
    tokens = st.sampled_from(["1", "1", "2", "2", "3", "12", "NA", "", "é"])
    line = st.lists(tokens, max_size=max_tokens).map(",".join)
    repeated = st.tuples(line, st.integers(2, 40)).map(
        lambda pair: ",".join([pair[0]] * pair[1])
    )
    return st.lists(
        st.one_of(line, line, repeated, st.none()), min_size=count, max_size=count
    )


def with_random_tables(test):
    fast_settings = settings(
        max_examples=3,
        deadline=None,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    return fast_settings(
        given(sequences=random_lines(14, 40), patterns=random_lines(6, 40))(test)
    )


def flags(result):
    return [row.matched for row in result.orderBy("seq_id").collect()]


@pytest.mark.parametrize(
    ("rule", "strategy"),
    [(Rule.TRANSITION, strategy) for strategy in Strategy]
    + [(rule, Strategy.BROADCAST_PATTERNS) for rule in (Rule.SUBSTRING, Rule.RUN)],
)
def test_flags_example_sequences(spark, rule, strategy):
    sequences = create_sequences_df(spark, EXAMPLE_FLAGS)
    patterns = create_patterns_df(spark, EXAMPLE_PATTERNS)
    assert flags(contains_any(sequences, patterns, rule, strategy)) == list(
        EXAMPLE_FLAGS.values()
    )


def test_rules_differ_on_edge_cases(spark, any_size):
    sequences = create_sequences_df(spark, [case[0] for case in EDGE_CASES])
    patterns = create_patterns_df(spark, [case[1] for case in EDGE_CASES])
    matches_by_rule = {
        "substring": substring_occurrences(sequences, patterns),
        "transition": TransitionMatcher(patterns).pairs(sequences),
        "run": RunFinder(patterns).held(sequences),
    }
    for rule, pairs in matches_by_rule.items():
        matched_ids = {
            row.seq_id for row in pairs.filter("seq_id = pattern_id").collect()
        }
        assert matched_ids == {
            i for i, case in enumerate(EDGE_CASES) if rule in case[3]
        }
    counts = cocounts(
        join_topics(sequence_postings(sequences), counted_pattern_postings(patterns))
    )
    assert to_multiset(
        counts.filter("seq_id = pattern_id").select("seq_id", "cocount")
    ) == to_multiset((i, case[2]) for i, case in enumerate(EDGE_CASES) if case[2])


@pytest.mark.parametrize("strategy", Strategy)
def test_clean_marker_avoids_token_collisions(spark, strategy):
    sequences = create_sequences_df(spark, ["5", "5,NA", "6"])
    patterns = create_patterns_df(spark, ["5,NA", "6"])
    result = contains_any(sequences, patterns, strategy=strategy, marker=CLEAN_MARKER)
    assert flags(result) == [False, True, True]


def test_counts_are_not_summed_across_patterns(spark, any_size):
    patterns = create_patterns_df(spark, ["1,2,9", "1,2,9", "9,2,3"])
    assert flags(contains_any(create_sequences_df(spark, ["1,2,3"]), patterns)) == [
        False
    ]


@pytest.mark.parametrize("rule", Rule)
def test_empty_tables(spark, any_size, rule):
    lines = ["1", "", None]
    for sequences, patterns in [(lines, []), ([], lines)]:
        result = contains_any(
            create_sequences_df(spark, sequences),
            create_patterns_df(spark, patterns),
            rule,
        )
        assert flags(result) == [False] * len(sequences)


def test_preserves_extra_columns(spark):
    sequences = (
        create_sequences_df(spark, ["1,2"])
        .drop("tokens")
        .withColumn("hits", lit("mine"))
    )
    result = contains_any(sequences, create_patterns_df(spark, ["1"]))
    assert result.first().asDict() == {
        "seq_id": 0,
        "line": "1,2",
        "hits": "mine",
        "matched": True,
    }


@pytest.mark.parametrize("strategy", Strategy)
@with_random_tables
def test_transition_hits_match_brute_force(
    spark, any_size, strategy, sequences, patterns
):
    weighted_patterns = create_patterns_df(spark, patterns).withColumn(
        "weight", col("pattern_id") + 1
    )
    hits = TransitionMatcher(weighted_patterns, strategy).hits(
        create_sequences_df(spark, sequences)
    )
    pairs = brute_force.pairs(brute_force.by_transition, sequences, patterns)
    pattern_ids_by_seq = [
        [p for s, p in pairs if s == seq_id] for seq_id in range(len(sequences))
    ]
    assert to_multiset(
        hits.select("seq_id", "hits", "first_pattern_id")
    ) == to_multiset(
        (seq_id, sum(ids) + len(ids), min(ids, default=None))
        for seq_id, ids in enumerate(pattern_ids_by_seq)
    )


@with_random_tables
def test_flags_for_all_rules_match_brute_force(spark, any_size, sequences, patterns):
    patterns = [None, *(line for line in patterns if line and len(line) > 4)][:8]
    rules = brute_force.by_substring, brute_force.by_transition, brute_force.by_run
    flagged_df = flag_by_every_rule(
        create_sequences_df(spark, sequences), create_patterns_df(spark, patterns)
    )
    assert to_multiset(flagged_df.drop("tokens")) == to_multiset(
        (
            seq_id,
            line,
            *(any(rule(line, pattern) for pattern in patterns) for rule in rules),
        )
        for seq_id, line in enumerate(sequences)
    )


def test_run_rule_handles_tokens_containing_commas(spark, any_size):
    rows = enumerate([["a,b", "c"], ["a", "b,c"], ["", "a", "b,c", ""], [], None])
    sequences = create_df(spark, rows, "seq_id bigint, tokens array<string>")
    patterns = create_df(
        spark, [(0, ["a", "b,c"]), (1, [])], "pattern_id bigint, tokens array<string>"
    )
    assert flags(contains_any(sequences, patterns, Rule.RUN)) == [
        False,
        True,
        True,
        False,
        False,
    ]


@with_random_tables
def test_transition_pairs_match_brute_force(spark, any_size, sequences, patterns):
    matcher = TransitionMatcher(create_patterns_df(spark, patterns))
    actual = to_multiset(matcher.pairs(create_sequences_df(spark, sequences)))
    assert actual == to_multiset(
        brute_force.pairs(brute_force.by_transition, sequences, patterns)
    )
    assert actual >= to_multiset(
        brute_force.pairs(brute_force.by_run, sequences, patterns)
    )


@with_random_tables
def test_run_occurrences_match_brute_force(spark, any_size, sequences, patterns):
    sequences = sequences + [f"2,{pattern},{pattern}" for pattern in patterns]
    result = RunFinder(create_patterns_df(spark, patterns)).occurrences(
        create_sequences_df(spark, sequences)
    )
    assert to_multiset(
        result.select("seq_id", "pattern_id", "start_pos")
    ) == to_multiset(
        (s, p, start)
        for s, p in brute_force.pairs(brute_force.by_run, sequences, patterns)
        for start in brute_force.find_run_starts(sequences[s], patterns[p])
    )


@with_random_tables
def test_substring_offsets_match_brute_force(spark, any_size, sequences, patterns):
    sequences = sequences + [
        f"{'𝟓' * i}{pattern}," for i, pattern in enumerate(patterns)
    ]
    result = first_substring_offsets(
        create_sequences_df(spark, sequences), create_patterns_df(spark, patterns)
    )
    assert to_multiset(result) == to_multiset(
        (s, p, sequences[s].index(patterns[p]))
        for s, p in brute_force.pairs(brute_force.by_substring, sequences, patterns)
    )
