"""Tests for operators that partition a long token history or pattern history across tasks."""

import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from seqsieve import RunFinder, TransitionMatcher
from seqsieve.functions.numbers import MIN_TIME_MICROS, MAX_TIME_MICROS
from seqsieve.operators.histories import (
    flag_histories,
    chunk_histories,
    find_history_runs,
)
from seqsieve.operators.lifetimes import with_run_hits_as_of
from seqsieve.operators.ordering import with_preceding_min, with_preceding_sum
from seqsieve.operators.passages import find_fastest_traversals
from seqsieve.streaming.trail_runs import PIECE_SCHEMA
from tests import brute_force
from tests.support import to_multiset, create_patterns_df, create_df

EPOCH = datetime(1970, 1, 1)


def generate_random_pieces(seed, count, history_ids):
    rng = random.Random(seed)

    def generate_piece(i):
        tokens = rng.choices("abc", k=rng.choice([1, 1, 2, 11]))
        return rng.choice(history_ids), EPOCH + timedelta(seconds=i // 5), i, tokens

    return [generate_piece(i) for i in range(count)]


def test_running_aggregates_carry_across_partitions(spark, any_size):
    rng = random.Random(1)
    rows = [(rng.choice("hhhhab"), pos, rng.randrange(1000)) for pos in range(400)]
    df = create_df(
        spark, rng.sample(rows, len(rows)), "key string, place int, value int"
    )
    preceding = {row: [r[2] for r in rows[: row[1]] if r[0] == row[0]] for row in rows}
    sums_df = with_preceding_sum(df, "found", col("value"), ["key"], ["place"])
    mins_df = with_preceding_min(df, "found", col("value"), ["key"], ["place"])
    assert to_multiset(sums_df) == to_multiset(
        (*row, sum(values)) for row, values in preceding.items()
    )
    assert to_multiset(mins_df) == to_multiset(
        (*row, min(values, default=None)) for row, values in preceding.items()
    )


def test_chunks_are_bounded_and_overlap(spark, any_size):
    pieces = generate_random_pieces(2, 100, [1])
    tokens = [token for piece in pieces for token in piece[3]]
    chunks_df = chunk_histories(
        create_df(spark, pieces, PIECE_SCHEMA), size=7, overlap=2
    ).orderBy("chunk")
    expected = [tokens[start : start + 9] for start in range(0, len(tokens), 7)]
    assert [row.tokens for row in chunks_df.collect()] == expected


def test_runs_spanning_chunk_boundaries_are_matched_once(spark, any_size):
    pieces = generate_random_pieces(3, 150, [1, 1, 1, 2])
    patterns = ["a", "a,a", "a,b,c,a", "c,b,b"]
    expected = []
    for history_id in (1, 2):
        indexed_tokens = [
            (p[2], pos, t)
            for p in pieces
            if p[0] == history_id
            for pos, t in enumerate(p[3])
        ]
        line = ",".join(token for *_, token in indexed_tokens)
        expected += [
            (
                history_id,
                pattern_id,
                *indexed_tokens[start][:2],
                indexed_tokens[start + pattern.count(",")][0],
            )
            for pattern_id, pattern in enumerate(patterns)
            for start in brute_force.find_run_starts(line, pattern)
        ]
    finder = RunFinder(create_patterns_df(spark, patterns))
    assert to_multiset(
        find_history_runs(create_df(spark, pieces, PIECE_SCHEMA), finder, size=5)
    ) == to_multiset(expected)


def test_cocounts_are_summed_across_chunks(spark, any_size):
    pieces = generate_random_pieces(4, 200, range(40))
    patterns = ["a,b,x,x", "c,NA,x,x,x,x,x,x,x,x"]
    expected = []
    for history_id in {piece[0] for piece in pieces}:
        tokens = [
            token for piece in pieces if piece[0] == history_id for token in piece[3]
        ]
        matched = any(
            brute_force.by_transition(",".join(tokens), pattern) for pattern in patterns
        )
        expected.append((history_id, len(tokens), matched))
    matcher = TransitionMatcher(create_patterns_df(spark, patterns))
    assert to_multiset(
        flag_histories(create_df(spark, pieces, PIECE_SCHEMA), matcher, size=2)
    ) == to_multiset(expected)


def test_fastest_traversals_span_multiple_passes_and_time_buckets(spark):
    rng = random.Random(5)
    seconds = accumulate(rng.choices([0, 1, 2, 9], k=900))
    events = [
        (rng.choice([1, 1, 2]), second, i, rng.choice("abx"))
        for i, second in enumerate(seconds)
    ]
    patterns = [
        "a",
        "a,a,a",
        *(",".join(rng.choices("ab", k=k)) for k in (9, 10, 12, 18, 19, 70)),
    ]

    def iter_durations(trail_events, pattern_tokens):
        for start in range(len(trail_events)):
            remaining = iter(trail_events[start:])
            matches = [
                next((e for e in remaining if e[3] == token), None)
                for token in pattern_tokens
            ]
            if matches[-1] and matches[-1][1] - matches[0][1] <= 150:
                yield (matches[-1][1] - matches[0][1]) * 1_000_000

    expected = [
        (trail_id, pattern_id, min(durations))
        for trail_id in (1, 2)
        for pattern_id, pattern in enumerate(patterns)
        if (
            durations := list(
                iter_durations(
                    [e for e in events if e[0] == trail_id], pattern.split(",")
                )
            )
        )
    ]
    rows = [
        (trail_id, EPOCH + timedelta(seconds=s), i, [token])
        for trail_id, s, i, token in events
    ]
    pieces_df = create_df(spark, rows, PIECE_SCHEMA)
    result_df = find_fastest_traversals(
        pieces_df, create_patterns_df(spark, patterns), timedelta(seconds=150)
    )
    assert any(pattern_id == 6 for _, pattern_id, _ in expected)
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("max_scanned", [0, 1000])
def test_time_bucketing_and_scanning_return_same_hits(spark, max_scanned):
    rng = random.Random(6)
    times = [MIN_TIME_MICROS, MAX_TIME_MICROS, *range(-40, 40)]
    lifetimes = [
        (i, [rng.choice("aab")], *sorted(rng.sample(times, 2))) for i in range(150)
    ]
    lifetimes.append((150, ["b"], MIN_TIME_MICROS, MAX_TIME_MICROS))
    timestamps = {
        micros: EPOCH + timedelta(microseconds=micros) for micros in range(-45, 45)
    } | {MIN_TIME_MICROS: None}
    sequences = [
        (micros, ["a", "b", "a"], timestamp) for micros, timestamp in timestamps.items()
    ]
    result_df = with_run_hits_as_of(
        create_df(
            spark,
            sequences,
            "seq_id bigint, tokens array<string>, moment timestamp_ntz",
        ),
        col("moment"),
        create_df(
            spark,
            lifetimes,
            "pattern_id bigint, tokens array<string>, born bigint, ended bigint",
        ),
        max_scanned,
    )
    active_ids = {
        micros: [row[0] for row in lifetimes if row[2] <= micros < row[3]]
        for micros in timestamps
    }
    assert to_multiset(
        result_df.select("seq_id", "hits", "first_pattern_id")
    ) == to_multiset((micros, len(ids), min(ids)) for micros, ids in active_ids.items())
