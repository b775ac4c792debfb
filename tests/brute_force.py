"""Brute-force reference implementations of the matching rules, used as test oracles."""

from collections import Counter
from itertools import pairwise


def tokens_of(line):
    if line is None:
        return ()
    if line == "":
        return ("",)
    trimmed = line.rstrip(",")
    return tuple(trimmed.split(",")) if trimmed else ()


def sequence_topics(line, marker="NA"):
    tokens = tokens_of(line)
    return Counter([*pairwise(tokens), *((token, marker) for token in tokens)])


def pattern_topics(line, marker="NA"):
    tokens = tokens_of(line)
    return Counter([(tokens[0], marker)] if len(tokens) == 1 else pairwise(tokens))


def cocount(sequence, pattern, marker="NA"):
    seq_counts = sequence_topics(sequence, marker)
    return sum(
        seq_counts[topic] * count
        for topic, count in pattern_topics(pattern, marker).items()
    )


def by_transition(sequence, pattern, marker="NA"):
    return cocount(sequence, pattern, marker) >= max(1, len(tokens_of(pattern)) - 1)


def by_substring(sequence, pattern):
    return sequence is not None and pattern is not None and pattern in sequence


def find_run_starts(sequence, pattern):
    tokens = tokens_of(sequence)
    target = tokens_of(pattern)
    return [
        i
        for i in range(len(tokens))
        if target and tokens[i : i + len(target)] == target
    ]


def by_run(sequence, pattern):
    return bool(find_run_starts(sequence, pattern))


def pairs(predicate, sequences, patterns):
    return [
        (seq_id, pattern_id)
        for seq_id, sequence in enumerate(sequences)
        for pattern_id, pattern in enumerate(patterns)
        if predicate(sequence, pattern)
    ]
