"""Compare the iterative mining algorithms with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from seqsieve.mining.components import connected_components
from seqsieve.mining.frequent import mine_runs
from seqsieve.plans import mining
from tests.brute_force import by_run, pattern_topics, tokens_of
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, to_multiset, create_sequences_df, create_df


@pytest.fixture(params=["sample", "odd_as_if_huge"])
def data_dir(request, configure, data_root, tmp_path):
    if request.param == "sample":
        return str(data_root / "sf0.001")
    configure(LARGE_SCALE_CONF)
    return write_edge_case_tables(tmp_path, seed=3)


def read_lines_by_id(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["line"].to_pylist()))


def read_token_rows(data_dir):
    return list(
        filter(None, map(tokens_of, read_lines_by_id(data_dir, "seq_lines").values()))
    )


def compute_expected_runs(rows):
    min_support = max(5, math.ceil(len(rows) / 1000))
    support = {}
    for length in range(2, max(map(len, rows)) + 1):
        runs = (set(zip(*(row[shift:] for shift in range(length)))) for row in rows)
        counts = Counter(run for row_runs in runs for run in row_runs)
        frequent = {run: count for run, count in counts.items() if count >= min_support}
        if not frequent:
            break
        support.update(frequent)
    non_closed = {
        (subrun, count)
        for run, count in support.items()
        for subrun in (run[1:], run[:-1])
    }
    return to_multiset(
        (",".join(run), len(run), n, (run, n) not in non_closed)
        for run, n in support.items()
    )


def test_frequent_runs(spark, data_dir):
    assert to_multiset(mining.frequent_runs(spark, data_dir)) == compute_expected_runs(
        read_token_rows(data_dir)
    )


def test_frequent_runs_have_no_length_limit(spark):
    shared_run = ",".join(map(str, range(140)))
    lines = [f"{'x,' * i}{shared_run},{'7,' * (30 + i)}" for i in range(6)] + [
        None,
        ",",
        "",
    ]
    rows = [tokens for tokens in map(tokens_of, lines) if tokens]
    assert to_multiset(
        mine_runs(create_sequences_df(spark, lines))
    ) == compute_expected_runs(rows)


def test_frequent_subsequences(spark, data_dir):
    rows = read_token_rows(data_dir)
    min_support = max(10, math.ceil(len(rows) / 400))

    def extend_prefix(prefix, suffixes):
        if len(prefix) >= 2:
            yield ",".join(prefix), len(prefix), len(suffixes)
        if len(prefix) < 5:
            for token, count in Counter(
                token for suffix in suffixes for token in set(suffix)
            ).items():
                if count >= min_support:
                    projected = [
                        suffix[suffix.index(token) + 1 :]
                        for suffix in suffixes
                        if token in suffix
                    ]
                    yield from extend_prefix([*prefix, token], projected)

    assert to_multiset(mining.frequent_subsequences(spark, data_dir)) == to_multiset(
        extend_prefix([], rows)
    )


def test_greedy_pattern_cover(spark, data_dir):
    sequences = read_lines_by_id(data_dir, "seq_lines")
    seq_ids_by_pattern = {
        pattern_id: {
            seq_id for seq_id, line in sequences.items() if by_run(line, pattern)
        }
        for pattern_id, pattern in read_lines_by_id(data_dir, "bulk_patterns").items()
    }
    expected, covered = [], set()
    for rank in range(1, 21):
        neg_gain, pattern_id = min(
            (-len(seq_ids - covered), p) for p, seq_ids in seq_ids_by_pattern.items()
        )
        if neg_gain < 0:
            covered |= seq_ids_by_pattern[pattern_id]
            expected.append((rank, pattern_id, -neg_gain, len(covered)))
    assert to_multiset(mining.greedy_pattern_cover(spark, data_dir)) == to_multiset(
        expected
    )


def test_pattern_families(spark, data_dir):
    patterns = read_lines_by_id(data_dir, "bulk_patterns")
    components = {pattern_id: {pattern_id} for pattern_id in patterns}
    pattern_ids_by_topic = defaultdict(list)
    for pattern_id, line in patterns.items():
        for topic in pattern_topics(line):
            pattern_ids_by_topic[topic].append(pattern_id)
    for pattern_ids in pattern_ids_by_topic.values():
        merged = set().union(*(components[pattern_id] for pattern_id in pattern_ids))
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (pattern_id, min(members), len(members))
        for pattern_id, members in components.items()
    ]
    assert to_multiset(mining.pattern_families(spark, data_dir)) == to_multiset(
        expected
    )


def test_connected_components_of_long_chains_across_partitions(spark, configure):
    configure({**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "12"})
    nodes = random.Random(4).sample(range(-(2**61), 2**61), 900)
    chains = [nodes[:700], nodes[700:]]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    result_df = connected_components(
        create_df(spark, edges, "node bigint, parent bigint")
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )


def test_token_rank(spark, data_dir):
    rows = read_token_rows(data_dir)
    weights = Counter(pair for row in rows for pair in pairwise(row))
    out_weights = Counter(token for row in rows for token in row[:-1])
    tokens = {token for row in rows for token in row}
    scores = dict.fromkeys(tokens, 1 / len(tokens))
    for _ in range(20):
        contributions = dict.fromkeys(
            tokens, sum(scores[t] for t in tokens - set(out_weights)) / len(tokens)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            token: 0.15 / len(tokens) + 0.85 * value
            for token, value in contributions.items()
        }
    assert dict(mining.token_rank(spark, data_dir).collect()) == pytest.approx(
        scores, rel=1e-10
    )
