"""Check that each estimate is within its documented error bound of the exact value."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, lit, when

from seqsieve.jobs.screen import screen_sequences, write_summary
from seqsieve.operators.estimates import (
    estimate_candidates,
    estimate_hot_topics,
    estimate_match_rate,
)
from seqsieve.operators.rows import with_tokens
from seqsieve.plans import estimates
from tests import brute_force
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    to_multiset,
    create_patterns_df,
    create_sequences_df,
    read_table_rows,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.001")
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=5)


def lines(data_dir, table_name):
    return [row["line"] for row in read_table_rows(data_dir, table_name)]


def count_all_topics(extract_topics, input_lines):
    counts = Counter()
    for line in input_lines:
        counts.update(extract_topics(line))
    return counts


def assert_hot_topics(result_df, counts):
    total = counts.total()
    estimated = {
        (row.from_token, row.to_token): row.postings for row in result_df.collect()
    }
    assert {topic for topic, count in counts.items() if count >= total / 1000} <= set(
        estimated
    )
    assert all(counts[topic] >= total / 2000 for topic in estimated)
    assert all(
        abs(counts[topic] - count) <= total / 2000 for topic, count in estimated.items()
    )


def test_match_rate(spark, data_dir):
    sequences = lines(data_dir, "seq_lines")
    patterns = lines(data_dir, "bulk_patterns")
    matched = {
        s for s, _ in brute_force.pairs(brute_force.by_transition, sequences, patterns)
    }
    actual = estimates.approx_match_rate(spark, data_dir).collect()
    assert actual == [
        (len(sequences), pytest.approx(len(matched) / len(sequences), abs=0.01))
    ]


def test_sampled_match_rate_is_within_tolerance_and_deterministic(spark):
    line = when(col("id") % 10 < 3, "1,2").when(col("id") % 10 < 9, "2,1")
    sequences_df = with_tokens(
        spark.range(600_000).select("id", line).toDF("seq_id", "line")
    )
    patterns_df = create_patterns_df(spark, ["1,2"])
    actual = estimate_match_rate(sequences_df, patterns_df).first()
    assert actual == (600_000, pytest.approx(0.3, abs=0.01))
    assert actual.match_rate != 0.3
    assert (
        estimate_match_rate(sequences_df.repartition(3), patterns_df).first() == actual
    )


def test_candidate_count(spark, data_dir):
    sequence_topic_counts = count_all_topics(
        brute_force.sequence_topics, lines(data_dir, "seq_lines")
    )
    pattern_topic_counts = count_all_topics(
        brute_force.pattern_topics, lines(data_dir, "bulk_patterns")
    )
    exact_count = sum(
        sequence_topic_counts[topic] * count
        for topic, count in pattern_topic_counts.items()
    )
    actual = estimates.approx_candidate_count(spark, data_dir).collect()
    assert actual == [
        (
            sequence_topic_counts.total(),
            pattern_topic_counts.total(),
            pytest.approx(exact_count, rel=0.1),
        )
    ]


def test_sampled_candidate_count_is_within_tolerance(spark):
    line = concat(lit("hot,"), (col("id") % 5000).cast("string"))
    sequences_df = with_tokens(
        spark.range(500_000).select("id", line).toDF("seq_id", "line")
    )
    patterns_df = create_patterns_df(
        spark, ["hot"] * 2 + [f"hot,{i}" for i in range(5000)]
    )
    actual = estimate_candidates(sequences_df, patterns_df).first()
    assert actual == (1_500_000, 5002, pytest.approx(1_500_000, rel=0.1))
    assert actual.candidates != 1_500_000


def test_hot_topics(spark, data_dir):
    counts = count_all_topics(brute_force.sequence_topics, lines(data_dir, "seq_lines"))
    assert_hot_topics(estimates.approx_hot_topics(spark, data_dir), counts)


def test_hot_topics_when_long_tail_exceeds_sketch_capacity(spark):
    rng = random.Random(6)
    sequences = [
        ",".join(str(int(rng.paretovariate(0.15))) for _ in range(5))
        for _ in range(40_000)
    ]
    counts = count_all_topics(brute_force.sequence_topics, sequences)
    assert len(counts) > 100_000
    assert_hot_topics(
        estimate_hot_topics(create_sequences_df(spark, sequences)), counts
    )


def test_hot_topics_with_few_or_no_postings(spark, any_size):
    assert estimate_hot_topics(create_sequences_df(spark, ["1", None])).collect() == [
        ("1", "NA", 1)
    ]
    assert estimate_hot_topics(create_sequences_df(spark, [",", None])).collect() == []


def test_length_profile(spark, data_dir):
    actual = estimates.approx_length_profile(spark, data_dir).collect()
    assert len(actual) == 8
    for row in actual:
        table_lines = lines(
            data_dir, {"A": "seq_lines", "B": "bulk_patterns"}[row.side]
        )
        lengths = sorted(
            len(brute_force.tokens_of(line)) for line in table_lines if line is not None
        )
        target_rank, tolerance = (
            len(lengths) * row.permille / 1000,
            len(lengths) / 2000 + 1,
        )
        assert (row.line_count, row.max_tokens) == (len(lengths), lengths[-1])
        valid_lengths = [
            length
            for rank, length in enumerate(lengths, 1)
            if abs(rank - target_rank) <= tolerance
        ]
        assert row.token_count in valid_lengths


def test_pattern_reach(spark, data_dir):
    sources = defaultdict(list)
    patterns = read_table_rows(data_dir, "watch_patterns")
    for row in read_table_rows(data_dir, "seq_lines"):
        if row["source_id"] is not None and row["logged_at"]:
            for pattern in patterns:
                if brute_force.by_run(row["line"], pattern["line"]):
                    sources[pattern["pattern_id"], row["logged_at"].date()].append(
                        row["source_id"]
                    )
    actual = estimates.approx_pattern_reach(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*key, len(ids)) for key, ids in sources.items()
    )
    for pattern_id, day, _, estimate in actual:
        weekly_sources = {
            source
            for days_ago in range(7)
            for source in sources[pattern_id, day - timedelta(days_ago)]
        }
        assert estimate == pytest.approx(len(weekly_sources), rel=0.05)


def test_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    patterns = lines(data_dir, "bulk_patterns")
    rows = read_table_rows(data_dir, "seq_lines")
    matched_ids = {
        r["seq_id"]
        for r in rows
        if any(brute_force.by_run(r["line"], p) for p in patterns)
    }
    actual = estimates.approx_match_screen(spark, data_dir).collect()
    candidate_ids = {row.seq_id for row in actual if row.maybe}
    assert len(actual) == len(rows)
    assert matched_ids <= candidate_ids
    assert len(candidate_ids - matched_ids) <= 0.02 * (len(rows) - len(matched_ids))


def test_screen_matches_long_patterns_in_full_and_stores_no_plaintext(
    spark, any_size, tmp_path
):
    long_pattern = ",".join(f"token{i}" for i in range(30))
    path = tmp_path / "summary"
    write_summary(create_patterns_df(spark, [long_pattern, ",", None]), str(path))
    sequences_df = create_sequences_df(
        spark, [f"1,{long_pattern},2", long_pattern.removesuffix("9"), ",", None]
    )
    screened = sorted(screen_sequences(sequences_df, str(path)).collect())
    assert [row.maybe for row in screened] == [True, False, False, False]
    assert not any(b"token" in part.read_bytes() for part in path.iterdir())


def test_summary_takes_about_three_bytes_per_pattern(spark, tmp_path):
    path = tmp_path / "summary"
    write_summary(
        create_patterns_df(spark, [f"a,{i},b" for i in range(20_000)]), str(path)
    )
    assert sum(part.stat().st_size for part in path.glob("*.parquet")) < 3.5 * 20_000
