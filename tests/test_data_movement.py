"""Tests for operator shuffle and broadcast row counts, and for partition sizing."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from seqsieve import Strategy, TransitionMatcher
from seqsieve.jobs.topic_index import TopicIndex
from seqsieve.mining.flow import rank_tokens
from seqsieve.models.token_vectors import learn_vectors, nearest_tokens
from seqsieve.operators.joins import BROADCAST_SETTING
from seqsieve.operators.lifetimes import with_run_hits_as_of, initial_lifetimes
from seqsieve.operators.pattern_lists import run_support
from seqsieve.operators.postings import (
    counted_pattern_postings,
    sequence_postings,
    shuffled_topic_join,
)
from seqsieve.operators.reports import count_exclusive_matches
from seqsieve.operators.rows import TASK_ROWS_SETTING, with_tokens
from seqsieve.operators.runs import find_containing_sequences
from seqsieve.sources.tables import SCHEMAS
from seqsieve.streaming.live_list import LiveListFlags
from seqsieve.streaming.replay import replay
from tests.brute_force import by_run, by_transition, tokens_of
from tests.support import (
    to_multiset,
    create_patterns_df,
    create_sequences_df,
    create_df,
)


class ExchangeMetrics:
    """Shuffle and broadcast metrics from the executed plans of the DataFrames in ``steps``."""

    def __init__(self):
        self.steps = []

    def run(self, df):
        self.steps.append(df)
        return to_multiset(df)

    def largest_shuffle(self):
        return max(self._values("ShuffleExchangeExec", "shuffleRecordsWritten"))

    def most_tasks(self):
        return max(self._values("ShuffleExchangeExec", "numPartitions"))

    def rows_broadcast(self):
        return sum(self._values("BroadcastExchangeExec", "numOutputRows"))

    def _values(self, exchange_type, metric):
        nodes = [step._jdf.queryExecution().executedPlan() for step in self.steps]
        while nodes:
            node = nodes.pop()
            node_type = node.getClass().getSimpleName()
            if node_type == "AdaptiveSparkPlanExec":
                nodes.append(node.executedPlan())
            elif node_type.endswith("QueryStageExec"):
                nodes.append(node.plan())
            elif node_type == exchange_type:
                yield node.metrics().apply(metric).value()
            children = node.children()
            nodes += map(children.apply, range(children.size()))


@pytest.fixture
def movement(spark, configure, monkeypatch):
    """Return an :class:`ExchangeMetrics` that also tracks DataFrames checkpointed in the test."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    metrics = ExchangeMetrics()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_and_checkpoint(df):
        metrics.steps.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
    return metrics


def numbered(template, count):
    return [template.replace("#", str(n)) for n in range(count)]


@pytest.mark.parametrize("count", [8000, 16000])
def test_aggregation_partitions_scale_with_pair_count(
    spark, configure, movement, count
):
    configure({TASK_ROWS_SETTING: "1000"})
    lines = numbered("a,#", count)
    matcher = TransitionMatcher(create_patterns_df(spark, lines), Strategy.SHUFFLE)
    flags_df = matcher.flag(create_sequences_df(spark, lines)).select("matched")
    assert movement.run(flags_df) == {(True,): count}
    assert movement.most_tasks() >= count / 1000


def test_hot_topic_patterns_are_not_joined_to_sequences_missing_a_topic(
    spark, movement
):
    patterns_df = create_patterns_df(
        spark, [f"x{i},y,z{j}" for i in range(40) for j in range(40)]
    )
    lines = ["x0,y,z1", *(numbered("x#,y", 40) + numbered("y,z#", 40)) * 25]
    result_df = TransitionMatcher(patterns_df, Strategy.SHUFFLE).pairs(
        create_sequences_df(spark, lines)
    )
    assert movement.run(result_df) == to_multiset([(0, 1)])
    assert movement.largest_shuffle() < 10_000


def test_nearest_tokens_shuffle_is_bounded_by_vector_component_count(
    spark, configure, movement
):
    configure({BROADCAST_SETTING: "0"})
    lines = [f"a{i},b{j}" for i in range(20) for j in range(100)]
    nearest_df = nearest_tokens(learn_vectors(create_sequences_df(spark, lines)))
    assert movement.run(nearest_df.select("similarity")) == {(1.0,): 5 * 120}
    assert movement.largest_shuffle() <= 2 * len(lines)


def test_self_join_does_not_shuffle_every_window(spark, configure, movement):
    configure({BROADCAST_SETTING: "100000"})
    rng = random.Random(3)
    lines = [",".join(rng.choices("abcdefghijklmnopqrst", k=7)) for _ in range(4000)]
    first_match_id = next(n for n, line in enumerate(lines) if "a,b" in line)
    assert movement.run(
        find_containing_sequences(create_sequences_df(spark, [*lines, "a,b"]))
    ) == to_multiset([(4000, first_match_id)])
    assert movement.largest_shuffle() < 2 * len(lines)


def test_pairs_that_cannot_reach_the_threshold_are_not_shuffled(spark, movement):
    matcher = TransitionMatcher(
        create_patterns_df(spark, numbered("a,b,#,c", 16)), Strategy.SHUFFLE
    )
    result_df = matcher.pairs(create_sequences_df(spark, numbered("a,b,#,c", 3000)))
    assert movement.run(result_df) == to_multiset((n, n) for n in range(16))
    assert movement.largest_shuffle() < 10_000


def test_pruning_keeps_pairs_matched_by_repeated_topics_or_marker(spark):
    rng = random.Random(4)
    patterns = [
        "a,b,c",
        "a,a,a,b",
        "a,a,a,a,b,c",
        "a,b,a,b,c",
        "a,NA",
        "b,a,NA",
        "NA,c",
        "c",
        None,
    ]
    lines = [
        ",".join(rng.choices(["a", "b", "c", "NA"], k=n % 9)) for n in range(400)
    ] + [None]
    matcher = TransitionMatcher(create_patterns_df(spark, patterns), Strategy.SHUFFLE)
    assert to_multiset(matcher.pairs(create_sequences_df(spark, lines))) == to_multiset(
        (s, p)
        for s, a in enumerate(lines)
        for p, b in enumerate(patterns)
        if by_transition(a, b)
    )


def test_rank_iterations_add_no_broadcasts(spark, movement):
    sequences_df, broadcast_counts = (
        create_sequences_df(spark, numbered("a,#,b", 50)),
        [],
    )
    for iterations in (1, 3):
        movement.steps.clear()
        movement.run(rank_tokens(sequences_df, iterations))
        broadcast_counts.append(movement.rows_broadcast())
    assert broadcast_counts[0] == broadcast_counts[1]


def test_updated_index_is_read_without_shuffling_postings(spark, movement, tmp_path):
    index = TopicIndex(spark, str(tmp_path))
    timestamp = datetime(2025, 3, 3)
    index.create(create_sequences_df(spark, ["a"] * 5000))
    index.apply(
        create_df(
            spark, [(1, 0, "delete", None, timestamp, timestamp)], SCHEMAS["seq_edits"]
        )
    )
    assert movement.run(index.topics()) == to_multiset(
        [("a", "NA", 4999, 4999, 1, 4999)]
    )
    assert movement.largest_shuffle() < 100


def test_as_of_matching_does_not_shuffle_every_common_prefix(
    spark, configure, movement
):
    configure({BROADCAST_SETTING: "50000"})
    lifetimes_df = initial_lifetimes(
        create_patterns_df(spark, [*numbered("a,b,#", 2000), "c,d"])
    )
    sequences_df = create_sequences_df(spark, numbered("a,b," * 10 + "#", 2000))
    result_df = with_run_hits_as_of(
        sequences_df, lit(None).cast("timestamp_ntz"), lifetimes_df
    )
    assert movement.run(result_df.drop("line", "tokens")) == to_multiset(
        (n, 1, n) for n in range(2000)
    )
    assert movement.largest_shuffle() < 5000


def test_run_support_prefilters_under_low_broadcast_limit(spark, configure, movement):
    configure({BROADCAST_SETTING: "4000"})
    patterns_df = create_patterns_df(spark, numbered("a,b,#", 2000))
    sequences_df = create_sequences_df(spark, numbered("c,#,d,e,#,f,g,#,a,b,#", 2000))
    logged_df = sequences_df.selectExpr(
        "*", "1L AS source_id", "timestamp_ntz '2025-03-03' AS logged_at"
    )
    result_df = run_support(logged_df, patterns_df).drop("last_logged_at")
    assert movement.run(result_df) == to_multiset((n, 1, 1) for n in range(2000))
    assert movement.largest_shuffle() < 5000


def test_broadcast_hit_aggregation_respects_target_partition_size(
    spark, configure, movement
):
    configure({TASK_ROWS_SETTING: "2000"})
    lines = numbered("a,#", 30_000)
    result_df = TransitionMatcher(create_patterns_df(spark, lines)).hits(
        create_sequences_df(spark, lines)
    )
    assert movement.run(result_df.select("hits")) == {(1,): len(lines)}
    assert movement.most_tasks() >= 15


def test_exclusive_match_aggregation_respects_target_partition_size(
    spark, configure, movement
):
    configure({TASK_ROWS_SETTING: "2000"})
    lines = numbered("a,#", 30_000)
    result_df = count_exclusive_matches(
        create_sequences_df(spark, lines), create_patterns_df(spark, [*lines, "a,0"])
    )
    assert movement.run(result_df.select("seq_count")) == {
        (1,): len(lines) - 1,
        (0,): 2,
    }
    assert movement.most_tasks() >= 15


def max_avg_rows_per_sort_task(metrics):
    """Return the highest average rows per partition across sort-merge join inputs."""

    def iter_avg_rows(node, is_join_input):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_avg_rows(node.executedPlan(), is_join_input)
        elif node_type.endswith("QueryStageExec"):
            yield from iter_avg_rows(node.plan(), is_join_input)
        elif node_type == "ShuffleExchangeExec" and is_join_input:
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value() / node.numPartitions()
            is_join_input = False
        for i in range(node.children().size()):
            yield from iter_avg_rows(
                node.children().apply(i),
                is_join_input or node_type == "SortMergeJoinExec",
            )

    plans = (step._jdf.queryExecution().executedPlan() for step in metrics.steps)
    return max(avg_rows for plan in plans for avg_rows in iter_avg_rows(plan, False))


def test_shuffled_topic_join_respects_target_partition_size(spark, configure, movement):
    configure({TASK_ROWS_SETTING: "2000", BROADCAST_SETTING: "100000"})
    lines = numbered("a,#,b", 10_000)
    result_df = TransitionMatcher(create_patterns_df(spark, lines)).hits(
        create_sequences_df(spark, lines)
    )
    assert to_multiset(result_df.select("hits")) == {(1,): len(lines)}
    assert max_avg_rows_per_sort_task(movement) <= 2000


def test_hot_topic_join_is_spread_across_partitions(spark, configure):
    configure({TASK_ROWS_SETTING: "1000"})
    sequence_postings_df = sequence_postings(
        create_sequences_df(spark, ["a,b"] * 20_000 + ["c,d"])
    )
    pattern_postings_df = counted_pattern_postings(
        create_patterns_df(spark, ["a,b", "c,d"])
    )
    joined_df = shuffled_topic_join(
        sequence_postings_df, pattern_postings_df, rows=2, topics=2
    )
    actual = joined_df.select("seq_id", "pattern_id", spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (n, n // 20_000) for n in range(20_001)
    )
    assert max(to_multiset(row[2:] for row in actual).values()) < 5000


def test_exclusive_match_join_on_hot_topics_respects_target_partition_size(
    spark, configure, movement
):
    configure({TASK_ROWS_SETTING: "2000", BROADCAST_SETTING: "5000"})
    lines = numbered("a,b,#", 1500)
    result_df = count_exclusive_matches(
        create_sequences_df(spark, lines * 8),
        create_patterns_df(spark, [*lines, "a,b,0"]),
    )
    assert to_multiset(result_df.select("seq_count")) == {(8,): len(lines) - 1, (0,): 2}
    assert max_avg_rows_per_sort_task(movement) <= 2000


def test_as_of_matching_does_not_shuffle_the_occurrences_of_common_runs(
    spark, configure, movement
):
    configure({BROADCAST_SETTING: "50000"})
    lifetimes_df = initial_lifetimes(
        create_patterns_df(spark, [*numbered("b,#", 2000), "a,b"])
    )
    sequences_df = create_sequences_df(spark, numbered("a,b," * 10 + "#", 2000))
    result_df = with_run_hits_as_of(
        sequences_df, lit(None).cast("timestamp_ntz"), lifetimes_df
    )
    assert movement.run(result_df.drop("line", "tokens")) == to_multiset(
        (n, 2, n) for n in range(2000)
    )
    assert movement.largest_shuffle() < 5000


def test_run_lifetimes_are_aggregated_before_shuffle(spark, movement):
    duplicates_df = initial_lifetimes(create_patterns_df(spark, ["a,b"] * 50))
    lifetimes_df = duplicates_df.withColumn("ended", col("pattern_id"))
    as_of_time = expr("timestamp_ntz '1970-01-01 00:00:00.000009'")
    result_df = with_run_hits_as_of(
        create_sequences_df(spark, ["a,b"] * 1000), as_of_time, lifetimes_df
    )
    assert movement.run(result_df.select("hits", "first_pattern_id")) == {
        (40, 10): 1000
    }
    assert movement.largest_shuffle() <= 1000


def test_broadcast_patterns_are_deduplicated_before_join(spark, movement):
    patterns_df = create_patterns_df(spark, [*numbered("x,#", 3000), *["a,b,c"] * 100])
    result_df = TransitionMatcher(patterns_df).hits(
        create_sequences_df(spark, ["a,b,c"] * 1000)
    )
    assert movement.run(result_df.select("hits", "first_pattern_id")) == {
        (100, 3000): 1000
    }
    assert movement.largest_shuffle() < 5000


def test_hot_topic_postings_that_cannot_match_are_pruned_before_shuffle(
    spark, movement
):
    matcher = TransitionMatcher(
        create_patterns_df(spark, numbered("a,b,#,c", 4)), Strategy.SHUFFLE
    )
    lines = [*numbered("a,b,#,c", 5000), "a,b,a,b,a,b", "a,b,a,b", None]
    expected = [(seq_id, n) for n in range(4) for seq_id in (n, 5000)]
    assert movement.run(
        matcher.pairs(create_sequences_df(spark, lines))
    ) == to_multiset(expected)
    assert movement.largest_shuffle() < 500


def test_hot_topic_patterns_are_isolated_without_shuffling_other_patterns(
    spark, movement
):
    other_patterns = [f"x,{n},y" for n in range(100)] * 16
    patterns_df = create_patterns_df(spark, [*other_patterns, *numbered("a,b,#", 200)])
    result_df = TransitionMatcher(patterns_df).pairs(
        create_sequences_df(spark, ["a,b,7"])
    )
    assert movement.run(result_df) == to_multiset([(0, len(other_patterns) + 7)])
    assert movement.largest_shuffle() < len(other_patterns)


@pytest.mark.parametrize("strategy", [Strategy.BROADCAST_PATTERNS, Strategy.SHUFFLE])
def test_hits_with_nulls_empty_lines_and_duplicate_ids(spark, configure, strategy):
    configure({TASK_ROWS_SETTING: "2000"})
    patterns = [*["a,b,c"] * 20, *[""] * 20, None, ",,", "d,NA", *numbered("x,#", 200)]
    patterns = [
        *enumerate(patterns),
        (0, "a,b,c"),
        (1, "e,f,g"),
        (None, "a,b,c"),
        (None, "h"),
    ]
    sequences = [
        (1, "a,b,c"),
        (2, ""),
        (3, None),
        (4, ",,"),
        (None, "a,b,c"),
        (5, "a,b"),
        (6, "h,d"),
    ]
    sequences += [(7, "e,f,g"), (7, "a,b,c"), (8, "x,1"), (8, "x,1"), (9, "e,f,g")]
    patterns_df = with_tokens(
        create_df(spark, patterns, "pattern_id bigint, line string")
    )
    sequences_df = with_tokens(
        create_df(spark, sequences, "seq_id bigint, line string")
    )
    result_df = (
        TransitionMatcher(patterns_df, strategy)
        .hits(sequences_df)
        .drop("line", "tokens")
    )
    unmatched_rows = [(seq_id, 0, None) for seq_id in (3, 4, None)]
    # The prefix index merges the two rows of pattern 0, which doubles their cocount with "a,b".
    merged_pattern_row = (5, 1, 0) if strategy is Strategy.SHUFFLE else (5, 0, None)
    duplicate_id_rows = [(7, 21, 0), (8, 1, 44)] * 2 + [merged_pattern_row]
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 21, 0),
            (2, 20, 20),
            (6, 2, 42),
            (9, 1, 1),
            *unmatched_rows,
            *duplicate_id_rows,
        ]
    )


def test_large_batch_shuffles_only_indexed_prefixes(
    spark, configure, movement, tmp_path
):
    configure({BROADCAST_SETTING: "100000"})
    timestamp, lines = datetime(2025, 3, 3), [*numbered("a,#,b,c", 2000), None, ""]
    rows = [(seq_id, line, 7, None, timestamp) for seq_id, line in enumerate(lines)]
    edits_df = create_df(
        spark, [(1, 0, "put", "5,b", timestamp, timestamp)], SCHEMAS["pattern_edits"]
    )
    job = LiveListFlags(
        spark, str(tmp_path), create_patterns_df(spark, ["1", "2", "a,3,b,c", "", None])
    )
    flags_df = replay(
        job, create_df(spark, rows, SCHEMAS["seq_lines"]), edits_df, deliveries=1
    )
    assert to_multiset(flags_df) == to_multiset(
        (seq_id, seq_id in (2, 3, 5, 2001)) for seq_id in range(len(lines))
    )
    assert movement.largest_shuffle() < len(lines)
