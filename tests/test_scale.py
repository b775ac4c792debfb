"""Test query plan scalability: broadcast size checks, pruning, and linear cost under key skew."""

import random
import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    least,
    lit,
    repeat,
    replace,
    struct,
    when,
    xxhash64,
)

from seqsieve import Rule, RunFinder, Strategy, TransitionMatcher, contains_any
from seqsieve.mining.frequent import mine_subsequences
from seqsieve.operators.joins import BROADCAST_SETTING, Lookup, estimate_broadcast_bytes
from seqsieve.operators.key_filter import KeyFilter
from seqsieve.operators.pattern_lists import funnel
from seqsieve.operators.rows import with_tokens
from seqsieve.operators.runs import find_containing_sequences
from seqsieve.operators.substrings import substring_hits
from seqsieve.operators.tolerant import any_order_hits
from seqsieve.operators.tolerant.any_order import (
    any_order_candidates,
    sequence_token_counts,
)
from seqsieve.operators.transitions import FAN_OUT_SETTING
from seqsieve.plans import evidence, models, rules, substrings, transitions
from seqsieve.runtime import checkpoint, scratch_path, scratch_scope, ensure_shared_dir
from seqsieve.sources.tables import INPUT_PARTITIONS_SETTING
from tests.support import (
    LARGE_SCALE_CONF,
    to_multiset,
    get_executed_plan,
    create_patterns_df,
    create_sequences_df,
)

HOT_KEY_ROWS = 60_000


def collect_and_get_plan(df):
    df.collect()
    return get_executed_plan(df)


def generate_lines_from_template(spark, template, id_column, num_rows=HOT_KEY_ROWS):
    """Generate ``num_rows`` tokenized lines, replacing ``#`` in the template with the row ID."""
    line = replace(lit(template), lit("#"), col("id").cast("string"))
    return with_tokens(spark.range(num_rows).select("id", line).toDF(id_column, "line"))


@pytest.mark.parametrize(
    "query", [transitions.match_broadcast_patterns, substrings.match_substring]
)
def test_small_pattern_list_avoids_shuffle_and_prunes_columns(spark, data_root, query):
    plan = collect_and_get_plan(query(spark, str(data_root / "sf0.1")))
    assert "Exchange" not in plan
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<seq_id:bigint,line:string>"]


def test_repartitions_inputs_when_configured(spark, configure, data_root):
    configure({INPUT_PARTITIONS_SETTING: "3"})
    plan = collect_and_get_plan(
        transitions.match_broadcast_patterns(spark, str(data_root / "sf0.001"))
    )
    assert re.search(r"hashpartitioning\(seq_id#\w+, 3\)", plan)


@pytest.mark.parametrize(
    "query", [rules.order_quantity_match, rules.daily_click_path_match]
)
def test_all_rules_share_one_scan_for_small_pattern_list(spark, data_root, query):
    plan = collect_and_get_plan(query(spark, str(data_root / "sf0.001")))
    assert plan.count("Scan") == 1 and "Join" not in plan


def test_all_rules_share_one_left_join_for_large_pattern_list(spark, data_root):
    plan = collect_and_get_plan(
        rules.document_passage_match(spark, str(data_root / "sf0.1"))
    )
    assert plan.count("LeftOuter") == 1


def test_time_filters_are_pushed_down(spark, data_root):
    plan = collect_and_get_plan(
        models.sequence_surprise_scores(spark, str(data_root / "sf0.001"))
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(logged_at", plan)


@pytest.mark.parametrize(
    ("query", "join"),
    [
        (evidence.topic_join_broadcast_patterns, "BroadcastHashJoin .* BuildRight"),
        (evidence.topic_join_broadcast_sequences, "BroadcastHashJoin .* BuildLeft"),
        (evidence.topic_join_shuffle, "SortMergeJoin"),
    ],
)
def test_join_strategy_respects_broadcast_threshold(
    spark, configure, data_root, query, join
):
    data_dir = str(data_root / "sf0.001")
    assert re.search(join, collect_and_get_plan(query(spark, data_dir)))
    configure({BROADCAST_SETTING: "10000"})
    assert "Broadcast" not in collect_and_get_plan(query(spark, data_dir))


@pytest.mark.parametrize("rule", Rule)
def test_large_scale_conf_disables_broadcast(spark, configure, rule):
    configure(LARGE_SCALE_CONF)
    result = contains_any(
        create_sequences_df(spark, ["1,2,3"]), create_patterns_df(spark, ["2,3"]), rule
    )
    assert "Broadcast" not in collect_and_get_plan(result)


def test_broadcast_size_estimate_includes_nested_columns(spark):
    text = repeat(lit("é"), 500)
    df = spark.range(10).select(text, array(text, text), array(struct(text, "id")))
    assert (
        40_000 < estimate_broadcast_bytes(df.toDF("text", "texts", "structs")) < 45_000
    )


def test_shuffled_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            **LARGE_SCALE_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
    )
    skewed_df = spark.range(HOT_KEY_ROWS).withColumn("key", least("id", lit(100)))
    key_counts = Lookup.of(skewed_df.groupBy("key").count())
    assert "skew=true" in collect_and_get_plan(
        skewed_df.join(key_counts.rows, "key").agg(F.sum("id"))
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = KeyFilter(spark.range(20_000), xxhash64("id"), 20_000)
    result = key_filter.thin(spark.range(220_000), xxhash64("id"))
    true_positives, false_positives = result.agg(
        count_if(result.id < 20_000), count_if(result.id >= 20_000)
    ).first()
    assert true_positives == 20_000
    assert false_positives < 0.05 * 200_000


def test_small_tiers_are_broadcast_and_large_tiers_filtered_and_shuffled(
    spark, configure
):
    configure(
        {BROADCAST_SETTING: "50000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    finder = RunFinder(
        create_patterns_df(spark, [*(f"{n},b,c" for n in range(2000)), "d"])
    )
    result = finder.occurrences(
        generate_lines_from_template(spark, "a,#,b,c,d", "seq_id", 9000), "tokens"
    )
    expected = [(n, n, str(n)) for n in range(2000)] + [
        (n, 2000, "d") for n in range(9000)
    ]
    assert to_multiset(
        result.select("seq_id", "pattern_id", get("tokens", "start_pos"))
    ) == to_multiset(expected)
    plan = collect_and_get_plan(result)
    assert "BroadcastHashJoin [anchor" in plan and "SortMergeJoin [anchor" in plan
    assert "_bits" in plan


@pytest.mark.parametrize("strategy", Strategy)
@pytest.mark.parametrize(
    ("template", "hits"), [("hot,cold,#", 1), ("hot,cold,hot,cold", HOT_KEY_ROWS)]
)
def test_hot_topic_does_not_cause_join_explosion(spark, strategy, template, hits):
    """A naive join on topic would produce 3.6 billion rows for this input."""
    matcher = TransitionMatcher(
        generate_lines_from_template(spark, "hot,cold,#", "pattern_id"), strategy
    )
    result = matcher.hits(generate_lines_from_template(spark, template, "seq_id"))
    assert result.groupBy("hits").count().collect() == [(hits, HOT_KEY_ROWS)]


@pytest.mark.parametrize("count_hits", [substring_hits, any_order_hits])
@pytest.mark.parametrize(
    ("template", "hits"), [("hot,cold,#,", 1), ("hot,cold", HOT_KEY_ROWS)]
)
def test_shared_prefixes_and_duplicates_do_not_cause_join_explosion(
    spark, count_hits, template, hits
):
    sequences = generate_lines_from_template(spark, "hot,cold,#,end", "seq_id")
    result = count_hits(
        sequences, generate_lines_from_template(spark, template, "pattern_id")
    )
    assert result.groupBy("hits").count().collect() == [(hits, HOT_KEY_ROWS)]


def test_duplicates_do_not_cause_self_join_explosion(spark):
    line = when(col("id") % 2 == 0, "1,2").otherwise("1,2,3")
    sequences = with_tokens(
        spark.range(2 * HOT_KEY_ROWS).select("id", line).toDF("seq_id", "line")
    )
    assert find_containing_sequences(sequences).groupBy(
        "container_id"
    ).count().collect() == [(1, HOT_KEY_ROWS)]


def test_any_order_matching_stays_selective_with_low_token_cardinality(
    spark, configure
):
    configure({FAN_OUT_SETTING: "8"})
    rng = random.Random(5)
    vocabulary = [str(token) for token in range(50)]
    sequence_tokens = [rng.choices(vocabulary, k=8) for _ in range(150)]
    pattern_tokens = [rng.choices(vocabulary, k=rng.randint(1, 5)) for _ in range(8000)]
    sequences = create_sequences_df(spark, map(",".join, sequence_tokens))
    patterns = create_patterns_df(spark, map(",".join, pattern_tokens))
    required_counts = list(map(Counter, pattern_tokens))
    assert to_multiset(
        any_order_hits(sequences, patterns).select("seq_id", "hits")
    ) == to_multiset(
        (n, sum(map(counts.__ge__, required_counts)))
        for n, counts in enumerate(map(Counter, sequence_tokens))
    )
    # Set all bits so the signature filter does not hide any pairs produced by the joins. Joining
    # on the rarest token alone would produce one eighth of all possible pairs.
    token_counts = sequence_token_counts(sequences).withColumn("held_bits", lit(-1))
    assert (
        any_order_candidates(token_counts, patterns).count()
        < len(sequence_tokens) * len(pattern_tokens) / 50
    )


def test_matching_and_mining_are_exact_for_very_long_sequence(spark):
    sequences = create_sequences_df(
        spark, ["7," * 250_000 + ",".join(map(str, range(8000)))] + ["7,7,1"]
    )
    patterns = create_patterns_df(
        spark, ["7," * 300, *(f"{n},{n + 1}" for n in range(7990, 8010))]
    )
    assert to_multiset(
        any_order_hits(sequences, patterns).select("hits")
    ) == to_multiset([(10,), (0,)])
    steps = (
        funnel(sequences, patterns)
        .filter("pattern_id = 0")
        .select("depth", "seq_count")
    )
    assert to_multiset(steps) == to_multiset(
        (depth, 1 + (depth <= 2)) for depth in range(1, 301)
    )
    subsequences = mine_subsequences(sequences, min_rows=2)
    assert to_multiset(subsequences) == to_multiset(
        [("7,7", 2, 2), ("7,1", 2, 2), ("7,7,1", 3, 2)]
    )


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer = Path(scratch_path(spark, "outer"))
    outer.mkdir()
    with scratch_scope():
        inner = Path(scratch_path(spark, "inner"))
        inner.mkdir()
    assert outer.exists() and not inner.exists()


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert scratch_path(spark, "label").startswith(f"{checkpoint_dir}/label-")


def test_cluster_requires_checkpoint_directory():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_shared_dir(mock_spark)
