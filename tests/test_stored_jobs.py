"""Test jobs with persisted state: idempotency, out-of-order batches, and failure recovery."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, xxhash64

from seqsieve.jobs.backfill import DailyBackfill
from seqsieve.jobs.edited_lines import PatternList
from seqsieve.jobs.minimal_list import write_minimal_list
from seqsieve.jobs.rematch import IncrementalPatternMatcher, IncrementalSequenceMatcher
from seqsieve.jobs.rewrite import write_rewritten
from seqsieve.jobs.topic_index import TopicIndex
from seqsieve.jobs.validation import validate_lines
from seqsieve.plans import upkeep
from seqsieve.sources.tables import Tables
from seqsieve.sources.versioned import MAX_INCREMENTS, VersionedTable
from seqsieve.streaming.replay import build_batch_filters
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    Stopped,
    assert_agrees_with_sql,
    to_multiset,
    create_patterns_df,
    count_scanned_rows,
    create_sequences_df,
    stop_at_write,
    create_df,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(spark, write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=8))


def make_reversed_batches_with_replay(edits):
    return [
        *(
            edits.filter(batch_filter)
            for batch_filter in reversed(build_batch_filters(edits))
        ),
        edits,
    ]


def test_upserts_match_reference_state_across_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "key int, value int", ["key"])
    rng, expected_states = random.Random(9), [{}]
    for version in range(MAX_INCREMENTS + 4):
        changes = {
            key: rng.choice([None, version, version]) for key in rng.sample(range(8), 3)
        }
        changes_df = create_df(spark, changes.items(), "key int, value int")
        table.upsert(changes_df, version, removed=col("value").isNull())
        expected_states.append(
            {
                k: v
                for k, v in {**expected_states[-1], **changes}.items()
                if v is not None
            }
        )
    for version in (-1, 0, 5, MAX_INCREMENTS + 1, table.version):
        assert to_multiset(table.read(as_of=version)) == to_multiset(
            expected_states[version + 1].items()
        )
    assert len(table.superseded_paths()) == MAX_INCREMENTS


def test_small_upserts_do_not_rewrite_unchanged_rows(spark, tmp_path):
    schema = "key bigint, value bigint"
    rng = random.Random(3)
    table = VersionedTable(spark, str(tmp_path), schema, ["key"])
    table.replace(
        spark.range(200_000).select("id", xxhash64("id")).toDF("key", "value"), 0
    )
    latest_values, latest_versions = {}, {}
    for version in range(1, 41):
        changes = {key: rng.choice([None, version]) for key in rng.sample(range(60), 3)}
        table.upsert(
            create_df(spark, changes.items(), schema).coalesce(1),
            version,
            isnull("value"),
        )
        latest_values, latest_versions = (
            latest_values | changes,
            latest_versions | dict.fromkeys(changes, version),
        )

    increment_files = [
        part for part in tmp_path.glob("*/part-*") if "increment" in part.parent.name
    ]
    assert len(list(tmp_path.glob("*snapshot*"))) == 1
    assert (
        sum(pq.read_metadata(part).num_rows for part in increment_files) <= 2 * 3 * 40
    )
    active_paths = set(tmp_path.iterdir()) - {
        tmp_path / Path(p).name for p in table.superseded_paths()
    }
    assert len(active_paths) <= MAX_INCREMENTS + 1
    current_df = table.read().filter(col("key").isin(*latest_values))
    assert to_multiset(current_df) == to_multiset(
        item for item in latest_values.items() if item[1] is not None
    )
    recent_keys = {row.key for row in table.keys_written_after(25).collect()}
    assert recent_keys == {
        key for key, version in latest_versions.items() if version > 25
    }


def test_appends_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in range(MAX_INCREMENTS + 2):
        table.append(spark.range(1, numPartitions=1), version)
    assert table.read().count() == MAX_INCREMENTS + 2
    assert len(table.superseded_paths()) == MAX_INCREMENTS


def test_appends_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(9).selectExpr("10 div (id - 8) AS id"), 1)
    assert (table.version, to_multiset(table.read())) == (0, to_multiset([(0,), (1,)]))
    for _ in range(2):
        table.append(spark.range(5, 6), 1)
    assert to_multiset(table.read()) == to_multiset([(0,), (1,), (5,)])


def test_pattern_list_merge_is_order_independent_and_idempotent(
    spark, tables, tmp_path
):
    edits = tables.read("pattern_edits")
    pattern_list = PatternList(spark, str(tmp_path))
    pattern_list.patterns.create(tables.read("bulk_patterns"))
    with stop_at_write("patterns"), pytest.raises(Stopped):
        pattern_list.merge(edits)
    assert to_multiset(pattern_list.patterns.read().drop("edit_id")) == to_multiset(
        tables.read("bulk_patterns")
    )

    for batch in make_reversed_batches_with_replay(edits):
        pattern_list.merge(batch)
    assert_agrees_with_sql(
        pattern_list.patterns.read(), upkeep.MERGE_PATTERN_EDITS_SQL, tables.data_dir
    )
    valid_kinds = ("put", "delete")
    invalid_edits = {
        e
        for e in edits.collect()
        if e.pattern_id is None or e.edit_kind not in valid_kinds
    }
    assert to_multiset(pattern_list.quarantine.read()) == to_multiset(invalid_edits)


def test_pattern_matcher_recovers_from_failure_after_list_merge(
    spark, tables, tmp_path
):
    matcher = IncrementalPatternMatcher(spark, str(tmp_path), tables.sequences())
    matcher.create(tables.read("bulk_patterns"))
    first_batch, *remaining_batches = make_reversed_batches_with_replay(
        tables.read("pattern_edits")
    )
    with stop_at_write("hits"), pytest.raises(Stopped):
        matcher.apply(first_batch)
    for batch in remaining_batches:
        matcher.apply(batch)
    initial_df = matcher.read(as_of=0).select(
        "seq_id", col("matched").alias("was_matched")
    )
    result = initial_df.join(matcher.read().drop("hits"), "seq_id")
    assert_agrees_with_sql(
        result, upkeep.REMATCH_AFTER_PATTERN_EDITS_SQL, tables.data_dir
    )


def test_sequence_matcher_handles_out_of_order_edits(spark, tables, tmp_path):
    matcher = IncrementalSequenceMatcher(spark, str(tmp_path), tables.watch_patterns())
    matcher.create(tables.sequences())
    for batch in make_reversed_batches_with_replay(tables.read("seq_edits")):
        matcher.apply(batch)
    assert_agrees_with_sql(
        matcher.read(), upkeep.REMATCH_AFTER_SEQUENCE_EDITS_SQL, tables.data_dir
    )


def test_topic_index_handles_failed_write_and_out_of_order_edits(
    spark, tables, tmp_path
):
    index = TopicIndex(spark, str(tmp_path))
    index.create(tables.sequences())
    first_batch, *remaining_batches = make_reversed_batches_with_replay(
        tables.read("seq_edits")
    )
    with stop_at_write("postings"), pytest.raises(Stopped):
        index.apply(first_batch)
    for batch in remaining_batches:
        index.apply(batch)
    assert_agrees_with_sql(
        index.topics(), upkeep.REFRESH_TOPIC_INDEX_SQL, tables.data_dir
    )


def test_rare_topic_lookup_skips_most_index_rows(spark, configure, tmp_path):
    rows_per_page, num_sequences = 1000, 300_000
    configure({"parquet.page.row.count.limit": str(rows_per_page)})
    index = TopicIndex(spark, str(tmp_path))
    index.create(
        spark.range(num_sequences).selectExpr("id AS seq_id", "string(id) AS line")
    )
    for num_topics in (30, 1500):
        result = index.lookup(create_patterns_df(spark, map(str, range(num_topics))))
        assert to_multiset(result) == to_multiset(
            (n, 1, 1, n) for n in range(num_topics)
        )
        assert (
            num_topics
            <= count_scanned_rows(result, "topic_hash")
            <= num_topics * rows_per_page
        )


def test_missing_index_raises_file_not_found(spark, tables, tmp_path):
    index = TopicIndex(spark, str(tmp_path / "misspelt"))
    with pytest.raises(FileNotFoundError):
        index.lookup(tables.watch_patterns())
    with pytest.raises(FileNotFoundError):
        index.apply(tables.read("seq_edits"))


def test_backfill_reprocesses_only_unfinished_days(spark, tables, tmp_path):
    def create_job():
        return DailyBackfill(
            spark, str(tmp_path), tables.sequences(), tables.watch_patterns()
        )

    def list_partition_files(day):
        return set(tmp_path.glob(f"result/log_date={day}/*/part-*"))

    assert create_job().read().isEmpty()
    days = create_job().unfinished_days()
    assert create_job().run(max_days=2) == days[:2]
    committed_files = list_partition_files(days[0])
    with stop_at_write("finished"), pytest.raises(Stopped):
        create_job().run(days_per_step=1)
    uncommitted_files = list_partition_files(days[2])
    assert {row.log_date for row in create_job().read().collect()} == set(days[:2])

    assert create_job().run(days_per_step=3) == days[2:]
    create_job().redo([days[1], date(1999, 1, 1)])
    assert create_job().run() == []
    assert committed_files and list_partition_files(days[0]) == committed_files
    assert uncommitted_files and list_partition_files(days[2]) > uncommitted_files
    result = create_job().read().select("seq_id", "log_date", "matched")
    assert_agrees_with_sql(result, upkeep.RESUMABLE_DAILY_BACKFILL_SQL, tables.data_dir)


def test_validation_routes_each_row_unchanged_to_clean_or_quarantine(tables, tmp_path):
    lines = tables.read("seq_lines")
    clean_df, quarantine_df = validate_lines(lines, str(tmp_path / "out"))
    assert to_multiset(clean_df) and to_multiset(clean_df) + to_multiset(
        quarantine_df.drop("issues")
    ) == to_multiset(lines)
    assert all(row.issues for row in quarantine_df.collect())


def test_minimal_list_is_written(spark, tmp_path):
    patterns = create_patterns_df(
        spark, ["1,2,3", "2,3", "2,3,", "4", "5,4", ",", None, "3,2"]
    )
    write_minimal_list(patterns, str(tmp_path / "kept"))
    result = spark.read.parquet(str(tmp_path / "kept"))
    assert to_multiset(result) == to_multiset([(1, "2,3"), (3, "4"), (7, "3,2")])


def test_rewrite_replaces_leftmost_longest_runs(spark, tmp_path):
    patterns = create_patterns_df(spark, ["5,5", "5,5", "1", "1,2", "2,3,4", ""])
    cases = {
        "5,5,5,": ("<0>,5", 1),
        "1,2,3,4,1": ("<3>,3,4,<2>", 2),
        "9,,9": ("9,<5>,9", 1),
        "9,": ("9,", 0),
        None: (None, 0),
        "5," * 40_001: ("<0>," * 20_000 + "5", 20_000),
    }
    write_rewritten(create_sequences_df(spark, cases), patterns, str(tmp_path / "new"))
    result = spark.read.parquet(str(tmp_path / "new"))
    assert to_multiset(result) == to_multiset(
        (n, *expected) for n, expected in enumerate(cases.values())
    )
