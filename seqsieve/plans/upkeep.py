"""Incremental updates to pattern lists, results and indexes, each in a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seqsieve.jobs.backfill import DailyBackfill
from seqsieve.jobs.edited_lines import PatternList
from seqsieve.jobs.rematch import IncrementalPatternMatcher, IncrementalSequenceMatcher
from seqsieve.jobs.topic_index import TopicIndex
from seqsieve.operators.lifetimes import pattern_lifetimes, with_run_hits_as_of
from seqsieve.plans import sql
from seqsieve.runtime import scratch_path
from seqsieve.sources.tables import Tables
from seqsieve.streaming.replay import build_batch_filters

_EDITED_PATTERNS = sql.edited_subquery("bulk_patterns", "pattern_edits", "pattern_id")
_EDITED_SEQUENCES = sql.tokenized_cte(
    "a", sql.edited_subquery("seq_lines", "seq_edits", "seq_id")
)


def merge_pattern_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches of edits into the bulk patterns in arrival order and return the result."""
    tables = Tables(spark, data_dir)
    edits = tables.read("pattern_edits")
    pattern_list = PatternList(spark, scratch_path(spark, "pattern-list"))
    pattern_list.patterns.create(tables.read("bulk_patterns"))
    for batch_filter in build_batch_filters(edits):
        pattern_list.merge(edits.filter(batch_filter))
    return pattern_list.patterns.read()


MERGE_PATTERN_EDITS_SQL = f"SELECT * FROM {_EDITED_PATTERNS}"


def rematch_after_pattern_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence's match flag before and after applying the bulk pattern edits."""
    tables = Tables(spark, data_dir)
    matcher = IncrementalPatternMatcher(
        spark, scratch_path(spark, "hits"), tables.sequences()
    )
    matcher.create(tables.read("bulk_patterns"))
    matcher.apply(tables.read("pattern_edits"))
    initial_flags = matcher.read(as_of=0).select(
        "seq_id", col("matched").alias("was_matched")
    )
    return initial_flags.join(matcher.read().drop("hits"), "seq_id")


REMATCH_AFTER_PATTERN_EDITS_SQL = f"""
WITH {sql.SEQUENCES},
earlier AS (WITH {sql.BULK}, {sql.COCOUNTS} SELECT seq_id FROM matches),
later AS (WITH {sql.tokenized_cte("b", _EDITED_PATTERNS)}, {sql.COCOUNTS} SELECT seq_id FROM matches)
SELECT seq_id, seq_id IN (FROM earlier) AS was_matched, seq_id IN (FROM later) AS matched FROM a"""


def rematch_after_sequence_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch list match flags after applying sequence inserts, updates and deletes."""
    tables = Tables(spark, data_dir)
    matcher = IncrementalSequenceMatcher(
        spark, scratch_path(spark, "flags"), tables.watch_patterns()
    )
    matcher.create(tables.sequences())
    matcher.apply(tables.read("seq_edits"))
    return matcher.read()


REMATCH_AFTER_SEQUENCE_EDITS_SQL = f"""
WITH {_EDITED_SEQUENCES}, {sql.WATCH}, {sql.COCOUNTS}
SELECT seq_id, line, {sql.IS_MATCHED} AS matched FROM a"""


def refresh_topic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed topics after applying sequence inserts, updates and deletes."""
    tables = Tables(spark, data_dir)
    index = TopicIndex(spark, scratch_path(spark, "topic-index"))
    index.create(tables.sequences())
    index.apply(tables.read("seq_edits"))
    return index.topics()


REFRESH_TOPIC_INDEX_SQL = f"""
WITH {_EDITED_SEQUENCES}, {sql.SEQUENCE_POSTINGS}
SELECT from_token, to_token, count(*) AS postings, count(DISTINCT seq_id) AS seq_count,
       min(seq_id) AS min_seq_id, max(seq_id) AS max_seq_id
FROM a_postings GROUP BY ALL"""


def stored_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the sequences, then look up the watch patterns using only the stored index."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "topic-index")
    TopicIndex(spark, path).create(tables.sequences())
    return TopicIndex(spark, path).lookup(tables.watch_patterns())


STORED_INDEX_LOOKUP_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.COCOUNTS}
SELECT pattern_id, count(seq_id) AS candidate_count, count(*) FILTER (matched) AS matched_count,
       min(seq_id) FILTER (matched) AS first_seq_id
FROM b LEFT JOIN cocounts USING (pattern_id) GROUP BY ALL"""


def match_as_of_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sequence's contiguous matches against the bulk patterns as of ``logged_at``."""
    tables = Tables(spark, data_dir)
    patterns = tables.read("bulk_patterns")
    edits = tables.read("pattern_edits")
    lifetimes = pattern_lifetimes(patterns, edits, clock="edited_at")
    hits = with_run_hits_as_of(tables.sequences(), col("logged_at"), lifetimes)
    return hits.select("seq_id", "hits", "first_pattern_id")


MATCH_AS_OF_LOGGING_SQL = f"""
WITH {sql.matches_as_of_cte("edited_at", "logged_at")}
SELECT seq_id, count(listed_id) AS hits, min(listed_id) AS first_pattern_id
FROM a LEFT JOIN held_then USING (seq_id) GROUP BY ALL"""


def resumable_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a resumable daily backfill and return the watch list match flags for all dates."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "backfill")
    backfill = DailyBackfill(spark, path, tables.sequences(), tables.watch_patterns())
    backfill.run()
    return backfill.read().select("seq_id", "log_date", "matched")


RESUMABLE_DAILY_BACKFILL_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.COCOUNTS}
SELECT seq_id, coalesce(logged_at, arrived_at)::DATE AS log_date, {sql.IS_MATCHED} AS matched
FROM a"""
