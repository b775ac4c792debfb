"""Streaming queries. Each replays a full table in arrival order, with a mid-stream restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqsieve.plans import sql
from seqsieve.runtime import scratch_path
from seqsieve.sources.tables import Tables, repartition_input
from seqsieve.streaming.counts import HourlyPatternHits, TopicCounts
from seqsieve.streaming.episodes import AlertEpisodes
from seqsieve.streaming.flags import FileFlags, ProbeHits, SequenceFlags
from seqsieve.streaming.live_list import LiveListFlags
from seqsieve.streaming.replay import replay
from seqsieve.streaming.trail_runs import TrailRunAlerts

_WATCHED = f"WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.COCOUNTS}"


def _sequence_lines(tables: Tables) -> DataFrame:
    return repartition_input(tables.read("seq_lines"), "seq_id")


def stream_sequence_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming sequences that match the watchlist."""
    tables = Tables(spark, data_dir)
    job = SequenceFlags(
        spark, scratch_path(spark, "sequence-flags"), tables.watch_patterns()
    )
    return replay(job, _sequence_lines(tables))


STREAM_SEQUENCE_MATCH_SQL = (
    f"{_WATCHED} SELECT seq_id, line, {sql.IS_MATCHED} AS matched FROM a"
)


def stream_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines that match the watchlist in each incoming text file."""
    tables = Tables(spark, data_dir)
    job = FileFlags(spark, scratch_path(spark, "file-flags"), tables.watch_patterns())
    return replay(job, tables.read("line_files"))


STREAM_FILE_MATCH_SQL = f"""
WITH {sql.FILE_LINES},
{sql.tokenized_cte("a", "(SELECT *, line_no || '/' || file_name AS seq_id FROM file_lines)")},
{sql.WATCH}, {sql.COCOUNTS}
SELECT file_name, line_no, {sql.IS_MATCHED} AS matched FROM a"""


def stream_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each probe sequence's hit count as bulk patterns arrive."""
    tables = Tables(spark, data_dir)
    job = ProbeHits(spark, scratch_path(spark, "probe-hits"), tables.probes())
    return replay(job, tables.read("bulk_patterns")).withColumnRenamed(
        "seq_id", "probe_id"
    )


STREAM_PATTERN_MATCH_SQL = f"""
WITH {sql.PROBES}, {sql.BULK}, {sql.COCOUNTS}
SELECT seq_id AS probe_id, count(pattern_id) AS hits, count(pattern_id) > 0 AS matched,
       min(pattern_id) AS first_pattern_id
FROM a LEFT JOIN matches USING (seq_id) GROUP BY seq_id"""


def stream_live_list_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming sequences that contain a bulk pattern run, applying list edits on arrival."""
    tables = Tables(spark, data_dir)
    job = LiveListFlags(
        spark, scratch_path(spark, "live-list"), tables.read("bulk_patterns")
    )
    return replay(job, _sequence_lines(tables), tables.read("pattern_edits"))


STREAM_LIVE_LIST_MATCH_SQL = f"""
WITH {sql.matches_as_of_cte("arrived_at", "arrived_at")}
SELECT seq_id, seq_id IN (SELECT seq_id FROM held_then) AS matched FROM a"""


def stream_hourly_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each watchlist pattern's matches per event-time hour, excluding late rows."""
    tables = Tables(spark, data_dir)
    job = HourlyPatternHits(
        spark, scratch_path(spark, "hourly-hits"), tables.watch_patterns()
    )
    return replay(job, _sequence_lines(tables))


STREAM_HOURLY_PATTERN_HITS_SQL = f"""{_WATCHED}
SELECT date_trunc('hour', logged_at) AS hour_start, pattern_id, count(*) AS seq_count
FROM matches JOIN a USING (seq_id) WHERE {sql.ON_TIME} GROUP BY ALL"""


def stream_trail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a trail's incoming events complete a watchlist pattern."""
    tables = Tables(spark, data_dir)
    job = TrailRunAlerts(
        spark, scratch_path(spark, "trail-runs"), tables.watch_patterns()
    )
    return replay(job, tables.read("token_events"))


STREAM_TRAIL_RUNS_SQL = f"""
WITH {sql.EVENTS}, {sql.WATCH}, {sql.PATTERN_TOKENS},
trails AS (
    SELECT *, row_number() OVER (PARTITION BY trail_id ORDER BY logged_at, event_id) AS nth
    FROM trail_events WHERE {sql.ON_TIME})
SELECT arg_min(event_id, nth) AS first_event_id, pattern_id,
       arg_max(event_id, nth) AS last_event_id, trail_id
FROM trails JOIN b_tokens USING (token)
GROUP BY trail_id, pattern_id, pattern_len, nth - step HAVING count(*) = pattern_len"""


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's incoming matches into episodes so that a burst emits one alert."""
    tables = Tables(spark, data_dir)
    job = AlertEpisodes(spark, scratch_path(spark, "episodes"), tables.watch_patterns())
    return replay(job, _sequence_lines(tables))


STREAM_ALERT_EPISODES_SQL = f"""{_WATCHED},
alerts AS (
    SELECT source_id, logged_at,
           logged_at > lag(logged_at) OVER (PARTITION BY source_id ORDER BY logged_at)
                       + INTERVAL 30 MINUTES AS opens
    FROM a WHERE source_id IS NOT NULL AND {sql.ON_TIME} AND {sql.IS_MATCHED}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_id ORDER BY logged_at) AS episode
    FROM alerts)
SELECT source_id, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS seq_count
FROM numbered GROUP BY source_id, episode"""


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each topic's running counts and earliest event time as sequences arrive."""
    job = TopicCounts(spark, scratch_path(spark, "topic-counts"))
    return replay(job, _sequence_lines(Tables(spark, data_dir)))


STREAM_TOPIC_COUNTS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.SEQUENCE_POSTINGS}
SELECT from_token, to_token, count(*) AS postings, count(DISTINCT seq_id) AS seq_count,
       min(logged_at) AS first_logged_at
FROM a_postings JOIN seq_lines USING (seq_id) GROUP BY ALL"""
