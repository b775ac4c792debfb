"""Test streaming jobs with different batch sizes, mid-batch failures, and lagging sources."""

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from seqsieve.operators.joins import BROADCAST_SETTING
from seqsieve.plans import streams
from seqsieve.sources.tables import SCHEMAS, Tables
from seqsieve.sources.text import stream_text_files
from seqsieve.streaming.counts import HourlyPatternHits, TopicCounts
from seqsieve.streaming.episodes import AlertEpisodes
from seqsieve.streaming.flags import FileFlags, ProbeHits, SequenceFlags
from seqsieve.streaming.job import ParquetInbox
from seqsieve.streaming.live_list import LiveListFlags
from seqsieve.streaming.replay import build_batch_filters, replay
from seqsieve.streaming.trail_runs import TrailRunAlerts
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    Stopped,
    assert_agrees_with_sql,
    to_multiset,
    create_patterns_df,
    stop_at_write,
    create_df,
)


class StreamingCase(NamedTuple):
    query: str
    kind: type
    fixed_input: Callable | None
    streamed: list[str]
    last_written: str


LINE_TABLES = ["seq_lines"]
CASES = [
    StreamingCase(
        "sequence_match", SequenceFlags, Tables.watch_patterns, LINE_TABLES, "flags"
    ),
    StreamingCase(
        "file_match", FileFlags, Tables.watch_patterns, ["line_files"], "flags"
    ),
    StreamingCase("pattern_match", ProbeHits, Tables.probes, ["bulk_patterns"], "hits"),
    StreamingCase(
        "hourly_pattern_hits",
        HourlyPatternHits,
        Tables.watch_patterns,
        LINE_TABLES,
        "counts",
    ),
    StreamingCase(
        "alert_episodes", AlertEpisodes, Tables.watch_patterns, LINE_TABLES, "episodes"
    ),
    StreamingCase("topic_counts", TopicCounts, None, LINE_TABLES, "counts"),
    StreamingCase(
        "trail_runs", TrailRunAlerts, Tables.watch_patterns, ["token_events"], "waiting"
    ),
    StreamingCase(
        "live_list_match",
        LiveListFlags,
        Tables.bulk_patterns,
        [*LINE_TABLES, "pattern_edits"],
        "waiting",
    ),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark, write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=10)
    )


def at(minutes):
    return datetime(2025, 3, 3) + timedelta(minutes=minutes)


class TableInbox(ParquetInbox):
    """Parquet streaming source that accepts tuples matching the named table's schema."""

    def __init__(self, spark, base_dir, name):
        super().__init__(spark, str(base_dir / name), SCHEMAS[name])

    def send(self, *rows):
        self.deliver(create_df(self._spark, rows, self._schema))


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.query)
def test_output_is_exactly_once_across_restarts(
    spark, configure, tables, tmp_path, case
):
    query, job_cls, load_static_input, stream_tables, last_table = case
    if job_cls in (SequenceFlags, FileFlags):
        # These jobs only use the per-batch write path when the pattern list is not inlined.
        configure({BROADCAST_SETTING: "0"})
    sources = {
        name: ParquetInbox(spark, str(tmp_path / name), SCHEMAS[name])
        for name in stream_tables
    }
    inputs = [source.stream() for source in sources.values()]
    batch_filters = iter(build_batch_filters(tables.read(stream_tables[0]), 3))

    def send_batch_and_create_job():
        batch_filter = next(batch_filters)
        for name, source in sources.items():
            source.deliver(tables.read(name).filter(batch_filter))
        return job_cls(
            spark,
            str(tmp_path / "job"),
            *([load_static_input(tables)] if load_static_input else []),
        )

    def process_then_fail(job, batch, version, process=job_cls.process):
        process(job, batch, version)
        if version == 2:
            raise Stopped

    job = send_batch_and_create_job()
    with stop_at_write(last_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up(*inputs)
    job = send_batch_and_create_job()
    with mock.patch.object(job_cls, "process", process_then_fail):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up(*inputs)
    job = send_batch_and_create_job()
    job.finish(*inputs)

    result = job.result().withColumnsRenamed(
        {"seq_id": "probe_id"} if job_cls is ProbeHits else {}
    )
    assert_agrees_with_sql(
        result, getattr(streams, f"STREAM_{query.upper()}_SQL"), tables.data_dir
    )


def test_file_sink_is_idempotent_on_batch_replay(spark, configure, tmp_path):
    def create_job():
        return SequenceFlags(
            spark, str(tmp_path / "job"), create_patterns_df(spark, ["1"])
        )

    source = TableInbox(spark, tmp_path, "seq_lines")
    source.send((1, "1"), (2, "2"))
    failing_col = when(col("seq_id") == 2, raise_error("Stopped")).otherwise(
        col("line")
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        create_job().catch_up(source.stream().withColumn("line", failing_col))
    create_job().catch_up(source.stream())
    # Simulate a crash after the sink wrote the batch but before the checkpoint commit.
    for commit_file in (tmp_path / "job" / "progress" / "commits").iterdir():
        commit_file.unlink()
    source.send((3, "2,1"))
    create_job().catch_up(source.stream())
    expected = to_multiset([(1, "1", True), (2, "2", False), (3, "2,1", True)])
    assert to_multiset(spark.read.parquet(str(tmp_path / "job" / "result"))) == expected

    configure({BROADCAST_SETTING: "0"})
    with pytest.raises(ValueError, match="began with a short list"):
        create_job().catch_up(source.stream())
    assert to_multiset(create_job().result()) == expected


def test_ingests_each_text_file_once(spark, tmp_path):
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    job = FileFlags(spark, str(tmp_path / "job"), create_patterns_df(spark, ["1,2"]))
    for name, content in {
        "a b+c.txt": b"1,2\r\n\n",
        "d.txt": b"\xef\xbb\xbf1,2,3",
    }.items():
        (input_dir / name).write_bytes(content)
        job.catch_up(stream_text_files(spark, str(input_dir)))
    expected = [("a b+c.txt", 0, True), ("a b+c.txt", 1, False), ("d.txt", 0, True)]
    assert to_multiset(job.result()) == to_multiset(expected)


def test_late_rows_are_quarantined_unchanged(spark, tables, tmp_path):
    job = HourlyPatternHits(spark, str(tmp_path), tables.watch_patterns())
    replay(job, tables.read("seq_lines"))
    assert to_multiset(job.set_aside()) == to_multiset(
        row
        for row in tables.read("seq_lines").collect()
        if row.logged_at is None or row.arrived_at - row.logged_at > timedelta(hours=1)
    )


def test_out_of_order_events_merge_episodes_and_update_start_time(spark, tmp_path):
    source = TableInbox(spark, tmp_path, "seq_lines")
    job = AlertEpisodes(spark, str(tmp_path / "job"), create_patterns_df(spark, ["1"]))
    source.send(
        (1, "1", 7, at(10), at(10)),
        (2, "1", 7, at(50), at(50)),
        (3, "1", 8, at(50), at(50)),
    )
    job.catch_up(source.stream())
    assert job.result().count() == 3
    source.send(
        (4, "1", 7, at(20), at(55)),
        (5, "1", 7, at(0), at(56)),
        (6, "1", 8, at(50), at(57)),
    )
    job.catch_up(source.stream())
    assert to_multiset(job.result()) == to_multiset(
        [(7, at(0), at(50), 4), (8, at(50), at(50), 2)]
    )


def test_trail_alerts_wait_for_out_of_order_events_and_span_long_gaps(spark, tmp_path):
    source = TableInbox(spark, tmp_path, "token_events")
    job = TrailRunAlerts(
        spark, str(tmp_path / "job"), create_patterns_df(spark, ["a,c", "a,b", "b,c,d"])
    )
    first_event = (1, 7, "a", at(0), at(0))
    source.send(first_event, (3, 7, "c", at(2), at(2)))
    job.catch_up(source.stream())
    assert job.result().isEmpty()
    source.send((2, 7, "b", at(1), at(61)), (9, 8, "a", at(200), at(200)))
    job.catch_up(source.stream())
    assert to_multiset(job.result()) == to_multiset([(1, 1, 2, 7)])
    source.send(first_event, (4, 7, "d", at(9000), at(9000)))
    job.finish(source.stream())
    assert to_multiset(job.result()) == to_multiset([(1, 1, 2, 7), (2, 2, 4, 7)])


def test_rejected_trail_events_are_quarantined_with_reason(spark, tmp_path):
    source = TableInbox(spark, tmp_path, "token_events")
    job = TrailRunAlerts(
        spark, str(tmp_path / "job"), create_patterns_df(spark, ["a,b"])
    )
    source.send((9, 8, "a", at(500), at(500)))
    job.catch_up(source.stream())
    rejected_events = {
        "overtaken": (1, 7, "a", at(0), at(0)),
        "late": (2, 7, "b", at(1), at(600)),
        "incomplete": (3, None, "b", at(600), at(600)),
    }
    source.send(*rejected_events.values(), (10, 8, "b", at(600), at(600)))
    job.finish(source.stream())
    assert to_multiset(job.result()) == to_multiset([(9, 0, 10, 8)])
    assert to_multiset(job.set_aside()) == to_multiset(
        (*event, reason) for reason, event in rejected_events.items()
    )


def test_live_list_reindexes_only_edited_patterns(spark, tmp_path):
    lines = TableInbox(spark, tmp_path, "seq_lines")
    edits = TableInbox(spark, tmp_path, "pattern_edits")
    job = LiveListFlags(
        spark, str(tmp_path / "job"), create_patterns_df(spark, map(str, range(500)))
    )

    def process_and_get_indexed_ids(*rows):
        existing_dirs = set(tmp_path.glob("job/index/*"))
        lines.send(*rows)
        job.declare_complete(before=rows[-1][-1] + timedelta(minutes=1))
        job.catch_up(lines.stream(), edits.stream())
        new_dirs = set(tmp_path.glob("job/index/*")) - existing_dirs
        return {
            row[0]
            for path in new_dirs
            for row in spark.read.parquet(str(path)).collect()
        }

    assert len(process_and_get_indexed_ids((1, "7", 0, None, at(1)))) == 500
    assert process_and_get_indexed_ids((2, "x", 0, None, at(5))) == set()
    edits.send(
        (1, 7, "put", "x", at(10), at(10)), (2, 900, "delete", None, at(10), at(10))
    )
    assert process_and_get_indexed_ids(
        (3, "7", 0, None, at(11)), (4, "x", 0, None, at(11))
    ) == {7, 900}
    assert to_multiset(job.result()) == to_multiset(
        [(1, True), (2, False), (3, False), (4, True)]
    )


def test_live_list_buffers_sequences_while_edit_stream_lags(spark, tmp_path):
    lines = TableInbox(spark, tmp_path, "seq_lines")
    edits = TableInbox(spark, tmp_path, "pattern_edits")
    job = LiveListFlags(spark, str(tmp_path / "job"), create_patterns_df(spark, ["1"]))
    lines.send(*[(minute, "1", 7, None, at(minute)) for minute in (5, 10, 30, 50)])
    job.catch_up(lines.stream(), edits.stream())
    assert job.result().isEmpty()
    stale_put = (2, 0, "put", "1", at(1), at(20))
    edits.send((1, 0, "delete", None, at(9), at(10)), stale_put)
    job.declare_complete(before=at(40))
    job.catch_up(lines.stream(), edits.stream())
    assert to_multiset(job.result()) == to_multiset(
        [(5, True), (10, False), (30, False)]
    )


def test_live_list_reads_each_batch_once(spark, tmp_path):
    lines = TableInbox(spark, tmp_path, "seq_lines")
    edits = TableInbox(spark, tmp_path, "pattern_edits")
    job = LiveListFlags(spark, str(tmp_path / "job"), create_patterns_df(spark, ["1"]))
    lines.send(*[(minute, "1", 7, None, at(minute)) for minute in range(30)])
    edits.send(
        (1, 0, "delete", None, at(10), at(10)), (2, 5, "put", "2", at(20), at(20))
    )
    query = job.start(lines.stream(), edits.stream(), availableNow=True)
    query.awaitTermination()
    assert to_multiset(job.result()) == to_multiset(
        (minute, minute < 10) for minute in range(20)
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 32


def test_live_list_handles_nulls_duplicate_ids_and_invalid_edits(
    spark, tmp_path, any_size
):
    lines = TableInbox(spark, tmp_path, "seq_lines")
    edits = TableInbox(spark, tmp_path, "pattern_edits")
    job = LiveListFlags(
        spark, str(tmp_path / "job"), create_patterns_df(spark, ["a", "", None])
    )
    edge_case_rows = [(1, "a"), (1, "b"), (2, None), (3, ""), (4, ",,"), (None, "a")]
    lines.send(
        *[(*row, 7, None, at(1)) for row in edge_case_rows], (5, "a", 7, None, None)
    )
    lines.send(*[(6, "b,a", 7, None, at(9))] * 2)
    edits.send(
        (1, 0, "DELETE", None, at(0), at(0)), (2, None, "put", "b", at(5), at(5))
    )
    job.catch_up(lines.stream(), edits.stream())
    expected_before_finish = [(1, True), (1, True), (2, False), (3, True), (4, False)]
    assert to_multiset(job.result()) == to_multiset(expected_before_finish)
    job.finish(lines.stream(), edits.stream())
    assert to_multiset(job.result()) == to_multiset(
        [*expected_before_finish, (6, True), (6, True)]
    )
