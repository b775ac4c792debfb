"""Match a stream of sequences against a pattern list that is updated by a stream of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from seqsieve.functions.arrays import integers, window
from seqsieve.functions.numbers import MAX_TIME_MICROS, epoch_micros
from seqsieve.operators.edits import VERSION_COLUMNS, is_valid_edit
from seqsieve.operators.joins import (
    ROW_OVERHEAD_BYTES,
    WORD_BYTES,
    Lookup,
    fits_broadcast,
    row_bytes,
)
from seqsieve.operators.key_filter import KeyFilter
from seqsieve.operators.lifetimes import (
    pattern_lifetimes,
    with_run_hits_as_of,
    initial_lifetimes,
)
from seqsieve.operators.rows import with_tokens
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates
from seqsieve.sources.tables import SCHEMAS
from seqsieve.streaming.job import WatermarkJob

PENDING_SCHEMA = "seq_id bigint, line string, arrived_at timestamp_ntz"
INDEX_SCHEMA = (
    "pattern_id bigint, opening bigint, tokens array<string>, born bigint, ended bigint"
)
# Columns of the edit records and of the edit feed's watermark markers.
FEED_COLUMNS = [
    "pattern_id",
    "edit_kind",
    "line",
    *VERSION_COLUMNS,
    "arrived_at",
    "complete_before",
]
# Patterns are indexed by the hash of at most this many leading tokens.
PREFIX_LENGTH = 3


class LiveListFlags(WatermarkJob):
    """Appends ``seq_id, matched``: whether a sequence contains, as a contiguous run, a pattern
    that was active at its arrival time. Takes two streams: sequences and pattern edits.

    A sequence is buffered until the edit feed's watermark passes its arrival time. Its result is
    then final and independent of batch boundaries and of the streams' relative progress.

    The validity interval of every pattern version is stored once. Each batch recomputes the
    intervals of edited ids and fetches those whose prefix occurs in one of its sequences. Expired
    versions are retained because sequences can lag arbitrarily far behind the edits.
    """

    def __init__(self, spark: SparkSession, path: str, patterns: DataFrame):
        super().__init__(spark, path)
        self._patterns = patterns
        self._edits = self._table("edits", SCHEMAS["pattern_edits"])
        self._index = self._table("index", INDEX_SCHEMA, "pattern_id")
        self._waiting = self._table("waiting", PENDING_SCHEMA, "seq_id")
        self._flags = self._table("flags", "seq_id bigint, matched boolean")

    def process(self, batch: DataFrame, version: int) -> None:
        arrival_time = epoch_micros(col("arrived_at"))
        is_edit = col("edit_id").isNotNull()
        is_valid = is_edit & is_valid_edit("pattern_id")
        is_sequence = col("seq_id").isNotNull()
        # Every action on a micro-batch rescans all its sources, despite filters and projections.
        checkpointed, batch_stats = checkpoint_with_aggregates(
            with_tokens(batch.select("seq_id", *FEED_COLUMNS)),
            edits=count_if(is_valid),
            earliest=coalesce(
                F.min(when(is_sequence, arrival_time)), lit(MAX_TIME_MICROS)
            ),
            tokens=F.sum(when(is_sequence, size("tokens"))),
        )
        is_marker = col("complete_before").isNotNull()
        edit_feed = checkpoint(
            checkpointed.filter(is_edit | is_marker).select(*FEED_COLUMNS)
        )
        _, watermark = self._advance(edit_feed, when(is_edit, arrival_time), version)
        self._index.replace(_with_prefix_hash(initial_lifetimes(self._patterns)), 0)
        if batch_stats["edits"]:
            self._apply(edit_feed.filter(is_valid), version)

        is_ready = arrival_time < watermark
        released, released_stats = checkpoint_with_aggregates(
            with_tokens(self._waiting.read(as_of=version - 1).filter(is_ready)),
            rows=count("*"),
            tokens=F.sum(size("tokens")),
        )
        incoming = checkpointed.filter(is_sequence).select(*released.columns)
        if released_stats["rows"] or batch_stats["earliest"] < watermark:
            ready = released.unionByName(incoming.filter(is_ready))
            token_count = released_stats["tokens"] + batch_stats["tokens"]
            self._flags.append(self._flag(ready, token_count, version), version)
        self._waiting.upsert(
            released.unionByName(incoming.filter(~is_ready)), version, is_ready
        )

    def result(self) -> DataFrame:
        return self._flags.read()

    def _apply(self, edits: DataFrame, version: int) -> None:
        self._edits.append(edits, version)
        ids = edits.select("pattern_id").distinct()
        edited_ids, stats = checkpoint_with_aggregates(ids, size=F.sum(row_bytes(ids)))
        id_lookup = Lookup.of_stored(edited_ids, stats["size"]).rows
        originals, history = (
            df.join(id_lookup, "pattern_id", "left_semi")
            for df in (self._patterns, self._edits.read(version))
        )
        lifetimes = _with_prefix_hash(
            pattern_lifetimes(originals, checkpoint(history), "arrived_at")
        )
        updates = lifetimes.unionByName(edited_ids, allowMissingColumns=True)
        self._index.upsert(updates, version, removed=isnull("born"))

    def _flag(self, sequences: DataFrame, token_count: int, version: int) -> DataFrame:
        """Match ``sequences``, which contain at most ``token_count`` tokens in total."""
        index = self._index.read(version)
        prefix_hashes = (
            sequences.select("tokens", posexplode("tokens"))
            .withColumn("length", explode(integers(1, PREFIX_LENGTH)))
            .select(xxhash64(window(col("tokens"), col("pos"), col("length"))))
            .toDF("opening")
        )
        if not fits_broadcast(
            self._spark, token_count * PREFIX_LENGTH * (ROW_OVERHEAD_BYTES + WORD_BYTES)
        ):
            # Too many hashes to broadcast. Most match no pattern, so prefilter before the shuffle.
            index, stats = checkpoint_with_aggregates(index, rows=count("*"))
            prefix_filter = KeyFilter(index, col("opening"), stats["rows"])
            prefix_hashes = prefix_filter.thin(prefix_hashes, col("opening"))
        candidates = index.join(
            Lookup.of(prefix_hashes.distinct()).rows, "opening", "left_semi"
        )
        hits = with_run_hits_as_of(sequences, col("arrived_at"), candidates)
        return hits.withColumn("matched", col("hits") > 0)


def _with_prefix_hash(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.withColumn(
        "opening", xxhash64(window(col("tokens"), 0, PREFIX_LENGTH))
    )
