"""Near-duplicate detection using SimHash fingerprints and exact search over sharded BK-trees.

Fingerprints are deduplicated first. Two fingerprints within a small Hamming distance match on whole
blocks of bits, so bucketing by those blocks avoids querying every tree. A normal bucket is a single
shard whose tree is built and searched in the same task. An oversized bucket is split into shards
of bounded size, whose trees are broadcast to the bucket's other shards (or shuffled if they exceed
the broadcast budget). Tasks emit spanning links rather than all pairs.

Null or blank texts have fingerprint zero and are linked as usual. Rows with null ids are linked
too, but do not supply the group id. Rows are keyed by id and text; duplicates get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from seqsieve.llm import bk_trees, ragged
from seqsieve.llm.groups import spanning_links, assign_component_leaders
from seqsieve.llm.texts import wrap_rows_in_struct, map_texts, row_key
from seqsieve.mining.components import LINK_SCHEMA
from seqsieve.mining.link_batches import collapse_links
from seqsieve.operators.joins import Lookup, row_bytes
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates, ship_package

BITS = 64
HASH_SEED = 42
HASHES_PER_BATCH = 2**16
# More blocks give smaller buckets but replicate each fingerprint more times.
MEAN_BUCKET_SIZE = 64
MAX_AGREEING_BLOCKS = 3

_TREE_SCHEMA = "bucket bigint, shard bigint, points array<bigint>, slots array<int>"


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash matching settings. ``shard_size`` limits tree size and does not affect results."""

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < BITS // 2:
            raise ValueError(
                "a shingle needs a word, and the distance must be from 0 to 31"
            )


def simhash_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, its 64-bit ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the smallest document id in the connected component.
    """
    return _assign_groups(docs, settings).select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping only the row with the smallest id in each group.

    Ties are broken by the smallest text hash, then by the sort order of the rows serialised as JSON.
    """
    is_leader = bool_and(col("key") == col("leader")).alias("stays")
    keys = (
        _assign_groups(docs, settings)
        .groupBy("key")
        .agg(is_leader, count("*").alias("rows"))
    )
    duplicate_keys = keys.filter(~col("stays") | (col("rows") > 1)).drop("rows")
    duplicate_keys, stats = checkpoint_with_aggregates(
        duplicate_keys,
        size=F.sum(row_bytes(duplicate_keys)),
        repeated=count_if("stays"),
    )
    duplicate_lookup = Lookup.of_stored(duplicate_keys, stats["size"]).rows
    flagged = wrap_rows_in_struct(docs, key=row_key()).join(
        duplicate_lookup, "key", "left"
    )
    deduped = flagged.filter(isnull("stays")).select("row")
    if stats["repeated"]:
        first_row = min_by("row", to_json("row")).alias("row")
        deduped = deduped.union(
            flagged.filter("stays").groupBy("key").agg(first_row).select("row")
        )
    return deduped.select("row.*")


def link_near_duplicates(
    nodes: DataFrame, n_nodes: int, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return checkpointed links that connect all near-duplicate fingerprints.

    ``nodes`` holds ``n_nodes`` distinct fingerprints in its ``node`` column.
    """
    ship_package(nodes.sparkSession)
    node = col("node")
    radius = settings.max_distance
    masks = map(lit, block_masks(n_nodes, radius))
    buckets = array(*(xxhash64(mask, node.bitwiseAND(mask)) for mask in masks))
    entries = nodes.select(node, explode(buckets).alias("bucket"))
    n_shards = ceil(count("*") / settings.shard_size).alias("shards")
    shard_counts = entries.groupBy("bucket").agg(n_shards)
    oversized, stats = checkpoint_with_aggregates(
        shard_counts.filter("shards > 1"), size=F.sum(row_bytes(shard_counts))
    )
    if not stats["size"]:
        return checkpoint(_link_within_buckets(entries, radius).distinct())
    entries = entries.join(
        Lookup.of_stored(oversized, stats["size"]).rows, "bucket", "left"
    )
    links = _link_within_buckets(entries.filter(isnull("shards")), radius)
    return checkpoint(
        links.union(_link_across_shards(entries.dropna(), radius)).distinct()
    )


def block_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one."""
    n_matching = 1
    while n_matching < MAX_AGREEING_BLOCKS:
        if n_fingerprints <= MEAN_BUCKET_SIZE << BITS * n_matching // (
            radius + n_matching
        ):
            break
        n_matching += 1
    bounds = [BITS * i // (radius + n_matching) for i in range(radius + n_matching + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _assign_groups(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and group's smallest key (``leader``)."""
    fingerprint = map_texts(
        docs, partial(_fingerprints, size=settings.shingle_words), "bigint"
    )
    fingerprints = checkpoint(
        docs.select(row_key().alias("key"), fingerprint.alias("node"))
    )
    nodes, stats = checkpoint_with_aggregates(
        fingerprints.groupBy("node").agg(F.min("key").alias("first")), count=count("*")
    )
    leaders = assign_component_leaders(
        nodes, link_near_duplicates(nodes, stats["count"], settings)
    )
    return fingerprints.join(leaders.select("node", "leader").hint("merge"), "node")


def _collect_fingerprints() -> Column:
    return sort_array(collect_list("node")).alias("points")


def _link_within_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Find links in single-shard buckets, building and searching each tree in the same task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return collapse_links(
            _search_trees(_build_tree_batches(batches), "points", radius)
        )

    shards = (
        entries.groupBy("bucket")
        .agg(_collect_fingerprints())
        .filter(F.size("points") > 1)
    )
    return shards.mapInArrow(search, LINK_SCHEMA)


def _link_across_shards(entries: DataFrame, radius: int) -> DataFrame:
    """Find links in oversized buckets. Each shard queries its own and all earlier shards' trees."""
    shard = pmod(xxhash64("node"), col("shards")).alias("shard")
    trees = (
        entries.groupBy("bucket", shard)
        .agg(_collect_fingerprints())
        .mapInArrow(_build_tree_batches, _TREE_SCHEMA)
    )
    trees, stats = checkpoint_with_aggregates(trees, size=F.sum(row_bytes(trees)))
    queries = trees.select(
        "bucket",
        explode(sequence(lit(0), col("shard"))).alias("shard"),
        col("points").alias("queries"),
    )
    tree_lookup = Lookup.of_stored(trees, stats["size"]).rows
    queries_with_trees = queries.join(tree_lookup, ["bucket", "shard"])
    return queries_with_trees.mapInArrow(
        lambda batches: collapse_links(_search_trees(batches, "queries", radius)),
        LINK_SCHEMA,
    )


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = batch["points"].value_lengths().to_numpy()
        for chunk in ragged.chunk_slices(weights, bk_trees.MAX_FRONTIER):
            points, sizes = ragged.from_lists(batch["points"][chunk])
            slots = ragged.to_lists(bk_trees.build_trees(points, sizes), sizes)
            yield batch[chunk].append_column("slots", slots)


def _search_trees(
    batches: Iterator[pa.RecordBatch], query_column: str, radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = batch["points"].value_lengths().to_numpy()
        for chunk in ragged.chunk_slices(weights, bk_trees.MAX_FRONTIER):
            (points, sizes), (slots, _), (queries, counts) = map(
                ragged.from_lists,
                batch[chunk].select(["points", "slots", query_column]).columns,
            )
            forest = bk_trees.BKForest(points, slots, sizes)
            for pairs in forest.search(queries, ragged.parent_indices(counts), radius):
                yield from spanning_links(*pairs)


def _fingerprints(texts: pa.StringArray, size: int) -> pa.Array:
    packed = b"".join(
        _fingerprint(text, size) for text in texts.view(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def _fingerprint(text: bytes, size: int) -> bytes:
    """Return the little-endian SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(size, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
