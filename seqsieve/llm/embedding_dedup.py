"""Near-duplicate embedding detection using product quantisation and exact cosine reranking.

Identical vectors are deduplicated first. The quantiser is trained on a bounded sample, then each
distinct vector is encoded into its inverted list and sent as a query to the lists it probes. Large
lists are sharded into blocks with a bounded number of members and queries. Tasks emit link counts
and spanning links rather than all pairs. Every link meets the threshold, and a link is missed only
if its list is not probed.

Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
Vectors of different dimensions are not linked to each other; duplicate rows are. A row with a null
id can be linked, but never supplies the component id and is not kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seqsieve.functions.numbers import hash_fraction
from seqsieve.llm.groups import assign_component_leaders
from seqsieve.llm.quantiser import Quantiser, padded_dimension
from seqsieve.llm.vector_search import (
    SEARCH_RESULT_SCHEMA,
    INDEX_COLUMNS,
    NO_DENSE_CLUSTER,
    DenseClusters,
    VectorIndex,
    to_matrix,
)
from seqsieve.operators.joins import Lookup
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates, ship_package

_BLOCK_KEYS = ["list", "member_crowd", "member_shard", "query_crowd", "query_shard"]


@dataclass(frozen=True)
class VectorSearchSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    Probing is tuned to reach ``recall`` for pairs exactly at the threshold. The training sample
    holds at most ``sample_components`` scalar values. Inverted lists target ``list_size`` vectors,
    and a task compares about ``shard_size`` queries with ``shard_size`` members at a time.
    """

    threshold: float = 0.95
    recall: float = 0.99
    sample_components: int = 2**21
    list_size: int = 512
    shard_size: int = 2048

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise ValueError("threshold must be in (0, 1) and recall in (0, 1]")


def embedding_groups(
    vectors: DataFrame, settings: VectorSearchSettings = VectorSearchSettings()
) -> DataFrame:
    """Group ``vec_id, embedding`` rows into connected components of near-duplicates.

    Return ``vec_id, n_links, component_id, kept``. ``n_links`` counts the other directly linked
    rows, ``component_id`` is the component's smallest id, and ``kept`` flags the row with that id.
    """
    ship_package(vectors.sparkSession)
    digest = struct(*(xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"))
    hashed = vectors.select(
        "vec_id", "embedding", when(_is_valid_embedding(), digest).alias("digest")
    )
    distinct, stats = checkpoint_with_aggregates(
        hashed.filter(isnotnull("digest"))
        .groupBy("digest", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", monotonically_increasing_id()),
        count=count("*"),
        dimension=F.max(size("embedding")),
    )
    result = hashed.filter(isnull("digest")).select(
        "vec_id",
        lit(0).cast("long").alias("n_links"),
        col("vec_id").alias("component_id"),
    )
    if stats["count"]:
        index = _train_index(
            distinct, stats["count"], padded_dimension(stats["dimension"]), settings
        )
        groups = _link_similar_vectors(
            distinct, vectors.sparkSession.sparkContext.broadcast(index), settings
        )
        linked = hashed.join(groups.hint("merge"), "digest")
        result = result.union(linked.select("vec_id", "n_links", "leader"))
    is_kept = coalesce(col("vec_id") == col("component_id"), lit(False))
    return result.withColumn("kept", is_kept)


def _is_valid_embedding() -> Column:
    """Check that the embedding is non-zero and has no null or non-finite components.

    NaN sorts above every number, so the minimum and maximum reveal any non-finite component.
    """
    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls


def _train_index(
    distinct: DataFrame, n_vectors: int, dim: int, settings: VectorSearchSettings
) -> VectorIndex:
    sample_size = max(1, settings.sample_components // dim)
    # Pre-filter to slightly more rows than needed to keep the sort small.
    sampled = distinct.withColumn("draw", hash_fraction("digest"))
    sampled = (
        sampled.filter(col("draw") * n_vectors < 1.1 * sample_size + 64)
        .orderBy("draw")
        .limit(sample_size)
    )
    sample, lengths = to_matrix(sampled.select("embedding").toArrow()["embedding"], dim)
    sample_rate = len(sample) / n_vectors
    clusters = DenseClusters.find(
        sample, lengths, settings.threshold, settings.shard_size * sample_rate
    )
    is_unclustered = clusters.of(sample, lengths) == NO_DENSE_CLUSTER
    training_vectors = sample[is_unclustered] if is_unclustered.any() else sample[:1]
    n_lists = len(training_vectors) / sample_rate / settings.list_size
    quantiser = Quantiser.fit(
        training_vectors, n_lists, settings.threshold, settings.recall
    )
    return VectorIndex(quantiser, clusters, dim, settings.threshold)


def _link_similar_vectors(
    distinct: DataFrame, index: Broadcast[VectorIndex], settings: VectorSearchSettings
) -> DataFrame:
    """Link similar vectors and return ``digest, n_links, leader`` for each distinct vector."""
    vectors = distinct.select("node", "copies", "embedding")
    indexed = checkpoint(
        vectors.mapInArrow(
            lambda batches: index.value.add_columns(batches),
            f"{vectors.schema.toDDL()}, {INDEX_COLUMNS}",
        )
    )
    members, queries = _blocks(indexed, settings.shard_size)
    search_results = (
        members.groupBy(*_BLOCK_KEYS)
        .cogroup(queries.groupBy(*_BLOCK_KEYS))
        .applyInArrow(
            lambda member_block, query_block: index.value.search(
                member_block, query_block
            ),
            SEARCH_RESULT_SCHEMA,
        )
    )
    links = checkpoint(search_results.union(_link_within_dense_clusters(indexed)))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links")).hint("merge")
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    nodes = distinct.join(link_counts, "node", "left").select(
        "node", "first", "digest", n_links
    )
    return assign_component_leaders(
        nodes, links.filter(isnotnull("parent")).select("node", "parent")
    )


def _blocks(indexed: DataFrame, shard_size: int) -> tuple[DataFrame, DataFrame]:
    """Shard members and queries so each query is paired once with each member of a probed list.

    Pairs within the same dense cluster are skipped.
    """
    common = ["node", "copies", "embedding"]
    sides = {
        "member": indexed.select(
            *common, "codes", "error", "crowd", col("home").alias("list")
        ),
        "query": indexed.select(
            *common, "home", "crowd", explode("probes").alias("list")
        ),
    }
    sides = {
        role: df.withColumnRenamed("crowd", f"{role}_crowd")
        for role, df in sides.items()
    }
    member_sizes, query_sizes = (
        df.groupBy("list", f"{role}_crowd").agg(
            ceil(count("*") / shard_size).alias(f"{role}_shards")
        )
        for role, df in sides.items()
    )
    should_compare = (col("member_crowd") != col("query_crowd")) | (
        col("query_crowd") == NO_DENSE_CLUSTER
    )
    shard_counts = Lookup.of(
        member_sizes.join(query_sizes.hint("merge"), "list").filter(should_compare)
    ).rows

    def assign_shards(role: str, other_role: str) -> DataFrame:
        own_shard = pmod(xxhash64("node"), col(f"{role}_shards"))
        other_shards = explode(sequence(lit(0), col(f"{other_role}_shards") - 1))
        column_names = dict.fromkeys([*sides[role].columns, *_BLOCK_KEYS])
        return (
            sides[role]
            .join(shard_counts, ["list", f"{role}_crowd"])
            .withColumns(
                {f"{role}_shard": own_shard, f"{other_role}_shard": other_shards}
            )
            # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
            .select(*(col(name).alias(name) for name in column_names))
        )

    return assign_shards("member", "query"), assign_shards("query", "member")


def _link_within_dense_clusters(indexed: DataFrame) -> DataFrame:
    """Link the members of each dense cluster. There are at most ``MAX_DENSE_CLUSTERS`` clusters."""
    members = indexed.filter(col("crowd") != NO_DENSE_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("rows")
    )
    return members.join(broadcast(clusters), "crowd").select(
        "node", nullif("hub", "node").alias("parent"), col("rows") - col("copies")
    )
