"""Sparse token vectors and nearest-neighbour search for finding interchangeable tokens.

Two tokens are similar when they are preceded and followed by the same tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    row_number,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from seqsieve.mining.flow import transition_counts
from seqsieve.operators.joins import Lookup
from seqsieve.operators.ordering import with_preceding_sum
from seqsieve.operators.rows import task_count
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates, ship_package

MAX_CANDIDATE_VISITS = 512
SHORTLISTED_PER_NEIGHBOUR = 2

_PAIR_COLUMNS = ("token", "neighbour")


def learn_vectors(sequences: DataFrame) -> DataFrame:
    """Build an L2-normalised sparse vector for each token with a context, one row per component.

    ``context`` identifies an adjacent token and its side. ``weight`` is its pointwise mutual
    information with ``token``, smoothed to stay positive and downweighted for rare co-occurrences.
    ``support`` is the token's total co-occurrence count and indicates how reliable its vector is.
    """
    cooccurrences = checkpoint(transition_counts(sequences)).select(
        "occurrences",
        stack(
            lit(2),
            *(col("from_token"), xxhash64("to_token", lit("after"))),
            *(col("to_token"), xxhash64("from_token", lit("before"))),
        ).alias("token", "context"),
    )
    token_totals = cooccurrences.groupBy("token").agg(
        F.sum("occurrences").alias("support")
    )
    context_totals = cooccurrences.groupBy("context").agg(
        F.sum("occurrences").alias("context_total")
    )
    total = cooccurrences.agg(F.sum("occurrences")).scalar()
    lift = col("occurrences") / col("support") * total / col("context_total")
    weight = (log1p(lift) * log1p("occurrences")).alias("weight")
    weighted = checkpoint(
        cooccurrences.join(Lookup.of(token_totals).rows, "token")
        .join(Lookup.of(context_totals).rows, "context")
        .select("token", "support", "context", weight)
    )
    norms = weighted.groupBy("token").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    with_norms = weighted.join(Lookup.of(norms).rows, "token")
    return with_norms.withColumn("weight", col("weight") / col("length")).drop("length")


def nearest_tokens(
    vectors: DataFrame, top_k: int = 5, candidate_budget: int = MAX_CANDIDATE_VISITS
) -> DataFrame:
    """Find each token's ``top_k`` nearest neighbours by cosine similarity.

    Returns ``token, place, neighbour, similarity, support``. Neighbours must share a context, so a
    token may have fewer than ``top_k``. A token with none gets one row with null neighbour columns.

    Similarities are exact, but the search is approximate and linear in the size of ``vectors``.
    Each token's ``candidate_budget`` is allocated across its contexts by squared weight, and the
    highest-weighted tokens in each context become candidates. The tests require a recall of at
    least 0.95; a larger budget improves recall.
    """
    spark = vectors.sparkSession
    vectors, stats = checkpoint_with_aggregates(vectors, rows=count("*"))
    tokens = _index_tokens(vectors)
    token_ids = Lookup.of_stored(tokens.select("token", "number")).rows
    components = checkpoint(
        vectors.join(token_ids, "token").select(
            col("number").alias("token"), "context", "weight"
        )
    )
    num_partitions = task_count(spark, stats["rows"])
    candidates = _partial_cosines(
        components, candidate_budget, num_partitions, tokens.count()
    )
    shortlist = _top_neighbours(candidates, top_k * SHORTLISTED_PER_NEIGHBOUR)
    nearest = _top_neighbours(
        _exact_cosines(
            components, _deduplicate_pairs(shortlist, tokens), num_partitions
        ),
        top_k,
    )
    neighbours = nearest.withColumnsRenamed(
        {"token": "number", "neighbour": "other"}
    ).join(token_ids.toDF("neighbour", "other"), "other")
    return tokens.join(neighbours.hint("merge"), "number", "left").select(
        "token", "place", "neighbour", "similarity", "support"
    )


def _index_tokens(vectors: DataFrame) -> DataFrame:
    """Return ``token``, ``support``, vector ``size`` and ``number``, an order-preserving id."""
    tokens = checkpoint(
        vectors.groupBy("token", "support").agg(count("*").alias("size"))
    )
    indexed = with_preceding_sum(tokens, "number", lit(1), [], ["token"])
    id_type = "int" if tokens.count() < 2**31 else "long"
    return checkpoint(indexed.withColumn("number", col("number").cast(id_type)))


def _partial_cosines(
    vectors: DataFrame, candidate_budget: int, num_partitions: int, token_count: int
) -> DataFrame:
    """Compute each candidate pair's partial cosine similarity over the contexts that produced it.

    The candidates for each token and context are shuffled as two primitive arrays, and are only
    exploded into rows in the task that aggregates them.
    """
    by_context = vectors.repartition(num_partitions, "context")
    rank_window = Window.partitionBy("context").orderBy(desc("weight"), "token")
    candidate = struct("rank", "token", col("weight").cast("float").alias("weight"))
    context_candidates = (
        by_context.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= candidate_budget + 1)
        .groupBy("context")
        .agg(sort_array(collect_list(candidate)).alias("hosts"))
        .select(
            "context",
            col("hosts.token").alias("hosts"),
            col("hosts.weight").alias("own"),
        )
    )
    context_budget = ceil(candidate_budget * col("weight") ** 2).cast("int") + 1
    return (
        by_context.join(context_candidates.hint("shuffle_hash"), "context")
        .select(
            "token",
            "weight",
            F.slice("hosts", 1, context_budget).alias("neighbour"),
            F.slice("own", 1, context_budget).alias("other_weight"),
        )
        .repartition(
            task_count(vectors.sparkSession, token_count * candidate_budget), "token"
        )
        .select("token", "weight", inline(arrays_zip("neighbour", "other_weight")))
        .filter(col("neighbour") != col("token"))
        .groupBy("token", "neighbour")
        .agg(
            F.sum(col("weight") * col("other_weight")).cast("float").alias("similarity")
        )
    )


def _deduplicate_pairs(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Deduplicate symmetric pairs, ordering each by vector size as ``shorter`` and ``longer``.

    ``askers`` lists which of the two tokens had the other as a candidate.
    """
    sizes = Lookup.of_stored(tokens.select("number", "size")).rows
    sort_keys = [
        struct(col(f"{side}_size").alias("size"), col(side).alias("id"))
        for side in _PAIR_COLUMNS
    ]
    for side in _PAIR_COLUMNS:
        pairs = pairs.join(sizes.toDF(side, f"{side}_size"), side)
    return pairs.groupBy(
        least(*sort_keys).id.alias("shorter"), greatest(*sort_keys).id.alias("longer")
    ).agg(
        array_distinct(array(F.min("token"), F.max("token"))).alias("askers"),
        F.min(least("token_size", "neighbour_size")).alias("size"),
    )


def _exact_cosines(
    vectors: DataFrame, pairs: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute the exact cosine similarity of each pair.

    The shorter vector is packed into arrays and shuffled to the longer vector's partition.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    pairs, stats = checkpoint_with_aggregates(pairs, size=F.sum("size"))
    num_blocks = max(task_count(spark, stats["size"]), num_partitions)
    packed = (
        vectors.repartition(num_partitions, "token")
        .groupBy("token")
        .agg(collect_list(struct("context", "weight")).alias("vector"))
        .select("token", "vector.context", "vector.weight")
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        block = pmod("longer", lit(num_blocks))
        return (
            df.withColumn("block", block)
            .repartition(num_blocks, "block")
            .groupBy("block")
        )

    shorter_vectors = packed.toDF("shorter", "context", "weight").hint("shuffle_hash")
    grouped_pairs = group_by_block(
        pairs.drop("size")
        .repartition(num_partitions, "shorter")
        .join(shorter_vectors, "shorter")
    )
    schema = pairs.select(
        "shorter", "longer", "askers", lit(0.0).alias("similarity")
    ).schema
    grouped_vectors = group_by_block(packed.toDF("longer", "context", "weight"))
    other_token = when(col("token") == col("shorter"), col("longer"))
    return (
        grouped_pairs.cogroup(grouped_vectors)
        .applyInArrow(_dot_products, schema)
        .withColumn("token", explode("askers"))
        .withColumn("neighbour", other_token.otherwise(col("shorter")))
        .select(*_PAIR_COLUMNS, F.round("similarity", 5).alias("similarity"))
    )


def _dot_products(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Compute the dot product of each pair's packed vector and its ``longer`` token's vector."""
    result = pairs.select(["shorter", "longer", "askers"])
    if not pairs.num_rows:
        return result.append_column("similarity", pa.array([], pa.float64()))

    def explode_vectors(table: pa.Table, weight_col: str) -> pa.Table:
        row_indices = pc.list_parent_indices(table["context"].combine_chunks())
        flattened = (pc.list_flatten(table[name]) for name in ("context", "weight"))
        columns = [row_indices, table["longer"].take(row_indices), *flattened]
        return pa.table(columns, ["row", "longer", "context", weight_col])

    longer_components = explode_vectors(vectors, "theirs").drop_columns("row")
    joined = explode_vectors(pairs, "ours").join(
        longer_components, ["longer", "context"], join_type="inner", use_threads=False
    )
    products = joined["ours"].to_numpy() * joined["theirs"].to_numpy()
    sums = np.bincount(joined["row"].to_numpy(), products, pairs.num_rows)
    return result.append_column("similarity", pa.array(sums, pa.float64()))


def _top_neighbours(pairs: DataFrame, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy("token").orderBy(desc("similarity"), "neighbour")
    return pairs.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_k
    )
