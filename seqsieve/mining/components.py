"""Connected components of a graph with 64-bit node ids.

This alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), where the number of iterations is logarithmic in path length. Between
steps, each task also contracts the links in its own partition, which saves most of the iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from seqsieve.mining.link_batches import collapse_links
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates, ship_package

LINK_SCHEMA = "node bigint, parent bigint"


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node to the smallest node id in its component.

    Both ``links`` and the checkpointed result satisfy ``node > parent``, so the smallest node of
    a component has no row.
    """
    ship_package(links.sparkSession)
    links = _contract_local_components(links)
    while True:
        min_parents, has_multiple_parents = _lowest_parents(links)
        links, has_changed = _large_star(
            links if has_multiple_parents else min_parents, min_parents
        )
        if has_multiple_parents:
            links = _contract_local_components(
                _small_star(links, _lowest_parents(links)[0])
            )
        elif not has_changed:
            return links


def _contract_local_components(links: DataFrame) -> DataFrame:
    # Range partitioning co-locates a node's links while splitting those of a skewed node. Sorting
    # also keeps batch boundaries deterministic across task retries.
    return checkpoint(
        links.orderBy("node", "parent").mapInArrow(collapse_links, LINK_SCHEMA)
    )


def _lowest_parents(links: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's link to its smallest parent, and whether any node has multiple parents.

    The links are checkpointed so adaptive query execution can split skewed keys in the next join.
    """
    aggregates = F.min("parent").alias("parent"), F.max("parent").alias("top")
    parents = links.groupBy("node").agg(*aggregates)
    checkpointed, metrics = checkpoint_with_aggregates(
        parents, forks=count_if(col("parent") != col("top"))
    )
    return checkpointed.drop("top"), metrics["forks"] > 0


def _large_star(links: DataFrame, min_parents: DataFrame) -> tuple[DataFrame, bool]:
    """Link each node's larger neighbours to its smallest one; also return whether any changed."""
    joined = links.join(
        min_parents.toDF("parent", "lowest").hint("merge"), "parent", "left"
    )
    checkpointed, metrics = checkpoint_with_aggregates(joined, moved=count("lowest"))
    updated_links = checkpointed.select(
        "node", coalesce("lowest", "parent").alias("parent")
    )
    return updated_links, metrics["moved"] > 0


def _small_star(links: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = links.join(min_parents.toDF("node", "lowest").hint("merge"), "node")
    return joined.select(child, "lowest").toDF("node", "parent").distinct()
