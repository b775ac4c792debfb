"""Group linked items into connected components of duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from seqsieve.mining.components import connected_components
from seqsieve.mining.link_batches import collapse_links
from seqsieve.runtime import checkpoint


def spanning_links(left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Reduce pairs to at most one ``node, parent`` link per node, preserving connectivity."""
    return collapse_links(iter([pa.record_batch({"node": left, "parent": right})]))


def assign_component_leaders(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the minimum ``first`` in each node's connected component.

    ``links`` must be materialised. The join on the component may be skewed, so both sides are
    checkpointed to let adaptive query execution split the skewed partitions.
    """
    parents = connected_components(links).hint("merge")
    with_roots = checkpoint(
        nodes.join(parents, "node", "left").withColumn(
            "parent", coalesce("parent", "node")
        )
    )
    groups = with_roots.groupBy("parent").agg(
        F.min("first").alias("leader"), count("*").alias("n")
    )
    leaders = checkpoint(groups.filter(col("n") > 1).drop("n")).hint("merge")
    with_leaders = with_roots.join(leaders, "parent", "left")
    return with_leaders.select(
        *nodes.columns, coalesce("leader", "first").alias("leader")
    )
