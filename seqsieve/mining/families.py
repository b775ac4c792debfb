"""Group patterns into families that are connected, directly or transitively, by shared topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from seqsieve.functions.topics import TOPIC_COLUMNS
from seqsieve.mining.components import connected_components
from seqsieve.operators.joins import Lookup
from seqsieve.operators.postings import pattern_postings
from seqsieve.runtime import checkpoint


def topic_families(patterns: DataFrame) -> DataFrame:
    """Return ``pattern_id, family_id, family_size``. A family's id is its smallest pattern id.

    Each pattern is linked only to the smallest pattern id in each of its topics, so the number of
    links for a hot topic is linear rather than quadratic in its number of patterns.
    """
    postings = pattern_postings(patterns).withColumnRenamed("pattern_id", "node")
    topic_roots = (
        postings.groupBy(*TOPIC_COLUMNS)
        .agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        .filter(col("parent") < col("last"))
    )
    links = postings.join(Lookup.of(topic_roots).rows, TOPIC_COLUMNS).filter(
        col("node") > col("parent")
    )
    components = connected_components(checkpoint(links.select("node", "parent")))
    members = components.toDF("pattern_id", "family_id")
    sizes = members.groupBy("family_id").agg((count("*") + 1).alias("family_size"))
    return (
        patterns.join(members, "pattern_id", "left")
        .withColumn("family_id", coalesce("family_id", "pattern_id"))
        .join(Lookup.of(sizes).rows, "family_id", "left")
        .select(
            "pattern_id",
            "family_id",
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )
