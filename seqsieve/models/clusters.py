"""Clustering of sequences by token frequency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, size

from seqsieve.runtime import checkpoint_with_aggregates

NUM_HASH_FEATURES = 2**15


def cluster_by_tokens(
    sequences: DataFrame, num_clusters: int = 8, max_iter: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster non-empty sequences with spherical k-means on token counts.

    Returns ``seq_id, cluster_id``. Feature hashing keeps the centroids a fixed size regardless of
    vocabulary size.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    featurized = hashing_tf.transform(sequences.filter(size("tokens") > 0))
    vectors, stats = checkpoint_with_aggregates(
        featurized.select("seq_id", "features"), rows=count("*")
    )
    if not stats["rows"]:
        return vectors.select("seq_id", lit(0).alias("cluster_id"))
    k_means = KMeans(
        k=num_clusters, maxIter=max_iter, seed=seed, predictionCol="cluster_id"
    )
    model = k_means.setDistanceMeasure("cosine").setSolver("row").fit(vectors)
    return model.transform(vectors).drop("features")
