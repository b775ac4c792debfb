"""Top-k search for the sequences closest to a probe, by Jaccard similarity of their transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    transform,
)

from seqsieve.functions.topics import topic_text, transitions
from seqsieve.operators.joins import Lookup, hashed_equal
from seqsieve.operators.rows import repartition_for_fan_out


def find_most_similar(
    probes: DataFrame, sequences: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` sequences per ``probe_id``, with rank ``place`` and ``similarity`` > 0.

    Ties are broken by smallest ``seq_id``. Sequences of equal size that share the same transitions
    with the probes are equally similar to each probe, so only the first ``top_k`` of each such group
    are joined to the probes. This limits the fan-out from duplicates and hot transitions. Spark
    applies both rank limits before the shuffle, so no single task receives an entire group.
    """
    probe_transitions = _distinct_transitions(probes, "probe_id").toDF(
        "probe_id", "probe_size", "wanted"
    )
    vocabulary = probe_transitions.select("wanted").distinct()
    transition_ids = Lookup.of(
        vocabulary.withColumn("number", monotonically_increasing_id())
    ).rows
    group_window = Window.partitionBy("size", "shared").orderBy("seq_id")
    candidates = (
        _distinct_transitions(sequences, "seq_id")
        .join(transition_ids, hashed_equal(["transition"], ["wanted"]))
        .groupBy("seq_id", "size")
        .agg(sort_array(collect_list("number")).alias("shared"))
        .withColumn("nth", row_number().over(group_window))
        .filter(col("nth") <= top_k)
    )
    union_size = col("probe_size") + col("size") - col("count")
    rank_window = Window.partitionBy("probe_id").orderBy(desc("similarity"), "seq_id")
    return (
        repartition_for_fan_out(candidates, "seq_id")
        .select("seq_id", "size", explode("shared").alias("number"))
        .join(
            Lookup.of(
                probe_transitions.join(transition_ids, "wanted").drop("wanted")
            ).rows,
            "number",
        )
        .groupBy("seq_id", "probe_id", "size", "probe_size")
        .count()
        .withColumn("similarity", col("count") / union_size)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .select("probe_id", "place", "seq_id", "similarity")
    )


def _distinct_transitions(df: DataFrame, id_column: str) -> DataFrame:
    token_pairs = transitions(col("tokens"))
    transition_strings = transform(
        token_pairs, lambda pair: topic_text(pair.from_token, pair.to_token)
    )
    transition = explode_outer("transitions").alias("transition")
    return (
        df.select(id_column, array_distinct(transition_strings).alias("transitions"))
        .select(id_column, size("transitions").alias("size"), transition)
        .dropna(subset="transition")
    )
