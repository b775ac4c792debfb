"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A word budget is allocated by weight, and any excess over a source's repeat cap is redistributed.
Each document is first replicated by the integer part of its source's sampling rate. The remainder
of the target is filled by a fixed-size sample biased towards longer documents, which selects those
with the smallest ratio of random odds to inclusion odds. Several candidate samples are drawn, and
the one whose word count is closest to the target is used.

Sources are never fully sorted. Each cutoff ratio is located with a histogram and refined within a
single bin, after which a document's copy count can be computed from its own row.

A null source is treated like any other. Documents with no words, including null text, are never
selected. Sampling depends only on the seed, id and text, so reruns are deterministic and duplicate
rows get the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    asinh,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from seqsieve.functions.numbers import hash_fraction
from seqsieve.llm.texts import wrap_rows_in_struct
from seqsieve.llm.words import count_words
from seqsieve.operators.joins import Lookup
from seqsieve.operators.ordering import with_preceding_sum
from seqsieve.runtime import checkpoint, checkpoint_with_aggregates

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

CERTAINTY_THRESHOLD = 1 - 1e-9
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    The budget is ``share`` times the total word count. Each document appears at most
    ``max_repeats`` times. The probability of an extra copy scales with the document's word count
    raised to the power ``length_bias``.
    """

    weights: WeightFunction
    share: float = 1.0
    max_repeats: int = 3
    length_bias: float = 0.5
    draws: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.share, self.length_bias) < 0
            or min(self.max_repeats, self.draws) < 1
        ):
            raise ValueError(
                "share and length_bias start at 0, max_repeats and draws at 1"
            )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin.

    Sources are ordered by code point, with nulls last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_preceding_sum(
            sources, "rank", lit(1), [], [asc_nulls_last("source")]
        )
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(weights))[weight_index]).drop(
            "rank"
        )

    return assign_weights


def allocate_copies(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each document's word count (``size``), ``copies`` and total output words (``taken``).

    ``source_size`` and ``target`` are per-source word counts. ``inclusion`` is the probability of
    one extra copy beyond the guaranteed ones.
    """
    doc_stats = checkpoint(
        docs.withColumns(_sampling_columns(settings)).select(
            "doc_id", *_sampling_columns(settings)
        )
    )
    allocated = doc_stats.join(
        _build_sampling_plan(doc_stats, settings), "stratum"
    ).withColumn("copies", _copy_count(settings))
    return allocated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        _inclusion_probability(settings).alias("inclusion"),
        "stratum.source",
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Resample ``docs``, emitting each row once per allocated copy."""
    wrapped = wrap_rows_in_struct(docs, **_sampling_columns(settings))
    with_plan = wrapped.join(
        _build_sampling_plan(checkpoint(wrapped.drop("row")), settings), "stratum"
    )
    return with_plan.select(
        "row", explode(array_repeat(lit(0), _copy_count(settings)))
    ).select("row.*")


def _sampling_columns(settings: MixSettings) -> dict[str, Column]:
    """Return the per-document columns needed for sampling.

    The source is wrapped in a struct to make it a null-safe join key.
    """
    return {
        "stratum": struct("source"),
        "size": count_words("text"),
        "ticket": xxhash64(lit(settings.seed), "doc_id", "text"),
    }


def _inclusion_probability(settings: MixSettings) -> Column:
    probability = least(
        lit(1.0), zeroifnull("scale") * F.pow("size", settings.length_bias)
    )
    return when(col("size") > 0, probability).otherwise(0.0)


def _log_odds_ratio(settings: MixSettings) -> Column:
    """Return the log ratio of random odds to inclusion odds for the row's ``draw``."""
    uniform = greatest(hash_fraction("ticket", "draw"), lit(2.0**-54))
    return _log_odds(uniform) - _log_odds(_inclusion_probability(settings))


def _log_odds(probability: Column) -> Column:
    return ln(try_divide(probability, 1 - probability))


def _copy_count(settings: MixSettings) -> Column:
    is_sampled = (_inclusion_probability(settings) >= CERTAINTY_THRESHOLD) | (
        _log_odds_ratio(settings) <= col("cutoff")
    )
    copies = col("whole_copies") + when(is_sampled, 1).otherwise(0)
    return when(col("size") > 0, copies).otherwise(0).cast("int")


def _build_sampling_plan(doc_stats: DataFrame, settings: MixSettings) -> DataFrame:
    """Build a per-source lookup table of the parameters that determine copy counts."""
    length_counts = checkpoint(
        doc_stats.groupBy("stratum", "size").agg(count("*").alias("docs"))
    )
    length_counts = length_counts.withColumn("words", col("size") * col("docs"))
    targets = _compute_source_targets(length_counts, settings)
    params = checkpoint(
        targets.join(
            _compute_sampling_params(length_counts, targets, settings),
            "stratum",
            "left",
        )
    )
    cutoffs = _compute_cutoffs(
        doc_stats.join(Lookup.of_stored(params).rows, "stratum"), settings
    )
    return Lookup.of(params.join(cutoffs, "stratum", "left")).rows


def _compute_source_targets(
    length_counts: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    The words per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    sizes = length_counts.groupBy("stratum.source").agg(
        F.sum("words").alias("source_size")
    )
    sources, totals = checkpoint_with_aggregates(
        settings.weights(sizes), words=F.sum("source_size")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * settings.max_repeats
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum(when(is_capped, cap))), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (settings.share * totals["words"] - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = least(cap.cast("double"), weight * level)
    return sources.select(
        struct("source").alias("stratum"),
        "source_size",
        target.alias("target"),
        zeroifnull(floor(try_divide(target, "source_size"))).alias("whole_copies"),
    )


def _compute_sampling_params(
    length_counts: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute the probability ``scale``, ``sample_size`` and ``sample_words`` for each source.

    Probabilities are capped at 1. For each length, assuming that all longer documents are always
    selected gives a candidate scale at which the expected word count equals the remainder. The
    largest candidate is the correct scale. The window processes only one row per distinct length.
    """
    source_window = Window.partitionBy("stratum")
    cumulative = source_window.orderBy("size").rowsBetween(*CUMULATIVE_FRAME)
    remainder = col("target") - col("whole_copies") * col("source_size")
    longer_doc_words = col("source_size") - F.sum("words").over(cumulative)
    slope = F.sum(col("words") * F.pow("size", settings.length_bias)).over(cumulative)
    is_uncertain = _inclusion_probability(settings) < CERTAINTY_THRESHOLD
    expected_docs = F.sum(
        when(is_uncertain, _inclusion_probability(settings) * col("docs"))
    )
    guaranteed_words = F.sum(when(is_uncertain, 0).otherwise(col("words")))
    return (
        length_counts.filter(col("size") > 0)
        .join(targets, "stratum")
        .withColumn("supposed", (remainder - longer_doc_words) / slope)
        .withColumn("scale", F.max("supposed").over(source_window))
        .groupBy("stratum", "scale")
        .agg(
            F.round(expected_docs).cast("long").alias("sample_size"),
            (F.max(remainder) - guaranteed_words).alias("sample_words"),
        )
    )


def _compute_cutoffs(docs_with_params: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the best ``draw`` and its ``cutoff`` for each source.

    The cutoff is the log odds ratio of the last document selected.
    """
    sample_keys = ["stratum", "draw", "sample_size", "sample_words"]
    aggs = [count("*").alias("docs"), F.sum("size").alias("words")]
    scored = (
        docs_with_params.filter((col("sample_size") > 0) & (col("size") > 0))
        .filter(_inclusion_probability(settings) < CERTAINTY_THRESHOLD)
        .withColumn("draw", explode(lit(list(range(settings.draws)))))
        .withColumn("cutoff", _log_odds_ratio(settings))
        # Larger sources have cutoffs closer to 0, so use narrower bins there.
        .withColumn("bin", floor(8 * asinh(col("cutoff") * 2**20)))
    )
    cutoff_bins = _find_cutoff_counts(
        scored.groupBy(*sample_keys, "bin").agg(*aggs), "bin"
    ).select(
        "stratum",
        "draw",
        "bin",
        (col("docs_missing") + col("docs")).alias("sample_size"),
        (col("words_missing") + col("words")).alias("sample_words"),
    )
    candidates = scored.drop("sample_size", "sample_words").join(
        Lookup.of(cutoff_bins).rows, ["stratum", "draw", "bin"]
    )
    cutoffs = _find_cutoff_counts(
        candidates.groupBy(*sample_keys, "cutoff").agg(*aggs), "cutoff"
    )
    best_draw = F.min(struct(F.abs("words_missing"), "draw", "cutoff")).alias("best")
    return (
        cutoffs.groupBy("stratum")
        .agg(best_draw)
        .select("stratum", "best.draw", "best.cutoff")
    )


def _find_cutoff_counts(counts: DataFrame, order_col: str) -> DataFrame:
    """Return the row where each sample's cumulative document count reaches ``sample_size``.

    ``docs_missing`` and ``words_missing`` hold the shortfall after that row (negative if over).
    """
    window = (
        Window.partitionBy("stratum", "draw")
        .orderBy(order_col)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    shortfall = {
        "docs_missing": col("sample_size") - F.sum("docs").over(window),
        "words_missing": col("sample_words") - F.sum("words").over(window),
    }
    return counts.withColumns(shortfall).filter(
        col("docs_missing").between(1 - col("docs"), 0)
    )
