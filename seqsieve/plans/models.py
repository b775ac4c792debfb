"""Models trained on sequences logged before a cutoff and applied to those logged on or after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seqsieve.models.clusters import cluster_by_tokens
from seqsieve.models.labels import FlagClassifier, join_labels, top_discriminative_runs
from seqsieve.models.markov import TransitionModel
from seqsieve.models.token_vectors import learn_vectors, nearest_tokens
from seqsieve.plans import sql
from seqsieve.sources.tables import Tables

TRAINING_CUTOFF = date(2025, 3, 24)


def _split_by_training_cutoff(tables: Tables) -> tuple[DataFrame, DataFrame]:
    sequences = tables.sequences()
    is_holdout = col("logged_at") >= lit(TRAINING_CUTOFF).cast("timestamp_ntz")
    return sequences.filter(~is_holdout), sequences.filter(is_holdout)


def next_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holdout sequence's last token with the prediction from its preceding tokens."""
    training, holdout = _split_by_training_cutoff(Tables(spark, data_dir))
    return TransitionModel(training).predict_last(holdout)


def sequence_surprise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout sequences by mean transition surprisal to find anomalies no pattern covers."""
    training, holdout = _split_by_training_cutoff(Tables(spark, data_dir))
    return TransitionModel(training).surprise(holdout)


SEQUENCE_SURPRISE_SCORES_SQL = f"""
WITH {sql.SEQUENCES}, {sql.TOKENS}, {sql.TRANSITIONS},
training AS (SELECT seq_id FROM a WHERE logged_at < '{TRAINING_CUTOFF}'),
seen AS (
    SELECT from_token, to_token, count(*) AS occurrences
    FROM a_transitions JOIN training USING (seq_id) GROUP BY ALL),
totals AS (SELECT from_token, sum(occurrences) AS total FROM seen GROUP BY ALL),
vocabulary AS (SELECT count(DISTINCT token) + 1 FROM a_tokens JOIN training USING (seq_id))
SELECT seq_id,
       avg(-ln((coalesce(occurrences, 0) + 1) / (coalesce(total, 0) + (FROM vocabulary))))
           AS surprise,
       (count(*) - count(occurrences))::INT AS unseen
FROM a_transitions JOIN seq_lines USING (seq_id)
LEFT JOIN seen USING (from_token, to_token) LEFT JOIN totals USING (from_token)
WHERE logged_at >= '{TRAINING_CUTOFF}' GROUP BY seq_id"""


def flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled pre-cutoff sequences and predict each holdout's flag probability."""
    tables = Tables(spark, data_dir)
    training, holdout = _split_by_training_cutoff(tables)
    return FlagClassifier(join_labels(training, tables.read("seq_labels"))).score(
        holdout
    )


def suggest_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 short token runs that best distinguish flagged from unflagged sequences."""
    tables = Tables(spark, data_dir)
    return top_discriminative_runs(
        join_labels(tables.sequences(), tables.read("seq_labels"))
    )


SUGGEST_PATTERNS_SQL = f"""
WITH {sql.SEQUENCES},
agreed AS (
    SELECT seq_id, bool_or(flagged) AS flagged FROM seq_labels
    GROUP BY seq_id HAVING count(DISTINCT flagged) = 1),
ahead AS (
    SELECT seq_id, flagged, unnest(tokens) AS w, unnest(tokens[2:]) AS x,
           unnest(tokens[3:]) AS y, unnest(tokens[4:]) AS z
    FROM a JOIN agreed USING (seq_id)),
candidates AS (
    SELECT DISTINCT seq_id, flagged, unnest([
        w || ',' || x, w || ',' || x || ',' || y, w || ',' || x || ',' || y || ',' || z]) AS line
    FROM ahead),
scored AS (
    SELECT line, count(*) FILTER (flagged) AS flagged_count,
           count(*) FILTER (NOT flagged) AS other_count,
           count(*) FILTER (flagged) / (count(*) + 10) AS score
    FROM candidates WHERE line IS NOT NULL GROUP BY line HAVING flagged_count > 0)
SELECT (row_number() OVER (ORDER BY score DESC, line))::INT AS place, * FROM scored
QUALIFY place <= 100"""


def sequence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sequences into eight clusters based on their tokens."""
    return cluster_by_tokens(Tables(spark, data_dir).sequences())


def interchangeable_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's five nearest neighbours by embedding, to help generalise patterns."""
    return nearest_tokens(learn_vectors(Tables(spark, data_dir).sequences()))
