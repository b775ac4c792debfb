"""Evaluate the models on held-out rows and degenerate training data."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import duckdb
import pytest
from pyspark.sql.functions import array, col

from seqsieve.models.clusters import cluster_by_tokens
from seqsieve.models.labels import FlagClassifier
from seqsieve.models.markov import TransitionModel
from seqsieve.models.token_vectors import learn_vectors, nearest_tokens
from seqsieve.plans import models
from seqsieve.sources.tables import Tables
from tests.brute_force import tokens_of
from tests.support import create_sequences_df, read_table_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def load_train_test_split(data_dir):
    timestamped_rows = [
        row for row in read_table_rows(data_dir, "seq_lines") if row["logged_at"]
    ]
    return [
        {
            row["seq_id"]: tokens_of(row["line"])
            for row in timestamped_rows
            if (row["logged_at"].date() >= models.TRAINING_CUTOFF) == is_test
        }
        for is_test in (False, True)
    ]


def test_next_token_accuracy_meets_most_frequent_successor_baseline(spark, data_dir):
    train_set, test_set = load_train_test_split(data_dir)
    counts = Counter(pair for tokens in train_set.values() for pair in pairwise(tokens))
    top_successor = dict(
        sorted(counts, key=lambda pair: (-counts[pair], pair[1]), reverse=True)
    )
    last_bigrams = {
        seq_id: tokens[-2:] for seq_id, tokens in test_set.items() if len(tokens) > 1
    }
    baseline = sum(
        top_successor.get(previous) == last for previous, last in last_bigrams.values()
    )

    predictions = models.next_token_model(spark, data_dir).collect()
    assert {row.seq_id: row.actual for row in predictions} == {
        s: bigram[1] for s, bigram in last_bigrams.items()
    }
    assert {row.predicted for row in predictions} <= {
        t for tokens in train_set.values() for t in tokens
    }
    assert sum(row.predicted == row.actual for row in predictions) >= baseline > 0


@pytest.mark.parametrize(
    ("training", "predicted"), [(["4", "5", "5"], "5"), ([None, ","], None)]
)
def test_next_token_without_training_transitions(spark, training, predicted):
    model = TransitionModel(create_sequences_df(spark, training))
    test_df = create_sequences_df(spark, ["1,2", "1", None])
    assert model.predict_last(test_df).collect() == [(0, "2", predicted)]


def test_classifier_meets_auc_threshold_on_held_out_rows(spark, data_dir):
    _, test_set = load_train_test_split(data_dir)
    labels = defaultdict(set)
    for row in read_table_rows(data_dir, "seq_labels"):
        labels[row["seq_id"]] |= {row["flagged"]} - {None}
    scores = dict(models.flag_classifier(spark, data_dir).collect())
    assert set(scores) == set(test_set)
    assert all(0 <= score <= 1 for score in scores.values())
    assert len({(test_set[seq_id], score) for seq_id, score in scores.items()}) == len(
        set(test_set.values())
    )

    positives, negatives = (
        [scores[s] for s in test_set if labels[s] == {label}] for label in (True, False)
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    assert u_statistic / (len(positives) * len(negatives)) >= 0.8


@pytest.mark.parametrize(
    ("lines", "score"), [([], 0.5), (["1"], 1.0), (["1", None, "1", ","], 0.25)]
)
def test_classifier_falls_back_to_class_prior_on_degenerate_data(spark, lines, score):
    train_df = create_sequences_df(spark, lines).withColumn(
        "flagged", col("seq_id") == 0
    )
    scored_df = FlagClassifier(train_df).score(create_sequences_df(spark, ["1", None]))
    assert scored_df.collect() == [(0, score), (1, score)]


def test_classifier_uses_every_significant_feature(spark):
    vocab_size = 6000
    token = (col("id") % vocab_size).cast("string")
    train_df = spark.range(14 * vocab_size).select(
        "id", array(token), col("id") % 2 == 0
    )
    classifier = FlagClassifier(
        train_df.toDF("seq_id", "tokens", "flagged"), slots=2**20
    )
    scores = classifier.score(
        create_sequences_df(spark, map(str, range(vocab_size)))
    ).collect()
    assert (
        sum(abs(score - (n % 2 == 0)) < 0.4 for n, score in scores) >= 0.99 * vocab_size
    )


def test_clusters_are_cohesive(spark, data_dir):
    tokens_by_id = {
        row["seq_id"]: tokens_of(row["line"])
        for row in read_table_rows(data_dir, "seq_lines")
    }
    cluster_ids = dict(models.sequence_clusters(spark, data_dir).collect())
    assert set(cluster_ids) == {
        seq_id for seq_id, tokens in tokens_by_id.items() if tokens
    }
    assert set(cluster_ids.values()) <= set(range(8))
    assert len({(tokens_by_id[s], c) for s, c in cluster_ids.items()}) == len(
        {tokens_by_id[s] for s in cluster_ids}
    )

    def compute_cohesion(assignments):
        sums = defaultdict(Counter)
        for seq_id, cluster_id in assignments.items():
            counts = Counter(tokens_by_id[seq_id])
            norm = math.hypot(*counts.values())
            sums[cluster_id].update(
                {token: count / norm for token, count in counts.items()}
            )
        return sum(math.hypot(*total.values()) for total in sums.values())

    assert compute_cohesion(cluster_ids) >= 1.45 * compute_cohesion(
        dict.fromkeys(cluster_ids, 0)
    )


def test_clustering_with_fewer_distinct_vectors_than_clusters(spark, any_size):
    cluster_ids = dict(
        cluster_by_tokens(
            create_sequences_df(spark, ["1,2", "2,1,", "", None, ","])
        ).collect()
    )
    assert set(cluster_ids) == {0, 1, 2}
    assert cluster_ids[0] == cluster_ids[1] != cluster_ids[2]


def test_synthetic_synonyms_are_nearest_neighbours(spark):
    rng, num_states = random.Random(7), 1500
    successors = [rng.sample(range(num_states), 3) for _ in range(num_states)]

    def generate_random_walk(state):
        for _ in range(12):
            yield f"{state}{rng.choice('ab')}"
            state = rng.choice(successors[state])

    lines = [
        ",".join(generate_random_walk(i % num_states)) for i in range(20 * num_states)
    ] + [None, "", ","]
    actual = nearest_tokens(learn_vectors(create_sequences_df(spark, lines))).collect()
    nearest = [row for row in actual if row.place == 1]
    assert all(row.token != row.neighbour and 0 < row.similarity <= 1 for row in actual)
    assert (
        sum(row.token[:-1] == row.neighbour[:-1] for row in nearest)
        >= 0.9 * 2 * num_states
    )


def test_neighbours_cover_all_tokens_with_context_and_meet_recall_threshold(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    neighbours = defaultdict(list)
    for row in (
        models.interchangeable_tokens(spark, data_dir).orderBy("place").collect()
    ):
        neighbours[row.token] += [row] if row.place else []
    token_rows = (
        tokens_of(row["line"]) for row in read_table_rows(data_dir, "seq_lines")
    )
    assert set(neighbours) == {
        token for tokens in token_rows if len(tokens) > 1 for token in tokens
    }
    for rows in neighbours.values():
        assert [row.place for row in rows] == [1, 2, 3, 4, 5][: len(rows)]
        assert all(a.similarity >= b.similarity for a, b in pairwise(rows))

    with duckdb.connect() as conn:
        conn.register(
            "vectors", learn_vectors(Tables(spark, data_dir).sequences()).toArrow()
        )
        expected = conn.sql(
            """SELECT a.token, b.token, round(sum(a.weight * b.weight), 5) AS cosine
            FROM vectors a JOIN vectors b USING (context)
            WHERE a.token <> b.token AND hash(a.token) % 10 = 0 GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY a.token ORDER BY cosine DESC, b.token) <= 5"""
        ).fetchall()
    actual = {
        (r.token, r.neighbour, r.similarity)
        for rows in neighbours.values()
        for r in rows
    }
    assert len(actual.intersection(expected)) >= 0.95 * len(expected) > 5000
