import math

import numpy as np
import pytest

from seqsieve.llm.embedding_dedup import VectorSearchSettings, embedding_groups
from seqsieve.llm.quantiser import Quantiser, normalise_rows
from seqsieve.llm.vector_search import NO_DENSE_CLUSTER, DenseClusters
from tests.llm.graphs import find_min_reachable_ids
from tests.support import to_multiset, create_df

SCHEMA = (
    "vec_id bigint, embedding array<float>, node string, digest string, kept string"
)


def collect_embedding_groups(spark, rows, **settings):
    vectors = create_df(spark, rows, SCHEMA).repartition(3)
    return embedding_groups(vectors, VectorSearchSettings(**settings)).collect()


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def compute_exact_adjacency(vectors):
    unit_vectors = normalise_rows(vectors.astype(np.float32).astype(np.float64))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalise_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.945, 0.955, 2000), rng)]
    )
    actual = sorted(
        collect_embedding_groups(spark, list(enumerate(vectors.tolist())), list_size=32)
    )
    n_links = np.array([row.n_links for row in actual])
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.97 * expected.sum() > 1500


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, any_size):
    rng = np.random.default_rng(1)
    background = normalise_rows(rng.standard_normal((300, 20)))
    clustered = rotate_vectors(
        np.repeat(background[:2], 250, axis=0), rng.uniform(0.975, 1, 500), rng
    )
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(20)[0] + np.sin(angles) * np.eye(20)[1]
    vectors = np.vstack(
        [
            background,
            clustered,
            clustered[:20],
            3 * chain,
            np.repeat(background[5:6], 100, axis=0),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = compute_exact_adjacency(vectors)
    actual = collect_embedding_groups(
        spark, list(zip(ids, vectors.tolist())), recall=1, list_size=99, shard_size=50
    )
    expected = zip(ids, adjacency.sum(axis=1), find_min_reachable_ids(ids, adjacency))
    assert to_multiset(actual) == to_multiset(
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, n_links, min_id in expected
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        *[(1, [1.0, 0.0]), (2, [3e38, 1e30]), (3, [1e-40, 0.0]), (None, [2.0, 0.1])],
        *[(4, [1.0, 0.0, 0.0]), (5, [-1.0, 0.0]), (5, [-1.0, 0.0]), (None, [0.0, 1.0])],
    ]
    assert to_multiset(collect_embedding_groups(spark, rows)) == to_multiset(
        [
            *((n, 0, n, True) for n in range(100, 112)),
            *[(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (None, 3, 1, False)],
            *[
                (4, 0, 4, True),
                (5, 1, 5, True),
                (5, 1, 5, True),
                (None, 0, None, False),
            ],
        ]
    )


@pytest.mark.parametrize("embedding", [None, [1.0]])
def test_single_row_is_kept(spark, embedding):
    assert collect_embedding_groups(spark, [(7, embedding)]) == [(7, 0, 7, True)]


def test_quantiser_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(2)
    vectors = normalise_rows(rng.standard_normal((4000, 64)))
    quantiser = Quantiser.fit(vectors, lists=9, threshold=0.95, recall=0.99)
    members = vectors[quantiser.homes(vectors) == 0]
    queries = rotate_vectors(members, np.full(len(members), 0.95), rng)
    encoded = quantiser.encode(members, np.zeros(len(members), dtype=int))
    candidates = quantiser.within(queries, 0, *encoded, radius=math.sqrt(0.1))
    assert candidates.diagonal().all() and candidates.mean() < 0.02


def test_all_pairs_in_dense_cluster_meet_threshold():
    rng = np.random.default_rng(3)
    vectors = rotate_vectors(
        np.tile(np.eye(8)[0], (500, 1)), rng.uniform(0.96, 1, 500), rng
    )
    lengths = np.full(500, 8)
    labels = DenseClusters.find(vectors, lengths, 0.95, size=100).of(vectors, lengths)
    assert 0 < (labels != NO_DENSE_CLUSTER).sum() < 500
    for label in set(labels) - {NO_DENSE_CLUSTER}:
        assert (vectors[labels == label] @ vectors[labels == label].T).min() >= 0.95
