import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from seqsieve.llm import bk_trees
from seqsieve.llm.simhash import (
    SimHashSettings,
    block_masks,
    drop_near_duplicates,
    link_near_duplicates,
    simhash_groups,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    load_sample_rows,
    split_words,
)
from tests.llm.graphs import find_min_reachable_ids
from tests.support import to_multiset


def fingerprint(text, size=3):
    words = split_words(text, lower=True)
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[pos : pos + size]).encode(), 42)
        for pos in starts
    ]
    hashes = np.array(hashes, dtype=np.uint64)
    bits = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def within(points, radius):
    points = np.array(points, dtype=np.int64).view(np.uint64)
    return np.bitwise_count(points[:, None] ^ points) <= radius


def generate_near_duplicates(count):
    rng = random.Random(1)
    words = generate_text("original", 150).split()
    edits = ((rng.randrange(len(words)), f"edit{n}") for n in range(count))
    texts = (" ".join([*words[:pos], word, *words[pos + 1 :]]) for pos, word in edits)
    return [(1000 + n, text, "a") for n, text in enumerate(texts)]


def test_groups_match_brute_force_with_sharded_buckets(spark, data_root, any_size):
    rows = [
        *make_edge_case_rows(),
        *load_sample_rows(data_root),
        *generate_near_duplicates(300),
    ]
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    docs_df = documents(spark, rows, "fingerprint", "key", "node")
    actual_df = simhash_groups(docs_df, SimHashSettings(shard_size=8))
    assert to_multiset(actual_df) == to_multiset(
        zip(ids, fingerprints, find_min_reachable_ids(ids, within(fingerprints, 3)))
    )


def test_custom_shingle_size_and_max_distance(spark):
    rows = generate_near_duplicates(60)
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1], 5) for row in rows]
    actual_df = simhash_groups(
        documents(spark, rows), SimHashSettings(shingle_words=5, max_distance=2)
    )
    assert to_multiset(actual_df) == to_multiset(
        zip(ids, fingerprints, find_min_reachable_ids(ids, within(fingerprints, 2)))
    )


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    assert spark.range(1).select(xxhash64(lit("a É c"))).first()[0] == fingerprint(
        "A  É\nc"
    )


def test_deduplication_keeps_one_row_per_group(spark, any_size):
    text_a, text_b, text_c, text_d = (generate_text(seed, 90) for seed in range(4))
    expected = [
        (1, text_a, "a"),
        (5, text_b, "a"),
        (None, text_c, "a"),
        (5, text_d, "a"),
        (8, None, None),
    ]
    duplicates = [
        (2, text_a.replace(" ", "  "), "a"),
        (None, text_a, "a"),
        (5, text_b, "b"),
        expected[2],
        (9, "", "a"),
    ]
    conflicting_cols = ("row", "key", "stays")
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicates + expected, *conflicting_cols)
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, *conflicting_cols) for row in expected
    )


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    trees = [np.unique(rng.integers(-(2**13), 2**13, size)) for size in (1, 2, 700)]
    points = np.concatenate(trees)
    sizes = np.array([len(tree) for tree in trees])
    forest = bk_trees.BKForest(points, bk_trees.build_trees(points, sizes), sizes)
    batches = forest.search(points, np.repeat(np.arange(3), sizes), radius)
    actual = [
        pair for queries, neighbors in batches for pair in zip(queries, neighbors)
    ]
    expected = [
        (t[a], t[b]) for t in trees for a, b in np.argwhere(within(t, radius)) if a != b
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("count, tables", [(1000, 4), (10**8, 10), (10**11, 20)])
def test_block_masks_tolerate_any_three_bit_flips(count, tables):
    masks = block_masks(count, 3)
    assert len(masks) == tables
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_edge_count_is_linear_in_dense_group_size(spark):
    edges_df = link_near_duplicates(spark.range(4096).toDF("node"), 4096)
    assert 4095 <= edges_df.count() < 20 * 4096 < within(range(4096), 3).sum() / 2
