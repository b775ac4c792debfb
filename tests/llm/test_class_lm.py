import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from seqsieve.llm.class_lm import ClassModel, ModelSettings
from seqsieve.llm.exchange import count_class_pairs, exchange_classes
from seqsieve.llm.queries import class_model_scores
from seqsieve.llm.word_classes import FIRST_WORD_UNIT
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    load_sample_rows,
    split_words,
)

GRAMMAR = [
    ["the", "a", "one"],
    ["cat", "dog", "fox", "hen"],
    ["sees", "likes", "hears"],
]


def generate_sentences(count):
    rng = random.Random(0)
    sentences = (
        " ".join(rng.choice(category) for category in GRAMMAR * 3) for _ in range(count)
    )
    return [(n, text, "a") for n, text in enumerate(sentences)]


def test_unigram_scores_match_brute_force(spark, data_root, tmp_path):
    rows = [*make_edge_case_rows(), *load_sample_rows(data_root)]
    tokenized = [
        (
            n,
            n is None or zlib.crc32(str(n).encode()) % 10 == 0,
            [*split_words(text, lower=True), ""],
        )
        for n, text, _ in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    expected = [
        (
            (n, held_out, len(tokens), sum(token in counts for token in tokens), total),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for n, held_out, tokens in tokenized
    ]
    documents(spark, rows, "row", "score").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(
        class_model_scores(spark, str(tmp_path)).collect(), key=lambda r: str(r[:5])
    )
    expected.sort(key=lambda pair: str(pair[0]))
    assert [row[:5] for row in actual] == [stats for stats, _ in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [s for _, s in expected], rel=1e-10
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_class_model_outperforms_unigram_on_held_out_documents(spark, data_root):
    held_out = (
        class_model_scores(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.1


def test_scores_match_normalized_class_bigram_model(spark):
    rows = [
        *generate_sentences(100),
        (100, "a rare zèbre sees x", "a"),
        (101, None, "a"),
    ]
    settings = ModelSettings(classes=4, core_words=10, listed_words=10)
    model = ClassModel.fit(documents(spark, rows), settings)
    classes = model.tables.value.classes

    def get_class(word):
        return classes.of_unit[classes.units(pa.array([word]))[0]] if word else 0

    assert sorted(list(set(map(get_class, category))) for category in GRAMMAR) == [
        [1],
        [2],
        [3],
    ]

    tokenized = [["", *split_words(text), ""] for _, text, _ in rows]
    counts = Counter(word for words in tokenized for word in words[1:])
    bigrams = Counter(
        pair for words in tokenized for pair in pairwise(map(get_class, words))
    )
    mass = 0.1 * np.bincount(classes.of_unit[1:FIRST_WORD_UNIT], minlength=4)
    for word, count in counts.items():
        mass[get_class(word)] += count + 0.1

    def compute_probability(prev_word, word):
        a, b = get_class(prev_word), get_class(word)
        transition_prob = (bigrams[a, b] + 4 * mass[b] / mass.sum()) / (
            sum(bigrams[a, c] for c in range(4)) + 4
        )
        return transition_prob * (counts[word] + 0.1) / mass[b]

    queries = ["the cat sees", "sees cat the", "A rare unseen zèbre", ""]
    scored = model.score(
        documents(spark, [(n, text, "a") for n, text in enumerate(queries)])
    )
    for row in scored.collect():
        words = ["", *split_words(queries[row.doc_id], lower=True), ""]
        likelihood = math.prod(compute_probability(*pair) for pair in pairwise(words))
        assert row.score == pytest.approx(math.log10(likelihood))
        assert row.perplexity == pytest.approx(likelihood ** (-1 / row.n_tokens))


def test_non_core_words_are_reassigned_from_suffix_class(spark):
    rng = random.Random(1)
    rare_words = [[f"{category}-{n}-ly" for n in range(40)] for category in range(3)]
    categories = [
        [*common * 60, *rare] for common, rare in zip(GRAMMAR, rare_words, strict=True)
    ]
    rows = [(n, " ".join(map(rng.choice, categories * 9)), "a") for n in range(600)]
    settings = ModelSettings(classes=4, core_words=10, min_count=3)
    classes = ClassModel.fit(documents(spark, rows), settings).tables.value.classes
    actual = [
        set(classes.of_unit[classes.units(pa.array(category))])
        for category in categories
    ]
    assert sorted(map(list, actual)) == [[1], [2], [3]]


def test_exchange_converges_to_local_optimum():
    sequence = [0, *np.random.default_rng(0).zipf(1.3, 3000) % 14, 0]
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (sequence[:-1], sequence[1:]), 1)

    def log_likelihood(classes):
        pairs = count_class_pairs(bigrams, classes, 4)
        pair_counts = pairs[pairs > 0]
        class_counts = pairs.sum(axis=0)[pairs.any(axis=0)]
        return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(
            class_counts
        )

    classes = exchange_classes(bigrams, 4, max_sweeps=50)
    assert log_likelihood(classes) > log_likelihood(
        exchange_classes(bigrams, 4, max_sweeps=0)
    )
    for unit, target_class in product(range(1, 14), range(1, 4)):
        reassigned = np.where(np.arange(14) == unit, target_class, classes)
        assert log_likelihood(reassigned) <= log_likelihood(classes) + 1e-6
