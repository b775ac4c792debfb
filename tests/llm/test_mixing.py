import random
from collections import Counter, defaultdict

import pytest

from seqsieve.llm.mixing import (
    MixSettings,
    allocate_copies,
    cyclic_weights,
    mix_sources,
    named_weights,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    load_sample_rows,
    split_words,
)
from tests.support import to_multiset, get_executed_plan

MIX = MixSettings(cyclic_weights(5, 2, 1))


def targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: weight * scale for name, weight in weights.items()}
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def group_by_source(allocations):
    rows_by_source = defaultdict(list)
    for row in allocations:
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_fixed_size_samples_meet_source_targets(spark, data_root, any_size):
    single_doc_sources = [
        (1, "one two", "A"),
        (2, None, "empty"),
        (3, "x " * 900, None),
        (4, "y " * 9000, "é"),
    ]
    rows = [*load_sample_rows(data_root, "sf0.01"), *single_doc_sources]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    allocations = allocate_copies(
        documents(spark, rows, "size", "target", "stratum"), MIX
    ).collect()

    assert to_multiset(row[:2] for row in allocations) == to_multiset(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    for source, docs in group_by_source(allocations).items():
        target = targets(sizes)[source]
        assert {(doc.source_size, round(doc.target, 6)) for doc in docs} == {
            (sizes[source], round(target, 6))
        }
        # Documents are sampled whole, so allow an error of half the shortest document.
        approx_target = pytest.approx(
            target, rel=0.05, abs=min(doc.size for doc in docs) / 2
        )
        assert sum(doc.taken for doc in docs) == approx_target
        full_epochs = int(target // max(sizes[source], 1))
        assert {doc.copies for doc in docs} <= {full_epochs, min(full_epochs + 1, 3)}
        assert sum(doc.copies - full_epochs for doc in docs) == round(
            sum(d.inclusion for d in docs)
        )
        assert sum(
            (full_epochs + doc.inclusion) * doc.size for doc in docs
        ) == pytest.approx(target)


def test_sampling_rate_matches_inclusion_probability(spark):
    rng = random.Random(0)
    rows = [(n, "w " * rng.choice([1, 4, 16, 400]), "hot") for n in range(12_000)]
    settings = MixSettings(named_weights({"hot": 1}), share=0.965, draws=2)
    allocations = allocate_copies(
        documents(spark, [*rows, (-1, "unwanted", None)]), settings
    ).collect()
    assert [row.copies for row in allocations if row.source is None] == [0]
    inclusion_probs = set()
    for size in (1, 4, 16, 400):
        docs = [row for row in allocations if row.size == size and row.source]
        inclusion_probs.add(docs[0].inclusion)
        assert sum(d.copies for d in docs) / len(docs) == pytest.approx(
            docs[0].inclusion, abs=0.03
        )
    assert len(inclusion_probs) == 4 and max(inclusion_probs) == 1


def test_mixed_rows_match_allocated_copies_after_repartition(spark):
    rows = [
        *make_edge_case_rows(),
        *((500 + n, "w " * (5000 + n), "abc"[n % 3]) for n in range(60)),
    ]
    conflicting_cols = ("row", "size", "copies", "draw", "col")
    docs_df = documents(spark, rows, *conflicting_cols)
    expected_copies = Counter()
    for row in allocate_copies(docs_df, MIX).collect():
        expected_copies[row.doc_id, row.size] += row.copies
    mixed = mix_sources(docs_df.repartition(5), MIX)
    assert mixed.columns == docs_df.columns
    mixed = mixed.collect()
    assert {tuple(row) for row in mixed} <= {(*row, *conflicting_cols) for row in rows}
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed)
        == +expected_copies
    )


def test_mixing_counts_words_without_materializing_word_arrays(spark):
    # Synthetic data: random letters, ASCII whitespace and other whitespace-like characters.
    rng = random.Random(1)
    alphabet = "aé   \t\n\x0b\x0c\r\x1c\x85\xa0"
    texts = [None, *("".join(rng.choices(alphabet, k=n % 12)) for n in range(600))]
    docs_df = documents(spark, [(n, text, "a") for n, text in enumerate(texts)])
    sizes_df = allocate_copies(docs_df, MIX).select("doc_id", "size")
    assert to_multiset(sizes_df) == to_multiset(
        (n, len(split_words(text))) for n, text in enumerate(texts)
    )
    mixed_df = mix_sources(docs_df.repartition(2), MIX).select("text")
    assert to_multiset(mixed_df) == to_multiset(
        (text,) for text in texts if split_words(text)
    )
    assert "regexp_extract_all" not in get_executed_plan(mixed_df)
