from collections import Counter

import pytest

from seqsieve.llm.quality import QualityRules, assess_quality, drop_low_quality
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    load_sample_rows,
    split_words,
)
from tests.support import to_multiset, get_executed_plan, read_table_rows

NGRAM_SIZES = sorted(QualityRules().max_coverage)


def covered(words, size):
    ngrams = [tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    return {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def measures(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    line_chars = sum(map(len, lines))
    n_repeated_words = len(covered(words, 3))
    return (
        len(words),
        word_chars,
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        (line_chars - sum(map(len, set(lines)))) / max(line_chars, 1),
        *(
            sum(len(words[pos]) for pos in covered(words, size)) / max(word_chars, 1)
            for size in NGRAM_SIZES
        ),
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_quality_metrics_match_brute_force(spark, data_root):
    rows = [
        *make_edge_case_rows(),
        *load_sample_rows(data_root),
        (1, "x y", ""),
        (2, "z x y z", ""),
    ]
    actual_df = assess_quality(documents(spark, rows, "n_words", "measures", "kept"))
    assert to_multiset(actual_df.drop("kept", "broken_rule")) == to_multiset(
        (n, *measures(t)) for n, t, _ in rows
    )


def test_each_rule_rejects_violating_document(spark):
    passage = generate_text("passage", 22, per_line=99)
    long_line = "z" * 400
    text_by_rule = {
        None: generate_text(1, 50),
        "too_short": generate_text(1, 49),
        "repeated_words": "buy this now " * 30,
        "coverage_7": f"{passage} {generate_text(2, 62)} {passage}",
        "line_coverage": "\n".join(
            [
                long_line,
                generate_text(3, 30),
                long_line,
                generate_text(4, 30),
                long_line,
            ]
        ),
        "symbols": generate_text(5, 60).replace(" ", "# "),
    }
    rows = [(n, text, "a") for n, text in enumerate(text_by_rule.values())]
    actual = sorted(assess_quality(documents(spark, rows)).collect())
    assert [(row.broken_rule, row.kept) for row in actual] == [
        (r, r is None) for r in text_by_rule
    ]


def test_quality_decisions_match_labels(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    quality_df = assess_quality(docs_df)
    kept_by_id = {
        row.doc_id: row.kept for row in quality_df.collect() if row.n_words >= 50
    }
    labels = [
        row
        for row in read_table_rows(data_root / "sf0.01", "labels")
        if row["doc_id"] in kept_by_id
    ]
    assert sum(
        kept_by_id[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
    assert "Exchange" not in get_executed_plan(quality_df)


def test_filter_preserves_valid_rows_and_conflicting_columns(spark):
    conflicting_cols = ("kept", "row", "measures", "n_words", "a.b")
    docs_df = documents(spark, make_edge_case_rows(), *conflicting_cols)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df) == to_multiset(
        (*r, *conflicting_cols)
        for r in make_edge_case_rows()
        if len(split_words(r[1])) >= 50
    )


def test_rejects_ngram_size_below_two(spark):
    with pytest.raises(ValueError):
        assess_quality(documents(spark, []), QualityRules(max_coverage={1: 0.5}))
