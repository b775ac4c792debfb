import random
import re
from itertools import pairwise

import pytest

from seqsieve.llm.license_scan import scan_licenses, stride_for
from seqsieve.llm.license_templates import PHRASES, TEMPLATES
from seqsieve.llm.queries import license_findings
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    load_sample_rows,
)
from tests.support import to_multiset


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_baseline_findings(text):
    words = split_words(text)
    phrases = [(label, split_words(phrase)) for label, phrase in PHRASES]
    matches = [
        (pos, label)
        for label, phrase in phrases
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_all_matches(text, templates, threshold):
    bigrams = list(pairwise(split_words(text)))
    for label, template in templates:
        template_bigrams = set(pairwise(split_words(template)))
        stride = stride_for(len(split_words(template)))
        for start in range(0, len(bigrams), stride):
            containment = len(
                template_bigrams.intersection(bigrams[start : start + 2 * stride])
            ) / len(template_bigrams)
            if containment >= threshold:
                yield start, label, containment


def test_phrase_positions_match_brute_force(spark, data_root, tmp_path):
    texts = [
        "UNDER_the\nMIT-license; cc by nc cc by nc",
        "under the mit",
        "license, cc by ncé apache license version 2",
        "x " * 300_000 + "CC BY-NC",
    ]
    rows = [
        *make_edge_case_rows(),
        *load_sample_rows(data_root),
        *((1, text, "a") for text in texts),
    ]
    documents(spark, rows, "row", "labels").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = license_findings(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (n, *compute_baseline_findings(text)) for n, text, _ in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.85 <= row.score <= 1 if row.labels else row.score == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filters_have_no_false_negatives_on_small_alphabet(spark, threshold):
    rng = random.Random(threshold)

    def make_random_text(length):
        return " ".join(rng.choices("abcdefg", weights=range(1, 8), k=length))

    templates = [
        (f"t{n}", make_random_text(rng.choice([2, 4, 9, 25, 60]))) for n in range(30)
    ]
    rows = [(n, make_random_text(rng.randrange(200)), "a") for n in range(80)]
    actual = scan_licenses(documents(spark, rows), templates, [], threshold).collect()
    expected = to_multiset(
        (n, *m)
        for n, text, _ in rows
        for m in find_all_matches(text, templates, threshold)
    )
    assert (
        to_multiset((row.doc_id, *match) for row in actual for match in row.matches)
        == expected
    )
    assert len(expected) > 500


def test_license_notices_get_only_expected_labels(spark):
    mit_grant = next(text for _, text in TEMPLATES if text.startswith("Permission"))
    cases = [
        *(([label], text) for label, text in TEMPLATES),
        (["mit"], mit_grant.replace("person", "one").replace(" of ", "\n * of ")),
        (["apache-2"], "mit dem Werk. Licensed under the Apache License, Version 2.0."),
        ([], "all of the rights were reserved under license"),
    ]
    rows = [
        (n, f"{generate_text(n, n)} {text} {generate_text(n, 40)}", "a")
        for n, (_, text) in enumerate(cases)
    ]
    actual = sorted(scan_licenses(documents(spark, rows), phrases=[]).collect())
    assert [row.labels for row in actual] == [labels for labels, _ in cases]
