"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = "ka lo mi nu pe ra si to vé zü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    " a  b\tc\vd\fe\r\nf \n\n g\n",
    "no break   wide　space \u0085 next\x1cline     x",
    "İstanbul ΟΔΟΣ Straße é ́x K ﬁn 日本語 한국어 \U0001f600\U0001f3fd",
    "it's I'LL ''s 12345 ½ a.b,c!!! nul\x00byte ﻿mark",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>  <|endoftext|>\n",
    "a" * 5001,
    "same line\nsame line\n \n \nsame line\r\nsame line",
]


def generate_text(seed, num_words, per_line=12):
    """Generate lines of random words with few repeats."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def make_edge_case_rows():
    """Build rows with edge-case and very long texts, nulls, a duplicate id and duplicate rows."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 400_000),
        *(generate_text(seed, 80) for seed in range(4)),
    ]
    rows = [(7 * n - 20, text, [None, "b", "a"][n % 3]) for n, text in enumerate(texts)]
    null_id_rows = [(None, generate_text("unnamed", 70), "a"), (None, None, None)]
    return [
        *rows,
        *null_id_rows,
        rows[-1],
        rows[-1],
        (rows[-2][0], generate_text("same id", 60), "b"),
    ]


def load_sample_rows(data_root, scale="sf0.001"):
    records = pq.read_table(Path(data_root, scale, "documents.parquet")).to_pylist()
    return [(10_000 + row["doc_id"], row["text"], row["source"]) for row in records]


def documents(spark, rows, *extra_columns):
    """Create a three-partition DataFrame, with string ``extra_columns`` to test name collisions."""
    schema = ", ".join([SCHEMA, *(f"`{name}` string" for name in extra_columns)])
    return create_df(
        spark, [(*row, *extra_columns) for row in rows], schema
    ).repartition(3)


def split_words(text, lower=False):
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]
