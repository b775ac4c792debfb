import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seqsieve.llm import queries
from seqsieve.llm.token_ids import tokenizer_file
from tests.llm.corpus import make_edge_case_rows, documents, generate_text
from tests.support import to_multiset, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_stages(spark, docs_df, output_dir):
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, str(output_dir)).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        yield docs_df.collect()


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # This is a fake credential used only for testing.
    text_with_secret = f"{generate_text('leak', 60)} token=Zq81mT4xW9rLp2Vd"
    texts = [
        *(generate_text(n, 100) for n in range(40)),
        text_with_secret,
        generate_text(0, 100).replace("k", "K"),
        "ha " * 99,
    ]
    rows = [(n, text, None, "ab"[n % 2], len(text)) for n, text in enumerate(texts)]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA)
    filtered, deduplicated, redacted, mixed, encoded = run_stages(
        spark, docs_df, tmp_path
    )

    assert to_multiset(filtered) == to_multiset(rows[:42])
    assert to_multiset(deduplicated) == to_multiset(rows[:41])
    redacted_text = f"{generate_text('leak', 60)} token=[REDACTED]"
    assert to_multiset(redacted) == to_multiset(
        [*rows[:40], (40, redacted_text, None, "a", len(redacted_text))]
    )
    assert set(mixed) <= set(redacted)
    word_counts = [
        sum(len(row.text.split()) for row in mixed if row.source == name)
        for name in "ab"
    ]
    assert word_counts == pytest.approx([4061 * 5 / 7, 4061 * 2 / 7], abs=100)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.WORD_TOKENIZER)))
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(
        (row.doc_id, tokenizer.encode(row.text).ids) for row in mixed
    )


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    conflicting_cols = ("row", "key", "kept", "size", "findings", "n_tokens")
    docs_df = documents(spark, make_edge_case_rows(), *conflicting_cols)
    *stage_outputs, encoded = run_stages(spark, docs_df, tmp_path)
    assert all(
        set(to_multiset(rows))
        <= {(*row, *conflicting_cols) for row in make_edge_case_rows()}
        for rows in stage_outputs
    )
    assert (
        to_multiset(row[:1] for row in encoded)
        == to_multiset(row[:1] for row in stage_outputs[-1])
        != to_multiset([])
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [*zip(dict(corpus_pipeline.STAGES).values(), [0, 1, 4, 0, 4])],
)
def test_each_stage_handles_null_and_empty_texts(spark, tmp_path, stage, rows_left):
    docs_df = create_df(
        spark, [(None, None), (None, None), (1, ""), (2, " \n")], DOCUMENTS_SCHEMA
    )
    assert len(stage(spark, docs_df, str(tmp_path)).collect()) == rows_left
