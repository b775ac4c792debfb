"""Contract tests for all reports: one output row per input row, and no all-pairs joins."""

import re

import pytest

from seqsieve.llm.__main__ import main
from seqsieve.llm.queries import REPORTS
from tests.llm.corpus import generate_text
from tests.support import get_executed_plan, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
parametrize_reports = pytest.mark.parametrize(
    "report", REPORTS, ids=lambda report: report.__name__
)


def write_tables(spark, data_dir, **rows):
    for name, schema in SCHEMAS.items():
        create_df(spark, rows[name], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture(scope="module", params=[0, 2])
def blank_tables(request, spark, tmp_path_factory):
    rows = dict.fromkeys(SCHEMAS, [(None,)] * request.param)
    return write_tables(spark, tmp_path_factory.mktemp("blank"), **rows), request.param


@pytest.fixture(scope="module")
def copies(spark, tmp_path_factory):
    """Write tables of duplicate or near-duplicate content, too large for pairwise comparison."""
    # This is a fake credential used only for testing.
    ids = range(100_000)
    text = f"{generate_text(0, 6)} token=Zq81mT4xW9rLp2Vd under the MIT License"
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("copies"),
        documents=[(n, text, "en", "hot") for n in ids],
        embeddings=[(n, [1.0, n * 1e-6]) for n in ids],
        pages=[(n, "http://hot.test", f"<p>page {n}") for n in ids],
    )
    return data_dir, len(ids)


@parametrize_reports
def test_handles_empty_tables_and_null_rows(spark, blank_tables, report):
    data_dir, row_count = blank_tables
    assert len(report(spark, data_dir).collect()) == row_count


@parametrize_reports
def test_handles_large_duplicate_group(spark, copies, report):
    data_dir, row_count = copies
    result_df = report(spark, data_dir)
    actual = result_df.toArrow()
    assert sorted(actual[0].to_pylist()) == list(range(row_count))
    for name, value in {"component_id": 0, "n_links": row_count - 1}.items():
        assert name not in actual.column_names or actual[name].unique().to_pylist() == [
            value
        ]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )


def test_cli_writes_report(spark, data_root, tmp_path):
    output_path = str(tmp_path / "verdicts")
    main(
        [
            "quality_verdicts",
            "--data",
            str(data_root / "sf0.001"),
            "--result",
            output_path,
        ]
    )
    assert {row.kept for row in spark.read.parquet(output_path).collect()} == {
        True,
        False,
    }
