"""Compare each built-in query with its reference SQL, if it has any, in three scenarios.

Scheduling overhead dominates on tables this small, so the selected cases run concurrently.
"""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from seqsieve.cli import discover_queries
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, assert_agrees_with_sql, get_executed_plan

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def check(name, session, data_dir):
    result_df = QUERIES[name](session, data_dir)
    assert_agrees_with_sql(result_df, SQL_STATEMENTS[name], data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
    )


@pytest.fixture(scope="module")
def checks(request, spark, data_root, tmp_path_factory):
    large_scale_session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(name, value)
    make_temp_dir = tmp_path_factory.mktemp
    settings = {
        "sample": (spark, str(data_root / "sf0.001")),
        "odd": (
            spark,
            write_edge_case_tables(make_temp_dir("odd"), seed=1, degenerate=True),
        ),
        "odd_as_if_huge": (
            large_scale_session,
            write_edge_case_tables(make_temp_dir("odd"), seed=2),
        ),
    }
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["setting"])
        for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, setting): pool.submit(check, name, *settings[setting])
        for name, setting in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("setting", ["sample", "odd", "odd_as_if_huge"])
def test_query_matches_reference_sql(checks, name, setting):
    checks[name, setting].result()
