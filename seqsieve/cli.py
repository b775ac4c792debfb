"""Run a text job or a built-in query from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seqsieve import plans
from seqsieve.jobs import text_match
from seqsieve.runtime import build_session

TEXT_JOBS = {
    "substrings": text_match.match_substrings,
    "few-patterns": text_match.match_few_patterns,
    "few-sequences": text_match.match_few_sequences,
    "both-large": text_match.match_both_large,
    "runs": text_match.match_runs,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions under :mod:`seqsieve.plans` that take ``(spark, data_dir)``, by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                queries[name] = function
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Master and cluster settings come from ``spark-submit``."""
    queries = discover_queries()
    args = _build_parser(sorted(queries)).parse_args(argv)
    if args.command == "list":
        for name, query in sorted(queries.items()):
            print(f"{name}: {_docstring_summary(query)}")
    elif args.command == "query":
        result = queries[args.name](build_session(), args.data)
        if args.result:
            result.write.parquet(args.result)
        else:
            result.show(truncate=60)
    else:
        paths = args.sequences, args.patterns, args.result
        print(TEXT_JOBS[args.command](build_session(), *paths, direct=args.direct))


def _build_parser(query_names: list[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seqsieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in TEXT_JOBS.items():
        subparser = subparsers.add_parser(name, help=_docstring_summary(job))
        subparser.add_argument(
            "--sequences", required=True, help="text file, folder or glob"
        )
        subparser.add_argument(
            "--patterns", required=True, help="text file, folder or glob"
        )
        subparser.add_argument(
            "--result", required=True, help="folder that keeps the results"
        )
        subparser.add_argument(
            "--direct", action="store_true", help="write into a new --result"
        )
    subparser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    subparser.add_argument("name", choices=query_names, metavar="name")
    subparser.add_argument("--data", required=True, help="folder of Parquet tables")
    subparser.add_argument(
        "--result", help="new Parquet folder; without it, some rows are shown"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
