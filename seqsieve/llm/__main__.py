"""Run a built-in corpus report from the command line: ``python -m seqsieve.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from seqsieve.llm.queries import REPORTS
from seqsieve.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Master and cluster settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        prog="seqsieve.llm", description="Report on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("--data", required=True, help="folder of Parquet tables")
        subparser.add_argument("--result", required=True, help="new Parquet folder")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
