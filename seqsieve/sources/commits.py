"""Append-only commit protocol that replaces output without deleting or overwriting files.

Each write goes to a new subdirectory named after its version and is committed only once Spark
writes the ``_SUCCESS`` marker. An interrupted write therefore leaves the previous output readable,
even on object stores. Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from seqsieve.sources.files import exists, glob

SNAPSHOT, INCREMENT = "snapshot", "increment"
# Writer options that force the _SUCCESS marker even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_COMMIT_PATH = re.compile(rf".*/(\d+)-({SNAPSHOT}|{INCREMENT})(?:-since-(\d+))?-\w+")


class Commit(NamedTuple):
    """A single write: a full snapshot, or an increment of changes from version ``since`` onward."""

    version: int
    kind: str
    since: int
    path: str


def iter_commit_attempts(spark: SparkSession, path: str) -> Iterator[Commit]:
    """Yield all commit attempts under ``path``, including incomplete ones, newest first."""
    for commit_dir in glob(spark, f"{path}/*"):
        if match := _COMMIT_PATH.fullmatch(commit_dir):
            yield Commit(int(match[1]), match[2], int(match[3] or match[1]), commit_dir)


def iter_live_commits(
    spark: SparkSession, path: str, as_of: int | None = None
) -> Iterator[Commit]:
    """Yield the completed commits forming version ``as_of`` (default: latest), newest first."""
    max_version = math.inf if as_of is None else as_of
    for commit in iter_commit_attempts(spark, path):
        if commit.version <= max_version and exists(spark, f"{commit.path}/_SUCCESS"):
            yield commit
            if commit.kind == SNAPSHOT:
                return
            max_version = commit.since - 1


def latest_version(spark: SparkSession, path: str) -> int:
    """Return the latest committed version under ``path``, or -1 if there is none."""
    return next((commit.version for commit in iter_live_commits(spark, path)), -1)


def new_commit_path(
    path: str, version: int, kind: str, since: int | None = None
) -> str:
    """Return a unique directory path for one attempt at writing ``version``."""
    since_suffix = "" if since is None else f"-since-{since}"
    return f"{path}/{version:010d}-{kind}{since_suffix}-{uuid.uuid4().hex[:8]}"
