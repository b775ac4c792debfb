"""Test helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqsieve.operators.joins import BROADCAST_SETTING
from seqsieve.operators.rows import with_tokens
from seqsieve.operators.transitions import FAN_OUT_SETTING
from seqsieve.sources.tables import SCHEMAS

# Disable broadcast joins and partition coalescing, and treat every shared topic as high fan-out.
# The session time zone has a DST transition in March, within the test data's date range.
LARGE_SCALE_CONF = {
    BROADCAST_SETTING: "0",
    FAN_OUT_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_sequences_df(spark, lines):
    return with_tokens(create_df(spark, enumerate(lines), "seq_id bigint, line string"))


def create_patterns_df(spark, lines):
    return with_tokens(
        create_df(spark, enumerate(lines), "pattern_id bigint, line string")
    )


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def get_executed_plan(df):
    """Return the final physical plan of ``df``, which must already have been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df, column):
    """Count the rows output by Parquet scans of ``column`` when ``df`` was collected."""

    def iter_scan_row_counts(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_scan_row_counts(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_scan_row_counts(node.plan())
        elif (
            node_type == "FileSourceScanExec"
            and column in node.requiredSchema().fieldNames()
        ):
            yield node.metrics().apply("numOutputRows").value()
        for i in range(node.children().size()):
            yield from iter_scan_row_counts(node.children().apply(i))

    return sum(iter_scan_row_counts(df._jdf.queryExecution().executedPlan()))


def assert_agrees_with_sql(actual_df, query, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        expected = conn.sql(query)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def read_table_rows(data_dir, name):
    """Read a Parquet table from ``data_dir`` as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_write(table_name):
    """Raise :class:`Stopped` just before a job writes to the table ``table_name``."""
    original_write = DataFrameWriter.parquet

    def write_or_stop(writer, path, *args, **kwargs):
        if Path(path).parent.name == table_name:
            raise Stopped(table_name)
        original_write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", write_or_stop):
        yield
