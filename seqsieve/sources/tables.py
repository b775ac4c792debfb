"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seqsieve.operators.rows import with_tokens

_EDIT_COLUMNS = (
    "edit_kind string, line string, edited_at timestamp_ntz, arrived_at timestamp_ntz"
)

SCHEMAS = {
    "seq_lines": (
        "seq_id bigint, line string, source_id bigint, "
        "logged_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "probe_lines": "probe_id bigint, line string",
    "watch_patterns": "pattern_id bigint, line string, list_name string",
    "bulk_patterns": "pattern_id bigint, line string",
    "line_files": "file_name string, folder string, file_text string",
    "token_events": (
        "event_id bigint, trail_id bigint, token string, "
        "logged_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "seq_edits": f"edit_id bigint, seq_id bigint, {_EDIT_COLUMNS}",
    "pattern_edits": f"edit_id bigint, pattern_id bigint, {_EDIT_COLUMNS}",
    "seq_labels": "seq_id bigint, flagged boolean",
    "lineitem": "l_orderkey bigint, l_linenumber bigint, l_quantity double",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}

INPUT_PARTITIONS_SETTING = "spark.seqsieve.inputPartitions"


@dataclass(frozen=True)
class Tables:
    """Readers for the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def sequences(self) -> DataFrame:
        """Read and tokenize the large sequence table."""
        return with_tokens(repartition_input(self.read("seq_lines"), "seq_id"))

    def probes(self) -> DataFrame:
        """Read and tokenize the small probe table, renaming ``probe_id`` to ``seq_id``."""
        return with_tokens(self.read("probe_lines")).withColumnRenamed(
            "probe_id", "seq_id"
        )

    def watch_patterns(self) -> DataFrame:
        """Read and tokenize the small watch pattern table."""
        return with_tokens(self.read("watch_patterns"))

    def bulk_patterns(self) -> DataFrame:
        """Read and tokenize the large bulk pattern table."""
        return with_tokens(repartition_input(self.read("bulk_patterns"), "pattern_id"))


def repartition_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by its unique ``key`` if an input partition count is configured.

    Spark sizes scan partitions by bytes, but matching is CPU-intensive. The setting increases
    parallelism for tables stored as one small file, which would otherwise use a single core.
    """
    num_partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_SETTING, None)
    return df.repartition(int(num_partitions), key) if num_partitions else df
