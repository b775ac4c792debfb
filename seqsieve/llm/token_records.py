"""Store token sequences as checksummed, length-delimited records, indexed for shuffled reads.

A dataset is a directory of shards, ``part-N.records`` and ``part-N.index`` (see
:mod:`seqsieve.llm.record_format`), and a Parquet ``manifest`` that lists them. Documents are
range-partitioned by id, and each task tokenises and streams one partition. Tasks commit their files
by renaming them and the manifest is committed last, so a lost executor cannot expose partial data.

A null or empty text produces a record with only the end id. Every row gets a record, including
duplicates. Null ids sort last, and rows with the same id are ordered by the hash of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from seqsieve.llm import ragged, record_format
from seqsieve.llm.piece_tokenizer import PieceTokenizer
from seqsieve.llm.texts import chunk_texts
from seqsieve.llm.token_ids import IdLayout
from seqsieve.llm.words import COUNTER_CHUNK_BYTES
from seqsieve.operators.ordering import with_preceding_sum
from seqsieve.runtime import ship_package
from seqsieve.sources.files import exists, qualify_path

MANIFEST_SCHEMA = "shard int, records bigint, tokens bigint"
BUFFER_BYTES = 2**22


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Write each text's token ids, then ``end_id``, to a new directory by ascending ``doc_id``.

    ``path`` must be on a file system that both Spark and PyArrow can access from every executor.
    If ``shards`` is not set, adaptive query execution determines the number of shards.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    ship_package(spark)
    encoder = PieceTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    partitioned = texts.repartitionByRange(*([shards] if shards else []), *sort_keys)
    write_partition = partial(
        _write_shard,
        uri=_to_arrow_uri(spark, path),
        encoder=spark.sparkContext.broadcast(encoder),
        end_id=end_id,
    )
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{path}/manifest")


def read_records(
    spark: SparkSession,
    path: str,
    layout: IdLayout = IdLayout.LIST,
    seed: int | None = None,
) -> DataFrame:
    """Read records as ``doc_id, start, n_tokens, token_ids``; ``start`` is the global token offset.

    With a ``seed``, shards and the records within each are read in a reproducible random order.
    The read fails if any record fails validation.
    """
    ship_package(spark)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    with_offsets = with_preceding_sum(manifest, "start", col("tokens"), [], ["shard"])
    sort_key = col("shard") if seed is None else xxhash64(lit(seed), "shard")
    partitioned = with_offsets.repartitionByRange(
        max(manifest.count(), 1), sort_key
    ).sortWithinPartitions(sort_key)
    return partitioned.mapInArrow(
        partial(_read_shards, uri=_to_arrow_uri(spark, path), layout=layout, seed=seed),
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {layout.value}",
    )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that PyArrow accepts."""
    scheme, _, rest = qualify_path(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _shard_files(uri: str, shard: int) -> tuple[FileSystem, str, str]:
    store, directory = FileSystem.from_uri(uri)
    return (
        store,
        f"{directory}/part-{shard:07d}.records",
        f"{directory}/part-{shard:07d}.index",
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Broadcast[PieceTokenizer],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    store, record_path, index_path = _shard_files(uri, shard)
    n_records = n_bytes = n_tokens = 0
    with _open_atomic_output(store, index_path) as index_file, _open_atomic_output(
        store, record_path
    ) as record_file:
        for doc_id, ids in _sequences(
            chain([first_batch], batches), encoder.value, end_id
        ):
            index_file.write(record_format.INDEX_ENTRY.pack(n_bytes, n_tokens))
            n_bytes += record_file.write(record_format.encode_record(doc_id, ids))
            n_records, n_tokens = n_records + 1, n_tokens + len(ids)
        index_file.write(record_format.INDEX_ENTRY.pack(n_bytes, n_tokens))
    yield pa.record_batch(
        {"shard": np.int32([shard]), "records": [n_records], "tokens": [n_tokens]}
    )


def _sequences(
    batches: Iterator[pa.RecordBatch], encoder: PieceTokenizer, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    id_dtype = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in chunk_texts(batch["text"], COUNTER_CHUNK_BYTES):
            ids, counts = ragged.from_lists(encoder.encode(texts))
            terminated_ids = np.insert(ids.astype(id_dtype), counts.cumsum(), end_id)
            for sequence in np.split(terminated_ids, (counts + 1).cumsum()[:-1]):
                yield next(doc_ids), sequence


@contextmanager
def _open_atomic_output(store: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file that is renamed to ``path`` on success.

    An existing file is kept, because all attempts of a task write identical output.
    """
    temp_path = f"{path}.attempt-{TaskContext.get().taskAttemptId()}"
    try:
        with store.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            yield stream
        if store.get_file_info(path).type == FileType.NotFound:
            store.move(temp_path, path)
    finally:
        if store.get_file_info(temp_path).type == FileType.File:
            store.delete_file(temp_path)


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str, layout: IdLayout, seed: int | None
) -> Iterator[pa.RecordBatch]:
    for shard_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        store, record_path, index_path = _shard_files(uri, shard_info["shard"])
        with store.open_input_file(index_path) as index_file:
            byte_offsets, token_offsets = record_format.parse_index(index_file.read())
        if (
            len(byte_offsets) != shard_info["records"] + 1
            or token_offsets[-1] != shard_info["tokens"]
        ):
            raise record_format.CorruptRecordError(
                f"{index_path} does not match the manifest"
            )
        read_order = np.arange(shard_info["records"])
        if seed is not None:
            np.random.default_rng([seed, shard_info["shard"]]).shuffle(read_order)
        with store.open_input_file(record_path) as record_file:
            for chunk in ragged.chunk_slices(
                np.diff(byte_offsets)[read_order], BUFFER_BYTES
            ):
                indices = read_order[chunk]
                records = _read_byte_ranges(
                    record_file, byte_offsets[indices], byte_offsets[indices + 1]
                )
                doc_ids, sequences = zip(
                    *map(record_format.unframe, records), strict=True
                )
                counts = np.array([len(ids) for ids in sequences], dtype=np.int64)
                if (
                    counts != token_offsets[indices + 1] - token_offsets[indices]
                ).any():
                    raise record_format.CorruptRecordError(
                        f"{index_path} does not match its records"
                    )
                ids = ragged.to_lists(
                    np.concatenate(sequences).astype(np.int32), counts
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": shard_info["start"] + token_offsets[indices],
                        "n_tokens": counts,
                        "token_ids": layout.column(ids),
                    }
                )


def _read_byte_ranges(
    source: pa.NativeFile, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Read the given byte ranges, using a single read if they are contiguous."""
    ranges = list(zip(starts.tolist(), ends.tolist(), strict=True))
    if (starts[1:] != ends[:-1]).any():
        return [source.read_at(end - start, start) for start, end in ranges]
    block_start = ranges[0][0]
    block_end = ranges[-1][1]
    block = source.read_at(block_end - block_start, block_start)
    return [block[start - block_start : end - block_start] for start, end in ranges]
