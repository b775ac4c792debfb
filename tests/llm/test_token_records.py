import struct
import zlib
from itertools import accumulate
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from seqsieve.llm import record_format, token_records
from seqsieve.llm.piece_tokenizer import PieceTokenizer
from seqsieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, record_round_trip
from seqsieve.llm.token_ids import tokenizer_file
from seqsieve.llm.token_records import read_records, write_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    generate_text,
    load_sample_rows,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def forgetful(library):
    return PieceTokenizer(library.to_str(), capacity=20)


@pytest.fixture
def data_set(spark, tmp_path):
    path = tmp_path / "token records"
    docs_df = documents(spark, [(n, generate_text(n, 20), "a") for n in range(60)])
    write_records(
        docs_df, str(path), tokenizer_file(BYTE_TOKENIZER), end_id=70_000, shards=3
    )
    return path


def test_records_round_trip_in_id_order(spark, data_root, tmp_path, library, any_size):
    def compute_length_and_checksum(text):
        token_ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        return len(token_ids), zlib.crc32(np.array(token_ids, "<u4"))

    rows = [*make_edge_case_rows(), *load_sample_rows(data_root)]
    documents(spark, rows, "start", "shard").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(
        record_round_trip(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert to_multiset((r.doc_id, *r[2:]) for r in actual) == to_multiset(
        (n, *compute_length_and_checksum(t)) for n, t, _ in rows
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("a's 1é.,\n\t\x1c\x85\xa0  　"), max_size=4))
def test_piece_tokenizer_matches_full_text_encoding(library, forgetful, texts):
    expected = [library.encode(text).ids for text in texts]
    assert forgetful.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_other_tokenizers_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    actual = PieceTokenizer(word_tokenizer.to_str()).encode(
        pa.array(EDGE_CASE_TEXTS[1:])
    )
    assert actual.to_pylist() == [
        word_tokenizer.encode(text).ids for text in EDGE_CASE_TEXTS[1:]
    ]


def test_shards_can_be_read_sequentially_without_index(data_set):
    doc_ids = []
    for shard in sorted(data_set.glob("*.records")):
        content, offsets = shard.read_bytes(), [0]
        while (offset := offsets[-1]) < len(content):
            length, checksum, width, _, doc_id = struct.unpack_from(
                "<QIB?q", content, offset
            )
            crc = zlib.crc32(content[offset : offset + 8])
            assert (width, checksum) == (
                4,
                ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32,
            )
            doc_ids.append(doc_id)
            offsets.append(offset + length + 16)
        assert np.fromfile(shard.with_suffix(".index"), "<u8")[::2].tolist() == offsets
    assert doc_ids == list(range(60))


def test_shuffled_reads_are_deterministic_permutations(spark, data_set):
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, str(data_set), seed=seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert (
        shuffled
        == same_seed
        != other_seed
        != unshuffled
        == sorted(shuffled)
        == sorted(other_seed)
    )
    assert {row.token_ids[-1] for row in unshuffled} == {70_000}


def test_detects_truncation_or_corruption_at_any_byte():
    # The record is intentionally corrupted for this test.
    record = record_format.encode_record(5, np.arange(4, dtype="<u2"))
    for pos in range(len(record)):
        for corrupted in (
            record[:pos],
            record[:pos] + bytes([record[pos] ^ 1]) + record[pos + 1 :],
        ):
            with pytest.raises(record_format.CorruptRecordError):
                record_format.unframe(corrupted)


def test_truncated_shard_fails_read_and_is_not_overwritten(spark, data_set):
    # The shard is intentionally truncated for this test.
    shard = next(data_set.glob("*.records"))
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_records(spark, str(data_set)).collect()
    with pytest.raises(FileExistsError):
        write_records(
            documents(spark, []), str(data_set), tokenizer_file(BYTE_TOKENIZER), 2
        )


def test_only_successful_task_attempts_commit_output(tmp_path):
    def attempt_write(should_fail):
        with token_records._open_atomic_output(
            LocalFileSystem(), str(tmp_path / "part")
        ) as stream:
            stream.write(b"half")
            if should_fail:
                raise InterruptedError
            stream.write(b" and half")

    with mock.patch.object(
        TaskContext, "get", lambda: mock.Mock(taskAttemptId=lambda: 1)
    ):
        with pytest.raises(InterruptedError):
            attempt_write(should_fail=True)
        assert not list(tmp_path.iterdir())
        attempt_write(should_fail=False)
        attempt_write(should_fail=False)
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"half and half"]
