"""Binary format for a shard of token sequences: a record file and its offset index.

All numbers are little-endian. The record layout is::

    uint64  payload length
    uint32  masked CRC-32 of the eight length bytes
    payload: uint8 bytes per token id (2 or 4), uint8 has document id, int64 document id, token ids
    uint32  masked CRC-32 of the payload

Checksums are masked with a rotation and an offset, because a CRC is weak on data that contains its
own CRC. The index stores two uint64 values per record: its byte offset and the number of preceding
tokens. A final entry marks the end of the file.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
RECORD_HEADER = struct.Struct("<B?q")
INDEX_ENTRY = struct.Struct("<QQ")
MASK_OFFSET = 0xA282EAD8

_PAYLOAD_START = LENGTH.size + CHECKSUM.size


class CorruptRecordError(OSError):
    """Raised when a record fails length or checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return CHECKSUM.pack(((crc >> 15 | crc << 17) + MASK_OFFSET) & 0xFFFFFFFF)


def encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialise a token sequence as a record. ``ids`` must be unsigned and little-endian."""
    payload = (
        RECORD_HEADER.pack(ids.itemsize, doc_id is not None, doc_id or 0)
        + ids.tobytes()
    )
    length = LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record's length and checksums, and return its document id and token ids."""
    length = record[: LENGTH.size]
    payload = record[_PAYLOAD_START : -CHECKSUM.size]
    if record[LENGTH.size : _PAYLOAD_START] != masked_checksum(length):
        raise CorruptRecordError("the length of a record fails its checksum")
    if length != LENGTH.pack(len(payload)):
        raise CorruptRecordError("a record is cut short, or the index is wrong")
    if record[-CHECKSUM.size :] != masked_checksum(payload):
        raise CorruptRecordError("the payload of a record fails its checksum")
    width, has_id, doc_id = RECORD_HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=RECORD_HEADER.size
    )


def parse_index(index: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Parse an index file into byte offsets and token offsets."""
    entries = np.frombuffer(index, "<u8").astype(np.int64)
    return entries[0::2], entries[1::2]
