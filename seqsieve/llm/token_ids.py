"""Shared helpers for token operators: tokenizer path resolution and the two token id layouts."""

from __future__ import annotations

import os
from enum import Enum
from pathlib import Path

import pyarrow as pa

from seqsieve.llm import ragged

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; executors receive its contents by broadcast.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return Path(directory, name)


class IdLayout(Enum):
    """SQL type of a token id column: an array, or packed little-endian unsigned 32-bit integers."""

    LIST = "array<int>"
    PACKED = "binary"

    def column(self, id_lists: pa.ListArray) -> pa.Array:
        """Convert lists of token ids to this layout."""
        if self is IdLayout.LIST:
            return id_lists
        ids, counts = ragged.from_lists(id_lists)
        return ragged.to_binary(ids.astype("<u4"), counts)
