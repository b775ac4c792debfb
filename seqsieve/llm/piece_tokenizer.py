"""Cache a byte-level ``tokenizers`` model's output to avoid re-encoding repeated pieces of text."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seqsieve.llm import ragged
from seqsieve.llm.words import MAX_COUNTER_ENTRIES, StringCounter

PIECES_PER_STRING = 64
SPACE, LINE_FEED, STOP, COMMA = b" \n.,"


class PieceTokenizer:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The standard byte-level pre-tokenizer never merges a character with trailing whitespace, or a
    letter with punctuation. Texts are split into pieces at those boundaries, and the token ids of
    the most frequent pieces are cached. Other tokenizers fall back to encoding the full text.
    """

    def __init__(
        self, tokenizer_json: str, capacity: int = MAX_COUNTER_ENTRIES
    ) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.can_cut = _splits_at_white_space(json.loads(tokenizer_json))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.capacity = capacity
        self.pieces = StringCounter()
        self.ids = pa.array([], pa.list_(pa.int32()))

    @property
    def largest_id(self) -> int:
        return len(self.token_bytes) - 1

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self.can_cut:
            encoded = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encoded], self.ids.type)
        if len(self.ids) > self.capacity:
            most_frequent = np.argsort(-self.pieces.counts, kind="stable")[
                : self.capacity * 3 // 4
            ]
            self.pieces.retain(most_frequent)
            self.ids = self.ids.take(most_frequent)
        pieces, counts = _split_into_pieces(texts)
        cache_indices = self.pieces.add(pieces)
        new_ids = self._encode_pieces(self.pieces.values[len(self.ids) :])
        self.ids = pa.concat_arrays([self.ids, new_ids])
        return ragged.join_lists(self.ids.take(cache_indices), counts)

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode ``pieces`` in chunks, concatenating them only at safe split boundaries.

        Tokens cover the input byte for byte, so piece boundaries are recovered from token lengths.
        """
        data, sizes = ragged.from_strings(pieces)
        offsets = ragged.offsets(sizes)
        is_chunk_start = ~_split_boundary_mask(data)[offsets[:-1]]
        is_chunk_start[::PIECES_PER_STRING] = True
        encodings = (
            self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in _strings_from_offsets(
                data, offsets[:-1][is_chunk_start]
            ).to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_offsets = np.searchsorted(ragged.offsets(self.token_bytes[ids]), offsets)
        return ragged.to_lists(ids, np.diff(token_offsets))


def _split_into_pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened pieces and the piece count per text, without copying the text data."""
    data, sizes = ragged.from_strings(texts)
    offsets = ragged.offsets(sizes)
    is_start = _split_boundary_mask(data)
    is_start[offsets[:-1][sizes > 0]] = True
    starts = np.flatnonzero(is_start)
    return _strings_from_offsets(data, starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def _split_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which a new piece can start.

    These are spaces or line feeds after non-whitespace, and full stops or commas after a to z.
    """
    is_boundary = (data == SPACE) | (data == LINE_FEED)
    is_boundary[1:] &= data[:-1] > SPACE
    # Non-ASCII whitespace has UTF-8 lead byte C2 (two-byte sequences) or E1 to E3 (three-byte).
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    follows_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:] |= follows_letter & ((data[1:] == STOP) | (data[1:] == COMMA))
    return is_boundary


def _strings_from_offsets(data: np.ndarray, starts: np.ndarray) -> pa.StringArray:
    return ragged.to_binary(data, np.diff(starts, append=len(data))).view(pa.string())


def _splits_at_white_space(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    added_tokens_are_safe = all(
        all("!" <= char <= "~" and char not in ".," for char in token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in settings["added_tokens"]
    )
    unsupported = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported)
        and added_tokens_are_safe
    )
