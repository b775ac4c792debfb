"""A BPE vocabulary with end-of-word suffixes, for exact word encoding and token id decoding."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seqsieve.llm import plain_words, ragged
from seqsieve.llm.words import WordNormaliser, unfolded

# Code points from this value up represent special tokens. Byte-level pieces only use lower ones.
FIRST_SPECIAL = 0x200
MERGE_BATCH_BYTES = 2**18


class Vocabulary:
    """A BPE model loaded from a ``tokenizers`` JSON definition.

    It must be a byte-level BPE that drops whitespace, uses an end-of-word suffix and has no
    decoder. The tokenizer's own normaliser and pre-tokenizer are used, so Unicode handling matches.
    Plain words take a fast path if a test input shows that those steps only lowercase them and
    split off punctuation. Either way, ``fold`` returns parts that encode to the same ids as the
    original words.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _check_supported(config, tokenizer)
        self.normaliser = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        ids = tokenizer.get_vocab()
        suffix = config["model"]["end_of_word_suffix"]
        self.tokens = pa.array(
            [tokenizer.id_to_token(i) for i in range(max(ids.values()) + 1)]
        )

        specials = [token["content"] for token in config["added_tokens"]]
        specials.sort(key=len, reverse=True)
        self.specials = {
            token: chr(FIRST_SPECIAL + i) for i, token in enumerate(specials)
        }
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, specials)) or '(?!)'})"
        )
        self.inner_ids = np.zeros(FIRST_SPECIAL + len(specials), dtype=np.int32)
        self.final_ids = np.zeros_like(self.inner_ids)
        self.final_ids[FIRST_SPECIAL:] = [ids[token] for token in specials]
        for char in ByteLevel.alphabet():
            self.inner_ids[ord(char)] = ids[char]
            self.final_ids[ord(char)] = ids[char + suffix]

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        triples = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        left, right, self.merged_ids = (
            np.array(triples, dtype=np.int64).reshape(-1, 3).T
        )
        _check_merge_order(left, right, self.merged_ids, len(self.tokens))
        # Append a sentinel pair that never occurs; its rank means "no merge".
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self.no_merge = len(merges)
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]

        self.byte_letters = self._try_plain_words()
        self.fold: WordNormaliser = (
            unfolded if self.byte_letters is None else plain_words.fold
        )

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each raw word, which may contain uppercase and punctuation."""
        chunks = ragged.chunk_slices(
            pc.binary_length(words).to_numpy(), MERGE_BATCH_BYTES
        )
        encoded = [self._encode(words[chunk]) for chunk in chunks]
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def spell(self, batch: pa.ListArray) -> pa.StringArray:
        """Decode each id list to space-separated tokens, skipping null and unknown ids."""
        ids = batch.flatten().fill_null(-1).to_numpy()
        counts = batch.value_lengths().fill_null(0)
        known = (ids >= 0) & (ids < len(self.tokens))
        tokens = self.tokens.take(ids[known])
        return pc.binary_join(
            ragged.to_lists(tokens, ragged.sums(known, counts.to_numpy())), " "
        )

    def _try_plain_words(self) -> np.ndarray | None:
        """Return the byte-to-code-point table for the fast path, or None if it does not apply."""
        letters = "".join(re.findall(plain_words.LETTER, "".join(map(chr, range(256)))))
        lowered = letters.lower()
        [(piece, _)] = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(lowered)
        could_be_plain = re.compile(
            f"{plain_words.LETTER}*[{plain_words.PUNCTUATION}]?"
        ).fullmatch
        if any(map(could_be_plain, self.specials)) or any(
            list(self._pieces(letters + mark)) != [piece, mark]
            for mark in plain_words.PUNCTUATION
        ):
            return None
        byte_to_code_point = np.zeros(256, dtype=np.uint32)
        byte_to_code_point[list(lowered.encode())] = list(map(ord, piece))
        return byte_to_code_point

    def _encode(self, words: pa.StringArray) -> pa.ListArray:
        if self.byte_letters is None:
            return self._encode_by_rules(words)
        is_plain = plain_words.is_lowercase_word(words)
        data, lengths = ragged.from_strings(words.filter(is_plain))
        fast_ids = self._encode_pieces(self.byte_letters[data], lengths)
        return ragged.interleave(
            is_plain, fast_ids, self._encode_by_rules(words.filter(~is_plain))
        )

    def _encode_by_rules(self, words: pa.StringArray) -> pa.ListArray:
        pieces, offsets = [], [0]
        for word in words.to_pylist():
            pieces += self._pieces(word)
            offsets.append(len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        return ragged.join_lists(
            self._encode_pieces(code_points, lengths), np.diff(offsets)
        )

    def _encode_pieces(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        symbols = self.inner_ids[code_points]
        last_indices = ragged.offsets(lengths)[1:] - 1
        symbols[last_indices] = self.final_ids[code_points[last_indices]]
        keep_mask = self._merge(symbols, lengths)
        return ragged.to_lists(symbols[keep_mask], ragged.sums(keep_mask, lengths))

    def _pieces(self, word: str) -> Iterator[str]:
        for part in self.special_pattern.split(word):
            if part in self.specials:
                yield self.specials[part]
                continue
            normalised = (
                self.normaliser.normalize_str(part) if self.normaliser else part
            )
            for piece, _ in self.splitter.pre_tokenize_str(normalised):
                yield piece

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to ``symbols`` in place and return a mask of the positions to keep.

        Each iteration applies every unfinished piece's lowest-rank merge wherever it matches. No
        merge starts with an end-of-word symbol, so merges never cross piece boundaries.
        """
        keep_mask = np.ones(len(symbols), dtype=bool)
        positions = np.arange(len(symbols))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(positions):
            min_ranks = np.minimum.reduceat(ranks, ragged.offsets(lengths)[:-1])
            can_merge = min_ranks != self.no_merge
            is_active = np.repeat(can_merge, lengths)
            merge_indices = _drop_overlapping_positions(
                np.flatnonzero(is_active & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[positions[merge_indices]] = self.merged_ids[ranks[merge_indices]]
            keep_mask[positions[merge_indices + 1]] = is_active[merge_indices + 1] = (
                False
            )
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            lengths = ragged.sums(is_active, lengths)[can_merge]
            positions = positions[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)
            next_positions = positions.take(stale + 1, mode="wrap")
            ranks[stale] = self._rank(
                symbols[positions[stale]], symbols[next_positions]
            )
        return keep_mask

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], self.no_merge
        )


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so ``aaa`` merges to ``aa a``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _check_supported(config: dict, tokenizer: Tokenizer) -> None:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    pieces = (
        tokenizer.pre_tokenizer.pre_tokenize_str(" a \né")
        if tokenizer.pre_tokenizer
        else []
    )
    if (
        not model.get("end_of_word_suffix")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or config["decoder"]
        or [len(piece) for piece, _ in pieces] != [1, 2]
    ):
        raise ValueError(
            "expected a plain byte-level BPE with word-end marks and no decoder"
        )


def _check_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, size: int
) -> None:
    """Check that no merge enables an earlier one, which would make vectorised merging inexact."""
    ranks = np.arange(len(merged))
    creation_ranks = np.full(size, -1)
    creation_ranks[merged] = ranks
    if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
        raise ValueError("a merge is ranked before one that makes its parts")
