"""Vectorised normalisation of plain words: Latin-1 letters with an optional punctuation suffix.

Most words in Western-language text have this form. An uncased tokenizer applies so little
preprocessing to them that it can be done on entire columns at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqsieve.llm import ragged

LOWERCASE_LETTERS = "a-zß-öø-ÿ"
LETTER = f"[{LOWERCASE_LETTERS}A-ZÀ-ÖØ-Þ]"
PUNCTUATION = ".,;:!?"

_IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))


def fold(words: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Normalise and split ``words``, returning the flattened parts and the part count per word.

    Plain words are lower-cased, and a single trailing punctuation mark is split into a second
    part. Other words are unchanged.
    """
    is_plain = _matches_fully(words, f"{LETTER}+[{PUNCTUATION}]?")
    data, sizes = ragged.from_strings(pc.if_else(is_plain, pc.utf8_lower(words), words))
    plain_indices = np.flatnonzero(is_plain)
    punctuated_indices = plain_indices[
        _IS_PUNCTUATION[data[sizes.cumsum()[plain_indices] - 1]]
    ]
    n_parts = 1 + np.bincount(punctuated_indices, minlength=len(words))
    part_sizes = np.insert(sizes + 1 - n_parts, punctuated_indices + 1, 1)
    return ragged.to_binary(data, part_sizes).view(pa.string()), n_parts


def is_lowercase_word(words: pa.StringArray) -> np.ndarray:
    """Return a mask of the ``words`` that contain only lower-case Latin-1 letters."""
    return _matches_fully(words, f"[{LOWERCASE_LETTERS}]+")


def _matches_fully(words: pa.StringArray, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, f"^{pattern}$").to_numpy(
        zero_copy_only=False
    )
