"""A lexicon mapping words to token ids, stored as a memory-mapped minimal acyclic transducer.

It is built in one pass over the sorted words, following Mihov and Maurel, "Direct Construction of
Minimal Acyclic Subsequential Transducers" (2000). Ids are emitted as soon as the prefix determines
them, which leaves trailing arcs without output and lets words share suffixes as well as prefixes.

The file contains little-endian 32-bit integers, in order: a header (``MAGIC``, start state, arc
count), the sorted arc keys (``state << 8 | byte``), target states, output offsets and token ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqsieve.llm import ragged

MAGIC = int.from_bytes(b"LEX1", "little")
NUMBER = np.dtype("<u4")
# Word terminator. This byte never occurs in valid UTF-8.
END = 0xFF
# Key of a sentinel arc that is never traversed and keeps binary search results in bounds.
LAST_KEY = 2**32 - 1
WORDS_PER_BATCH = 2**12

Arc = tuple[int, tuple[int, ...], int]


def compile_lexicon(words: pa.StringArray, ids: pa.ListArray) -> bytes:
    """Return a serialised lexicon mapping ``words``, which must be distinct, to their ``ids``."""
    builder = _LexiconBuilder()
    for word, output in _sorted_entries(words, ids):
        builder.add(word, tuple(output))
    return builder.finish()


class Lexicon:
    """A compiled, memory-mapped lexicon. Processes that open the same file share its pages."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, NUMBER, mode="r"))
        magic, self.start, n_arcs = data[:3].tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is not a lexicon")
        self.keys, self.targets, self.bounds, self.ids = np.split(
            data[3:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )

    def lookup(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the ``words`` found in the lexicon, and the token ids of those words.

        Traversal is vectorised, advancing all words by one byte per iteration.
        """
        labels, lengths = _append_terminators(words)
        visited_arcs = np.zeros(len(labels), dtype=np.int64)
        in_lexicon = np.zeros(len(words), dtype=bool)
        active_words = np.arange(len(words))
        positions = ragged.offsets(lengths)[:-1]
        states = np.full(len(words), self.start, dtype=NUMBER)
        while len(active_words):
            label = labels[positions]
            search_keys = states << 8 | label
            visited_arcs[positions] = arcs = np.searchsorted(self.keys, search_keys)
            has_arc = self.keys[arcs] == search_keys
            in_lexicon[active_words[has_arc & (label == END)]] = True
            can_advance = has_arc & (label != END)
            active_words = active_words[can_advance]
            positions = positions[can_advance] + 1
            states = self.targets[arcs[can_advance]]
        arcs = visited_arcs[np.repeat(in_lexicon, lengths)]
        starts = self.bounds[arcs].astype(np.int64)
        counts = self.bounds[arcs + 1] - starts
        ids = self.ids[ragged.concat_ranges(starts, counts)].astype(np.int32)
        return in_lexicon, ragged.to_lists(
            ids, ragged.sums(counts, lengths[in_lexicon])
        )


class _LexiconBuilder:
    """Incremental builder that keeps the last word's states mutable and deduplicates the rest."""

    def __init__(self) -> None:
        self.finished: dict[tuple[Arc, ...], int] = {}
        self.path: list[list[Arc]] = [[]]
        self.latest = b""

    def add(self, word: bytes, ids: tuple[int, ...]) -> None:
        prefix_length = len(commonprefix([self.latest, word]))
        self._finish_below(prefix_length)
        for depth in range(prefix_length):
            label, output, target = self.path[depth][-1]
            if output != ids[: len(output)]:
                common_output = tuple(commonprefix([output, ids]))
                residual, output = output[len(common_output) :], common_output
                self.path[depth][-1] = (label, common_output, target)
                self.path[depth + 1] = [
                    (byte, residual + suffix, state)
                    for byte, suffix, state in self.path[depth + 1]
                ]
            ids = ids[len(output) :]
        for label in word[prefix_length:]:
            self.path[-1].append((label, ids, 0))
            self.path.append([])
            ids = ()
        self.latest = word

    def finish(self) -> bytes:
        self._finish_below(0)
        start_state = self._number(self.path[0])
        if start_state >= LAST_KEY >> 8:
            raise ValueError("too many states for one lexicon")
        keys = [
            state << 8 | arc[0] for arcs, state in self.finished.items() for arc in arcs
        ]
        arcs = [*(arc for arcs in self.finished for arc in arcs), (END, (), 0)]
        sections: list[Iterable[int]] = [
            [MAGIC, start_state, len(arcs)],
            [*keys, LAST_KEY],
            (target for _, _, target in arcs),
            ragged.offsets(np.array([len(output) for _, output, _ in arcs])),
            (token for _, output, _ in arcs for token in output),
        ]
        return b"".join(np.fromiter(section, NUMBER).tobytes() for section in sections)

    def _finish_below(self, depth: int) -> None:
        while len(self.path) > depth + 1:
            target = self._number(self.path.pop())
            self.path[-1][-1] = (*self.path[-1][-1][:2], target)

    def _number(self, arcs: list[Arc]) -> int:
        return self.finished.setdefault(tuple(arcs), len(self.finished))


def _append_terminators(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    data, lengths = ragged.from_strings(words)
    return np.insert(data, ragged.offsets(lengths)[1:], END), lengths + 1


def _sorted_entries(
    words: pa.StringArray, ids: pa.ListArray
) -> Iterator[tuple[bytes, list[int]]]:
    terminated = ragged.to_binary(*_append_terminators(words))
    order = pc.sort_indices(terminated)
    for start in range(0, len(order), WORDS_PER_BATCH):
        batch = order[start : start + WORDS_PER_BATCH]
        yield from zip(
            terminated.take(batch).to_pylist(), ids.take(batch).to_pylist(), strict=True
        )
