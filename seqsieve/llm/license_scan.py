"""Detect licence notices with an exact set-similarity join between text blocks and templates.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lower-cased. Tokens
are word bigrams, which avoids false positives from common words that merely occur close together.
A block matches a template if it contains at least a ``threshold`` fraction of the template's
tokens. Blocks are sliding windows with 50% overlap, so a notice is fully contained in one of them
regardless of line breaks.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Tokens are ordered by ascending document frequency. A candidate pair must pass the length, prefix
and positional filters, none of which causes false negatives, before its overlap is computed.

Null text is treated as empty and has no labels. Each input row produces one output row, regardless
of its id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from seqsieve.llm import ragged
from seqsieve.llm.license_templates import PHRASES, TEMPLATES
from seqsieve.llm.texts import map_texts, materialise_scan
from seqsieve.llm.words import split_words

LabelledTexts = Sequence[tuple[str, str]]

MIN_STRIDE = 16
# Pad the stride to allow for words inserted into a notice, such as names and years.
STRIDE_PER_WORD = 1.5

_NORMALISED_BYTES = np.array(
    [
        bytes([b]).lower()[0] if b > 0x7F or chr(b).isalnum() else ord(" ")
        for b in range(256)
    ],
    dtype=np.uint8,
)
_SCAN_SCHEMA = (
    "n_words bigint, places array<struct<start bigint, phrase int>>, tokens array<int>, "
    "blocks array<struct<stride int, start bigint, tokens array<int>>>"
)
_POSTINGS_SCHEMA = (
    "stride int, token int, place int, label string, template array<int>, needed int"
)


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``places``, ``matches`` and ``labels`` for each document.

    ``places`` lists exact phrase matches and ``matches`` lists template matches. Both have a
    ``start`` (word offset) and a ``label``; template matches also have a ``containment`` score.
    ``labels`` combines the labels of both, excluding template matches subsumed by another: the
    "CC BY-NC" template adds no label inside "CC BY-NC-SA". The templates must fit in memory.
    """
    catalogue = LicenseCatalogue(templates, phrases, threshold)
    scanned = materialise_scan(docs, map_texts(docs, catalogue.scan, _SCAN_SCHEMA))

    phrase_labels = lit([label for label, _ in phrases]).cast("array<string>")
    phrase_matches = transform(
        "places",
        lambda hit: struct(
            hit.start.alias("start"), phrase_labels[hit.phrase].alias("label")
        ),
    )
    results = scanned.join(
        _matches(scanned, catalogue).hint("merge"), "row", "left"
    ).withColumns(
        {"places": sort_array(phrase_matches), "matches": coalesce("matches", array())}
    )
    labels = array_union("places.label", _maximal_match_kinds(col("matches"))["label"])
    return results.select(
        "doc_id",
        "n_words",
        "places",
        transform("matches", lambda match: match.dropFields("shared")).alias("matches"),
        sort_array(labels).alias("labels"),
    )


def _matches(scanned: DataFrame, catalogue: LicenseCatalogue) -> DataFrame:
    """Return the block-template pairs that meet the threshold, grouped by ``row``."""
    # Collects at most one row per template token; other tokens cannot contribute to an overlap.
    frequencies = dict(
        scanned.select(explode("tokens")).groupBy("col").count().collect()
    )
    by_frequency = sorted(
        range(len(catalogue.pairs)), key=lambda token: frequencies.get(token, 0)
    )
    ranks = np.argsort(by_frequency).astype(np.int32)
    postings = scanned.sparkSession.createDataFrame(
        catalogue.prefix_postings(ranks), _POSTINGS_SCHEMA
    )

    ranked_tokens = sort_array(transform("tokens", lambda token: lit(ranks)[token]))
    blocks = scanned.select("row", inline("blocks")).withColumn("block", ranked_tokens)
    probes = blocks.select("*", posexplode("block").alias("block_place", "token"))
    block_size = size("block")
    template_size = size("template")
    min_overlap = col("needed")
    # Positional filter: bound the overlap by the tokens remaining from the first shared token.
    # This also applies the prefix filter on the block side.
    max_overlap = least(block_size - col("block_place"), template_size - col("place"))
    candidates = (
        probes.join(broadcast(postings), ["stride", "token"])
        .filter(block_size >= min_overlap)
        .filter(max_overlap >= min_overlap)
        .withColumn("shared", array_intersect("block", "template"))
    )
    # Keep each pair only at its first shared token to avoid a deduplication shuffle.
    is_first_shared = get("shared", 0) == col("token")
    verified = candidates.filter((size("shared") >= min_overlap) & is_first_shared)
    containment = (size("shared") / template_size).alias("containment")
    match = struct("start", "label", containment, "shared")
    return verified.groupBy("row").agg(sort_array(collect_list(match)).alias("matches"))


def _maximal_match_kinds(matches: Column) -> Column:
    """Deduplicate matches, ignoring ``start``, and drop those subsumed by another.

    A match is subsumed if its shared tokens are a proper subset of another match's.
    """
    distinct = array_distinct(
        transform(matches, lambda match: match.dropFields("start"))
    )

    def subsumes(other: Column, match: Column) -> Column:
        is_subset = size(array_except(match.shared, other.shared)) == 0
        return is_subset & (size(other.shared) > size(match.shared))

    def drop_subsumed(items: Column) -> Column:
        return F.filter(
            items, lambda match: ~exists(items, lambda other: subsumes(other, match))
        )

    # Bind the distinct matches to a lambda variable so they are evaluated only once per row.
    return transform(array(distinct), drop_subsumed)[0]


class LicenseCatalogue:
    """Dictionary-encodes templates and phrases, and scans texts against that vocabulary."""

    def __init__(
        self, templates: LabelledTexts, phrases: LabelledTexts, threshold: float
    ) -> None:
        words, counts = _split_normalised_words(
            pa.array([text for _, text in (*templates, *phrases)], pa.string())
        )
        if not templates or counts.min() < 2 or not 0 < threshold <= 1:
            raise ValueError(
                "give templates of two words or more, and a threshold in (0, 1]"
            )
        encoded = words.dictionary_encode()
        self.words = encoded.dictionary
        word_ids = np.split(
            encoded.indices.to_numpy().astype(np.int64), counts.cumsum()[:-1]
        )
        template_word_ids = word_ids[: len(templates)]
        self.phrases = word_ids[len(templates) :]
        bigrams = [np.unique(ids[:-1] << 32 | ids[1:]) for ids in template_word_ids]
        self.pairs = np.unique(np.concatenate(bigrams))
        self.labels = [label for label, _ in templates]
        self.tokens = [np.searchsorted(self.pairs, keys) for keys in bigrams]
        self.needed = np.array(
            [math.ceil(round(threshold * len(keys), 9)) for keys in bigrams]
        )
        self.strides = np.array([stride_for(len(ids)) for ids in template_word_ids])

    def prefix_postings(self, ranks: np.ndarray) -> pa.Table:
        """Build an inverted index of each template's prefix (its rarest tokens).

        The prefix is long enough that any matching block must contain one of its tokens.
        """
        postings = []
        templates = zip(
            self.labels, self.tokens, self.needed, self.strides, strict=True
        )
        for label, tokens, min_overlap, stride in templates:
            template = np.sort(ranks[tokens])
            template_fields = {
                "label": label,
                "template": template,
                "needed": min_overlap,
            }
            for pos, token in enumerate(template[: len(template) - min_overlap + 1]):
                postings.append(
                    {"stride": stride, "token": token, "place": pos} | template_fields
                )
        return pa.Table.from_pylist(postings)

    def scan(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the word count, phrase matches, distinct tokens and blocks of each text."""
        words, n_words = _split_normalised_words(texts)
        ids = pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        # Append an out-of-vocabulary sentinel so phrases and bigrams cannot span two texts.
        ids = np.insert(ids, n_words.cumsum(), -1)
        rows = ragged.parent_indices(n_words + 1)
        starts = ragged.concat_ranges(np.zeros_like(n_words), n_words + 1)

        idx = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        bigrams = ids[idx] << 32 | ids[idx + 1]
        is_token = np.isin(bigrams, self.pairs)
        idx, tokens = idx[is_token], np.searchsorted(self.pairs, bigrams[is_token])
        row_tokens = np.unique(rows[idx] << 32 | tokens)
        blocks = [
            self._blocks(rows[idx], starts[idx], tokens, n)
            for n in np.unique(self.strides)
        ]
        return ragged.to_structs(
            n_words=n_words,
            places=_group_by_text(self._places(ids, rows, starts), len(texts)),
            tokens=ragged.to_lists(
                row_tokens.astype(np.int32),
                np.bincount(row_tokens >> 32, minlength=len(texts)),
            ),
            blocks=_group_by_text(pa.concat_batches(blocks), len(texts)),
        )

    def _places(
        self, word_ids: np.ndarray, rows: np.ndarray, starts: np.ndarray
    ) -> pa.RecordBatch:
        hits = []
        for phrase in self.phrases:
            idx = np.flatnonzero(word_ids == phrase[0])
            for offset, word_id in enumerate(phrase[1:], start=1):
                idx = idx[word_ids[idx + offset] == word_id]
            hits.append(idx)
        idx = np.concatenate([np.zeros(0, dtype=np.int64), *hits])
        phrase = ragged.parent_indices(np.fromiter(map(len, hits), np.int64)).astype(
            np.int32
        )
        return pa.record_batch(
            {"row": rows[idx], "start": starts[idx], "phrase": phrase}
        )

    def _blocks(
        self, rows: np.ndarray, starts: np.ndarray, tokens: np.ndarray, stride: int
    ) -> pa.RecordBatch:
        """Return two-stride windows that pass the length filter for a template with this stride."""
        template_ids = np.flatnonzero(self.strides == stride)
        is_used = np.isin(
            tokens, np.concatenate([self.tokens[i] for i in template_ids])
        )
        rows = rows[is_used]
        windows = starts[is_used] // stride
        tokens = tokens[is_used]
        block_keys = np.concatenate(
            [rows << 32 | windows, rows << 32 | np.maximum(windows - 1, 0)]
        )
        blocks, block_indices = np.unique(block_keys, return_inverse=True)
        block_tokens = np.unique(block_indices << 32 | np.tile(tokens, 2))
        sizes = np.bincount(block_tokens >> 32, minlength=len(blocks))
        columns = {
            "row": blocks >> 32,
            "stride": np.full(len(blocks), stride, dtype=np.int32),
            "start": (blocks & 0xFFFFFFFF) * stride,
            "tokens": ragged.to_lists(block_tokens.astype(np.int32), sizes),
        }
        return pa.record_batch(columns).filter(sizes >= self.needed[template_ids].min())


def stride_for(template_words: int) -> int:
    """Return the block stride, in words, for a template of the given length."""
    stride = MIN_STRIDE
    while stride < STRIDE_PER_WORD * template_words:
        stride *= 4
    return stride


def _split_normalised_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    data, sizes = ragged.from_strings(texts)
    return split_words(
        ragged.to_binary(_NORMALISED_BYTES[data], sizes).view(pa.string())
    )


def _group_by_text(batch: pa.RecordBatch, n_texts: int) -> pa.ListArray:
    counts = np.bincount(batch["row"].to_numpy(), minlength=n_texts)
    return ragged.to_lists(
        batch.sort_by("row").drop_columns("row").to_struct_array(), counts
    )
