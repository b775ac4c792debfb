"""Executor-side embedding deduplication: index and search a single block of vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seqsieve.llm import ragged
from seqsieve.llm.groups import spanning_links
from seqsieve.llm.quantiser import ROWS_PER_BATCH, Quantiser, normalise_rows

NO_DENSE_CLUSTER = -1
MAX_DENSE_CLUSTERS = 64
MIN_DENSE_CLUSTER_SAMPLES = 8
QUERIES_PER_BATCH = 256
# Keeps pairs within a dense cluster above the similarity threshold despite rounding errors.
ANGLE_MARGIN = 1e-6

INDEX_COLUMNS = "home int, crowd int, codes binary, error float, probes array<int>"
SEARCH_RESULT_SCHEMA = "node bigint, parent bigint, links bigint"
_SEARCH_RESULT_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("node", "parent", "links")]
)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded float64 matrix of unit vectors, and each vector's original dimension."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values, lengths = ragged.from_lists(vectors)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return normalise_rows(matrix), lengths


@dataclass(frozen=True)
class DenseClusters:
    """Centroids of very large clusters of near-duplicates.

    Vectors within half the threshold angle of a centroid all match each other, so their pairs
    can be counted without being materialised.
    """

    centres: np.ndarray
    lengths: np.ndarray
    min_cosine: float

    @classmethod
    def find(
        cls, sample: np.ndarray, lengths: np.ndarray, threshold: float, size: float
    ) -> DenseClusters:
        """Find clusters with more than ``size`` members in a randomly ordered ``sample``."""
        centroids = []
        centroid_lengths = []
        is_unassigned = np.ones(len(sample), dtype=bool)
        size = max(size, MIN_DENSE_CLUSTER_SAMPLES)
        for start in range(0, min(len(sample), ROWS_PER_BATCH), MAX_DENSE_CLUSTERS):
            is_similar = (
                sample[start : start + MAX_DENSE_CLUSTERS] @ sample.T >= threshold
            )
            for seed_idx, is_neighbour in enumerate(is_similar, start):
                is_member = (
                    is_neighbour & is_unassigned & (lengths == lengths[seed_idx])
                )
                if is_member.sum() > size and len(centroids) < MAX_DENSE_CLUSTERS:
                    centroids.append(sample[is_member].mean(axis=0))
                    centroid_lengths.append(lengths[seed_idx])
                    is_unassigned &= ~is_member
        min_cosine = math.cos(math.acos(threshold) / 2 - ANGLE_MARGIN)
        unit_centroids = normalise_rows(np.reshape(centroids, (-1, sample.shape[1])))
        return cls(unit_centroids, np.array(centroid_lengths), min_cosine)

    def of(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the dense cluster id of each unit vector, or ``NO_DENSE_CLUSTER``."""
        is_member = (vectors @ self.centres.T >= self.min_cosine) & (
            lengths[:, None] == self.lengths
        )
        cluster_ids = np.where(
            is_member, np.arange(len(self.centres)), NO_DENSE_CLUSTER
        )
        return cluster_ids.max(axis=1, initial=NO_DENSE_CLUSTER).astype(np.int32)


@dataclass(frozen=True)
class VectorIndex:
    """A trained quantiser and its dense clusters, for vectors padded to ``width`` dimensions."""

    quantiser: Quantiser
    crowds: DenseClusters
    width: int
    threshold: float

    def add_columns(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append ``INDEX_COLUMNS`` to each batch.

        A vector never probes an inverted list with a lower id than its own, so no pair is
        compared twice.
        """
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                chunk = batch[start : start + ROWS_PER_BATCH]
                index_columns = self._index(*to_matrix(chunk["embedding"], self.width))
                yield pa.record_batch(
                    dict(zip(chunk.column_names, chunk.columns)) | index_columns
                )

    def search(self, members: pa.Table, queries: pa.Table) -> pa.Table:
        """Return rows of spanning links (``node, parent``) and of link counts (``node, links``)."""
        result_batches = (
            self._search(members, queries) if len(members) and len(queries) else []
        )
        return pa.Table.from_batches(result_batches, _SEARCH_RESULT_ARROW_SCHEMA)

    def _index(
        self, vectors: np.ndarray, lengths: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        vectors_f32 = vectors.astype(np.float32)
        assigned_lists = self.quantiser.homes(vectors_f32)
        codes, errors = self.quantiser.encode(vectors_f32, assigned_lists)
        rows, list_ids = self.quantiser.probes(vectors_f32)
        is_higher = list_ids > assigned_lists[rows]
        n_higher = np.bincount(rows[is_higher], minlength=len(vectors))
        probes = np.insert(
            list_ids[is_higher], ragged.offsets(n_higher)[:-1], assigned_lists
        )
        return {
            "home": assigned_lists.astype(np.int32),
            "crowd": self.crowds.of(vectors, lengths),
            "codes": ragged.to_binary(
                codes.ravel(), np.full(len(codes), codes.shape[1])
            ),
            "error": errors.astype(np.float32),
            "probes": ragged.to_lists(probes.astype(np.int32), n_higher + 1),
        }

    def _search(self, members: pa.Table, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        nodes = [side["node"].to_numpy() for side in (members, queries)]
        copies = [side["copies"].to_numpy() for side in (members, queries)]
        link_counts = [
            np.zeros(len(side), dtype=np.int64) for side in (members, queries)
        ]
        for member_idx, query_idx in self._pairs(members, queries):
            np.add.at(link_counts[0], member_idx, copies[1][query_idx])
            np.add.at(link_counts[1], query_idx, copies[0][member_idx])
            for link_batch in spanning_links(nodes[0][member_idx], nodes[1][query_idx]):
                yield link_batch.append_column(
                    "links", pa.nulls(len(link_batch), pa.int64())
                )
        for ids, counts in zip(nodes, link_counts, strict=True):
            count_batch = pa.record_batch(
                [ids, pa.nulls(len(ids), pa.int64()), counts],
                schema=_SEARCH_RESULT_ARROW_SCHEMA,
            )
            yield count_batch.filter(counts > 0)

    def _pairs(
        self, members: pa.Table, queries: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices of matching member and query pairs.

        Candidates come from table lookups on the quantised codes and are verified by exact cosine
        similarity.
        """
        list_id = members["list"][0].as_py()
        codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8)
        codes = codes.reshape(len(members), -1)
        errors = members["error"].to_numpy()
        member_vectors, member_lengths = to_matrix(members["embedding"], self.width)
        query_vectors, query_lengths = to_matrix(queries["embedding"], self.width)
        member_nodes = members["node"].to_numpy()
        query_nodes = queries["node"].to_numpy()
        is_cross_list = queries["home"].to_numpy() != list_id
        radius = math.sqrt(2 - 2 * self.threshold)

        for start in range(0, len(query_vectors), QUERIES_PER_BATCH):
            query_batch = query_vectors[start : start + QUERIES_PER_BATCH]
            is_candidate = self.quantiser.within(
                query_batch, list_id, codes, errors, radius
            )
            rows, columns = (np.flatnonzero(is_candidate.any(axis)) for axis in (1, 0))
            is_similar = member_vectors[rows] @ query_batch[columns].T >= self.threshold
            match_rows, match_columns = np.nonzero(
                is_candidate[np.ix_(rows, columns)] & is_similar
            )
            member_idx = rows[match_rows]
            query_idx = start + columns[match_columns]
            keep_mask = is_cross_list[query_idx] | (
                query_nodes[query_idx] < member_nodes[member_idx]
            )
            keep_mask &= query_lengths[query_idx] == member_lengths[member_idx]
            yield member_idx[keep_mask], query_idx[keep_mask]
