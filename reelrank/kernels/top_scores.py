"""Top-k similarity search of a block of queries against a block of corpus vectors.

A float32 matrix product selects candidates. The few vectors within its rounding error of a query's
k-th highest score, or above it, are rescored in float64, so the result is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.vectors import COMPARISON_SCALE
from reelrank.kernels.arrays import (
    row_norms,
    positions_in_runs,
    row_dots,
    to_matrix,
    unnest,
)
from reelrank.kernels.memory import reuse_freed_arrays

_SCORES_PER_CHUNK = 1 << 19


class TopKSpec(NamedTuple):
    """Keep each query's top ``k`` matches, plus any within ``margin`` of the k-th score.

    With ``cosine``, the score is cosine similarity and a query does not match its own id.
    """

    k: int
    cosine: bool = False
    margin: float = 0.0


class CorpusGroup:
    """Corpus vectors that are ranked together, sorted by id and prepared for candidate search."""

    def __init__(self, corpus: pa.Table, spec: TopKSpec):
        self.goal = spec
        self.name = corpus["shelf"][0]
        self.ids = np.asarray(corpus["id"])
        self.vectors = to_matrix(corpus["features"])
        self.lengths = row_norms(self.vectors)
        size, dim = self.vectors.shape
        self.lanes = max(spec.k, int(np.sqrt(size * spec.k)))
        scale = self.lengths if spec.cosine else self.lengths.max() or 1.0
        self.screen = np.zeros(
            (dim + 1, -(-size // self.lanes) * self.lanes), np.float32
        )
        self.screen[:dim, :size] = self.vectors.T / scale
        # Only all-zero queries use this row: their scores all tie, so the lowest ids rank first.
        self.screen[dim, :size] = 0 if spec.margin else -np.arange(size)

    def columns_of(self, ids: pa.Array) -> np.ndarray:
        """Return each id's column index in this group, or -1 if it is absent."""
        return np.asarray(pc.index_in(ids, pa.array(self.ids)).fill_null(-1))

    def _shortlist(self, queries, norms, excluded_rows, excluded_cols, min_cosines):
        """Return the row and column indices of all top-k candidate pairs."""
        divisors = np.where(norms > 0, norms, 1.0)
        normalized = np.column_stack([queries / divisors[:, None], norms == 0]).astype(
            np.float32
        )
        approx_scores = normalized @ self.screen
        approx_scores[:, len(self.ids) :] = -np.inf
        present = excluded_cols >= 0
        approx_scores[excluded_rows[present], excluded_cols[present]] = -np.inf

        # The k-th highest per-lane maximum is a lower bound on the k-th highest score.
        approx_scores = approx_scores.reshape(len(queries), -1, self.lanes)
        lane_max = approx_scores.max(axis=1)
        tolerance = 4 * len(self.screen) * np.finfo(np.float32).eps
        tolerance += self.goal.margin / (divisors * (self.lengths.max() or 1.0))
        lower_bound = (
            np.partition(lane_max, -self.goal.k, axis=1)[:, -self.goal.k] - tolerance
        )
        if min_cosines is not None:
            lower_bound = np.fmax(lower_bound, min_cosines - tolerance)
        rows, lanes = np.nonzero(lane_max > lower_bound[:, None])
        hits, offsets = np.nonzero(
            approx_scores[rows, :, lanes] > lower_bound[rows, None]
        )
        return rows[hits], offsets * self.lanes + lanes[hits]

    def best(self, queries, excluded_rows, excluded_cols, min_cosines=None):
        """Return query rows, ranks, ids and scores of the matches, breaking ties by lowest id."""
        norms = row_norms(queries)
        rows, columns = self._shortlist(
            queries, norms, excluded_rows, excluded_cols, min_cosines
        )
        sort_key = scores = row_dots(queries[rows], self.vectors[columns]) + 0.0
        if self.goal.cosine:
            scores = scores / (norms[rows] * self.lengths[columns])
            sort_key = np.rint(scores * COMPARISON_SCALE)
        order = np.lexsort((columns, -sort_key, rows))
        rows = rows[order]
        columns = columns[order]
        scores = scores[order]
        ranks = positions_in_runs(rows).astype(np.int32) + 1
        keep = ranks <= self.goal.k
        if self.goal.margin:
            kth_scores = np.full(len(queries), np.inf)
            np.minimum.at(kth_scores, rows[keep], scores[keep])
            keep = scores >= kth_scores[rows] - self.goal.margin
        return rows[keep], ranks[keep], self.ids[columns[keep]], scores[keep]


def build_corpus_groups(corpus: pa.Table, spec: TopKSpec) -> list[CorpusGroup]:
    """Split a table of ``shelf, id, features`` into one group per ``shelf`` value."""
    corpus = corpus.sort_by([("shelf", "ascending"), ("id", "ascending")])
    sizes = np.asarray(pc.value_counts(corpus["shelf"]).field("counts"))
    starts = np.cumsum(sizes) - sizes
    return [
        CorpusGroup(corpus.slice(start, size), spec)
        for start, size in zip(starts, sizes)
    ]


def search_top_k(
    queries: pa.RecordBatch, groups: list[CorpusGroup]
) -> Iterator[pa.RecordBatch]:
    """Search every group for queries of ``id, features, barred``, excluding ids in ``barred``.

    A cosine search also drops matches that are clearly below a query's ``min_cosine``.
    """
    if not len(queries):
        return
    reuse_freed_arrays()
    ids = np.asarray(queries["id"])
    vectors = to_matrix(queries["features"])
    excluded_rows, excluded_ids = unnest(queries["barred"])
    cosines = (
        np.asarray(queries["min_cosine"])
        if "min_cosine" in queries.column_names
        else None
    )
    for group in groups:
        chunk_size = max(16, _SCORES_PER_CHUNK // len(group.ids))
        excluded_cols, results = group.columns_of(excluded_ids), []
        for start in range(0, len(ids), chunk_size):
            span = slice(*np.searchsorted(excluded_rows, [start, start + chunk_size]))
            chunk = vectors[start : start + chunk_size]
            cutoffs = None if cosines is None else cosines[start : start + chunk_size]
            rows, *hits = group.best(
                chunk, excluded_rows[span] - start, excluded_cols[span], cutoffs
            )
            results.append((ids[start + rows], *hits))
        columns = [np.concatenate(column) for column in zip(*results)]
        yield pa.record_batch(
            [pa.repeat(group.name, len(columns[0])), *columns],
            names=["shelf", "query_id", "rank", "match_id", "score"],
        )
