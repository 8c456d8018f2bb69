"""Count the byte-pair encoding (BPE) tokens in each pre-token."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.kernels.ragged import Ragged

# Pre-tokens up to this length use the vectorized merge, which takes quadratic time in the length.
_SHORT_LENGTH_THRESHOLD = 48


@dataclass(frozen=True)
class MergeRules:
    """BPE rules by rank: rule ``i`` merges ``lefts[i]`` and ``rights[i]`` into ``results[i]``."""

    byte_tokens: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    results: np.ndarray

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        pairs = zip(self.lefts.tolist(), self.rights.tolist())
        return {pair: rank for rank, pair in enumerate(pairs)}

    def _ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return the merge rank of each adjacent pair, or the number of rules if none applies."""
        pairs = tokens[:, :-1] << 32 | tokens[:, 1:]
        ranks = pc.index_in(pairs.ravel(), pa.array(self.lefts << 32 | self.rights))
        return np.asarray(ranks.fill_null(len(self.results))).reshape(pairs.shape)

    def token_counts(self, pre_tokens: Ragged) -> np.ndarray:
        """Count each pre-token's tokens after all merges, applied by lowest rank, then leftmost."""
        lengths = pre_tokens.lengths
        counts = lengths.copy()
        for row in np.flatnonzero(lengths > _SHORT_LENGTH_THRESHOLD):
            counts[row] = self._count_long(self.byte_tokens[pre_tokens[row]].tolist())

        # A merge shortens a pre-token by one, so it joins the batch for the next smaller width.
        max_width = int(lengths[lengths <= _SHORT_LENGTH_THRESHOLD].max(initial=0))
        rows = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_bytes = pre_tokens.values[
                pre_tokens.starts[new_rows, None] + np.arange(width)
            ]
            rows = np.append(rows, new_rows)
            tokens = np.vstack([tokens, self.byte_tokens[new_bytes]])
            ranks = self._ranks(tokens)
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), pos]
            can_merge = min_ranks < len(self.results)
            rows = rows[can_merge]
            tokens = tokens[can_merge]
            pos = pos[can_merge]
            tokens = np.where(
                np.arange(width - 1) < pos[:, None], tokens[:, :-1], tokens[:, 1:]
            )
            tokens[np.arange(len(rows)), pos] = self.results[min_ranks[can_merge]]
            counts[rows] = width - 1
        return counts

    def _count_long(self, tokens: list[int | None]) -> int:
        """Count the BPE tokens in one pre-token of any length, using a heap over a linked list."""
        get_rank = self._rank_of_pair.get
        count = len(tokens)
        tokens = [None, *tokens, None]
        prev_pos = list(range(-1, count + 1))
        next_pos = list(range(1, count + 3))
        heap = []

        def push_candidate(pos: int) -> None:
            if (rank := get_rank((tokens[pos], tokens[next_pos[pos]]))) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, count):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) == rank:
                tokens[pos], tokens[right] = int(self.results[rank]), None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                count -= 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return count
