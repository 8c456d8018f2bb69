"""Viterbi segmentation over a double-array trie (Aoe, 1989; Kudo, 2018)."""

from collections import deque
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np

from reelrank.llm.kernels.ragged import Ragged

NO_PIECE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie rooted at node 0. ``c = base[n] + byte`` is a child of ``n`` if ``check[c] == n``."""

    base: np.ndarray
    check: np.ndarray
    pieces: np.ndarray

    @classmethod
    def build(cls, piece_ids: dict[bytes, int]) -> "DoubleArrayTrie":
        base, check, pieces = {}, {}, {}
        occupied = bytearray(b"\1" * 256 + b"\0" * 512)
        cursors = {}
        queue = deque([(0, 0, sorted(piece_ids))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                pieces[node], keys = piece_ids[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # Resume the free-slot search at the last slot found for the same number of children.
            min_byte, slot = min(children), occupied.index(
                0, cursors.get(len(children), 0)
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            base[node], cursors[len(children)] = slot - min_byte, slot
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(pieces, NO_PIECE))

    @cached_property
    def as_lists(self) -> tuple[list[int], list[int], list[int]]:
        return self.base.tolist(), self.check.tolist(), self.pieces.tolist()


class Lattice:
    """A Viterbi lattice holding the best path to each byte boundary in a batch of segments.

    Entry ``i`` of each array describes the last piece of the best path that ends after byte ``i``.
    An out-of-vocabulary character can be consumed as ``NO_PIECE`` with score ``unknown_score``.
    Ties are broken in favour of the longest last piece.
    """

    # Maximum segment length for vectorized decoding; longer segments are too rare to batch well.
    SHORT = 96

    def __init__(
        self, segments: Ragged, trie: DoubleArrayTrie, scores, unknown_score: float
    ):
        self.segments, self.trie = segments, trie
        self.scores = scores
        self.unknown_score = unknown_score
        data = segments.values
        self.char_widths = 1 + (data >= 0xC0) + (data >= 0xE0) + (data >= 0xF0)
        self.best = np.full(len(data), -np.inf)
        self.piece = np.full(len(data), NO_PIECE, np.int32)
        self.width = np.ones(len(data), np.int64)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, width and id of each piece on the best paths, in text order."""
        lengths = self.segments.lengths
        for row in np.flatnonzero(lengths > self.SHORT):
            self._fill_long(slice(self.segments.starts[row], self.segments.stops[row]))
        short_rows = np.flatnonzero(lengths <= self.SHORT)
        starts = self.segments.starts[short_rows]
        stops = self.segments.stops[short_rows]
        path_scores = np.zeros(len(short_rows))
        while len(starts):
            self._extend(starts, stops, path_scores)
            starts = starts + self.char_widths[starts]
            starts, stops = starts[starts < stops], stops[starts < stops]
            path_scores = self.best[starts - 1]

        is_piece_end = np.zeros(len(self.best), bool)
        ends = self.segments.stops - 1
        segment_starts = self.segments.starts
        while len(ends):
            is_piece_end[ends] = True
            ends = ends - self.width[ends]
            ends, segment_starts = (
                ends[ends >= segment_starts],
                segment_starts[ends >= segment_starts],
            )
        ends = np.flatnonzero(is_piece_end)
        return ends + 1 - self.width[ends], self.width[ends], self.piece[ends]

    def _offer(self, starts, ends, pieces, scores) -> None:
        improved = np.flatnonzero(scores > self.best[ends])
        ends = ends[improved]
        self.best[ends], self.piece[ends] = scores[improved], pieces[improved]
        self.width[ends] = ends + 1 - starts[improved]

    def _extend(
        self, starts: np.ndarray, stops: np.ndarray, path_scores: np.ndarray
    ) -> None:
        """Relax every lattice edge from ``starts``, which holds one position per active segment."""
        unknown_pieces = np.full(len(starts), NO_PIECE)
        ends = starts + self.char_widths[starts] - 1
        self._offer(starts, ends, unknown_pieces, path_scores + self.unknown_score)
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(active):
            children = self.trie.base.take(nodes) + self.segments.values[ends]
            has_child = self.trie.check.take(children) == nodes
            pieces = self.trie.pieces.take(children)
            matches = np.flatnonzero(has_child & (pieces != NO_PIECE))
            ids, rows = pieces[matches], active[matches]
            self._offer(
                starts[rows], ends[matches], ids, path_scores[rows] + self.scores[ids]
            )
            remaining = np.flatnonzero(has_child & (ends + 1 < stops[active]))
            active = active[remaining]
            nodes = children[remaining]
            ends = ends[remaining] + 1

    def _fill_long(self, segment: slice) -> None:
        base, check, piece_by_node = self.trie.as_lists
        data = self.segments.values[segment].tobytes()
        char_widths = self.char_widths[segment]
        entries = [(-np.inf, NO_PIECE, 1)] * len(data)
        start, path_score = 0, 0.0
        while start < len(data):
            node, width = 0, int(char_widths[start])
            if path_score + self.unknown_score > entries[start + width - 1][0]:
                entries[start + width - 1] = (
                    path_score + self.unknown_score,
                    NO_PIECE,
                    width,
                )
            for end in range(start, len(data)):
                parent, node = node, base[node] + data[end]
                if check[node] != parent:
                    break
                piece = piece_by_node[node]
                if (
                    piece != NO_PIECE
                    and path_score + self.scores[piece] > entries[end][0]
                ):
                    entries[end] = (
                        path_score + self.scores[piece],
                        piece,
                        end + 1 - start,
                    )
            start += width
            path_score = entries[start - 1][0]
        self.best[segment], self.piece[segment], self.width[segment] = zip(*entries)
