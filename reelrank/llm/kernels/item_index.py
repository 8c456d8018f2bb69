"""An index for finding fuzzy matches of benchmark items in a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.llm.kernels.hashing import mix64, hash_rows
from reelrank.llm.kernels.ragged import (
    Ragged,
    merge_ranges,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from reelrank.llm.kernels.random_walks import (
    Walks,
    find_best_fuzzy_match,
    extract_windows,
)
from reelrank.llm.kernels.words import split_normalized_words

# Each item uses the largest window width that does not exceed its length.
_WINDOW_WIDTHS = np.array([1, 2, 3, 4, 6, 8, 11, 14, 18, 24, 32, 42, 54])

# Random walks rarely realign after many edits, so longer items are indexed in equal-sized pieces.
# At least one piece has no more than its proportional share of the edits.
_MAX_PIECE_LENGTH = 64

_WALKS_PER_ROUND = 8
_MAX_ROUNDS = 256
_RECALL_TRIALS = 400
_WINDOWS_PER_BATCH = 2_048


def hash_words(texts: pa.Array) -> Ragged:
    """Return non-zero hashes of each text's words, ignoring case and punctuation."""
    words = split_normalized_words(texts)
    return words.by_text(hash_rows(words.spellings) | np.uint64(1))


def _allowed_edits(lengths: np.ndarray, max_edit_ratio: float) -> np.ndarray:
    return (lengths * max_edit_ratio + 1e-9).astype(np.int64)


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    return mix64(symbols * np.uint64(3) + np.roll(symbols, -1))


@dataclass(frozen=True)
class _Presence:
    """A single-hash Bloom filter: false positives are possible, false negatives are not."""

    slots: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "_Presence":
        bloom_filter = cls(np.zeros(16 << len(hashes).bit_length(), bool))
        bloom_filter.slots[bloom_filter._slot(hashes)] = True
        return bloom_filter

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - len(self.slots).bit_length())).view(np.int64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self.slots.take(self._slot(hashes))


def _apply_random_edits(
    pieces: Ragged, max_edit_ratio: float, rng: np.random.Generator
) -> Ragged:
    """Apply the maximum allowed number of random edits to each piece and pad it with random words."""
    edited_pieces = []
    for row, n_edits in enumerate(
        _allowed_edits(pieces.lengths, max_edit_ratio).tolist()
    ):
        words = pieces[row].tolist()
        random_words = rng.integers(1, 2**64, 3 * n_edits, np.uint64).tolist()
        for index in sorted(
            rng.choice(len(words), n_edits, replace=False), reverse=True
        ):
            new_word = random_words.pop()
            words[index : index + 1] = [[], [new_word], [new_word, words[index]]][
                rng.integers(3)
            ]
        edited_pieces.append(
            np.array(random_words[:n_edits] + words + random_words[n_edits:], np.uint64)
        )
    return Ragged(
        np.concatenate(edited_pieces),
        lengths_to_offsets([len(piece) for piece in edited_pieces]),
    )


def _calibrate_walks(
    pieces: Ragged, width: int, max_edit_ratio: float, n_sampled: int, recall: float
) -> list[Walks]:
    """Add random-walk embeddings until they reach the target recall on maximally edited pieces."""
    rng = np.random.default_rng(width)
    originals = pieces.take(rng.integers(len(pieces), size=_RECALL_TRIALS))
    edited_pieces = _apply_random_edits(originals, max_edit_ratio, rng)
    n_starts = np.minimum(
        2 * _allowed_edits(originals.lengths, max_edit_ratio) + 1, edited_pieces.lengths
    )
    rounds, missed = [], np.arange(_RECALL_TRIALS)
    while len(missed) > (1 - recall) * _RECALL_TRIALS:
        if len(rounds) == _MAX_ROUNDS:
            raise ValueError(
                "The recall is out of reach; allow fewer edits or sample less."
            )
        rounds.append(walks := Walks.draw(width, _WALKS_PER_ROUND, n_sampled, rng))
        original_keys = walks.keys(
            extract_windows(originals, originals.starts[missed], width)
        )
        starts = concat_ranges(edited_pieces.starts[missed], n_starts[missed])
        edited_keys = walks.keys(extract_windows(edited_pieces, starts, width))
        collides = (
            np.repeat(original_keys, n_starts[missed], axis=1) == edited_keys
        ).any(axis=0)
        missed = np.setdiff1d(missed, np.repeat(missed, n_starts[missed])[collides])
    return rounds


@dataclass(frozen=True)
class _WindowIndex:
    """A sorted key index over all pieces that use the same window width."""

    width: int
    rounds: list[Walks]
    keys: np.ndarray
    pieces: np.ndarray
    presence: _Presence
    lengths: np.ndarray
    pairs_needed: np.ndarray

    def starts_worth_embedding(
        self, cumulative_hits: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return the window starts that pass the bigram count filter.

        An edit breaks at most two bigrams, so a match retains most of its item's bigrams.
        """
        max_bigrams = self.lengths.max() - 1
        n_hits = (
            cumulative_hits[max_bigrams : max_bigrams + n_words]
            - cumulative_hits[:n_words]
        )
        starts = np.flatnonzero(n_hits >= self.pairs_needed.min())
        n_hits = (
            cumulative_hits[starts[:, None] + self.lengths - 1]
            - cumulative_hits[starts, None]
        )
        return starts[(n_hits >= self.pairs_needed).any(axis=1)]

    def collisions(self, texts: Ragged, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the distinct (piece, window start) pairs that share a key, one pair per column."""
        for batch_offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch_starts = starts[batch_offset : batch_offset + _WINDOWS_PER_BATCH]
            windows = extract_windows(texts, batch_starts, self.width)
            keys = np.concatenate(
                [walks.keys(windows) for walks in self.rounds]
            ).ravel()
            candidates = np.flatnonzero(self.presence.may_hold(keys))
            low, high = (
                self.keys.searchsorted(keys[candidates], side)
                for side in ("left", "right")
            )
            pieces = self.pieces[concat_ranges(low, high - low)]
            window_ids = candidates % len(batch_starts)
            pairs = np.unique(
                pieces * len(batch_starts) + np.repeat(window_ids, high - low)
            )
            yield np.stack(
                [pairs // len(batch_starts), batch_starts[pairs % len(batch_starts)]]
            )


class ItemIndex:
    def __init__(
        self, items: Ragged, max_edit_ratio: float, n_sampled: int, recall: float
    ):
        self.items = items
        self.allowed_edits = _allowed_edits(items.lengths, max_edit_ratio)
        self.known_pairs = _Presence.of(_hash_bigrams(items.values))
        lengths = items.lengths[items.rows()]
        n_pieces = -(-lengths // _MAX_PIECE_LENGTH)
        self.pieces, _ = items.cut(
            mark_run_starts(items.places() * n_pieces // lengths)
        )

        self.tables = []
        widths = _WINDOW_WIDTHS[
            np.searchsorted(_WINDOW_WIDTHS, self.pieces.lengths, side="right") - 1
        ]
        for width in np.unique(widths).tolist():
            piece_ids = np.flatnonzero(widths == width)
            pieces = self.pieces.take(piece_ids)
            rounds = _calibrate_walks(pieces, width, max_edit_ratio, n_sampled, recall)
            windows = extract_windows(pieces, pieces.starts, width)
            keys = np.concatenate([walks.keys(windows) for walks in rounds]).ravel()
            order = np.argsort(keys)
            lengths = np.unique(pieces.lengths)
            table = _WindowIndex(
                width=width,
                rounds=rounds,
                keys=keys[order],
                pieces=piece_ids[order % len(piece_ids)],
                presence=_Presence.of(keys),
                lengths=lengths,
                pairs_needed=lengths - 1 - 2 * _allowed_edits(lengths, max_edit_ratio),
            )
            self.tables.append(table)

    def _candidates(self, texts: Ragged) -> np.ndarray:
        """Return sorted, distinct (text, item, estimated start) candidates, one per column."""
        bigram_hits = self.known_pairs.may_hold(
            _hash_bigrams(texts.values)
        ) & texts.has_room(2)
        cumulative_hits = np.cumsum(
            np.pad(bigram_hits, (1, _MAX_PIECE_LENGTH)), dtype=np.int32
        )
        collisions = [np.empty((2, 0), np.int64)]
        for table in self.tables:
            collisions += table.collisions(
                texts, table.starts_worth_embedding(cumulative_hits, len(bigram_hits))
            )
        pieces, starts = np.hstack(collisions)
        rows = texts.row_of(starts)
        items = self.items.row_of(self.pieces.starts[pieces])
        piece_offsets = self.pieces.starts[pieces] - self.items.starts[items]
        return np.unique(
            np.stack([rows, items, starts - texts.starts[rows] - piece_offsets]), axis=1
        )

    def occurrences(self, texts: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text row, item row, edit distance, match end) for each item found in a text."""
        rows, items, starts = self._candidates(texts)
        run_starts = np.flatnonzero(mark_run_starts(rows, items))
        for row, item, approx_starts in zip(
            rows[run_starts], items[run_starts], np.split(starts, run_starts[1:])
        ):
            pattern, max_edits = self.items[item].tolist(), self.allowed_edits[item]
            # Walks can realign across a larger shift than the edits alone would cause.
            margin = len(pattern) + max_edits
            regions = merge_ranges(
                np.maximum(approx_starts - margin, 0),
                approx_starts + len(pattern) + margin,
            )
            matches = [
                (*find_best_fuzzy_match(pattern, texts[row][low:high].tolist()), low)
                for low, high in zip(*regions)
            ]
            distance, stop = min(
                (distance, low + stop) for distance, stop, low in matches
            )
            if distance <= max_edits:
                yield row, item, distance, stop
