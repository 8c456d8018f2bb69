"""A winnowing prefilter that drops positions whose window is guaranteed to be unique.

A window's anchor is its fixed-length substring with the minimum hash. Equal windows have equal
anchors, so a window with a unique anchor cannot have a duplicate
(Schleimer et al., "Winnowing: local algorithms for document fingerprinting", 2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import positions_in_runs
from reelrank.llm.kernels import parcels
from reelrank.llm.kernels.hashing import hash_ngrams
from reelrank.llm.kernels.ragged import (
    Ragged,
    merge_ranges,
    mark_run_starts,
    get_row_sizes,
    slice_by_size,
)

SEGMENT_SCHEMA = (
    "doc_order bigint, text_key bigint, start bigint, position bigint, size bigint, data binary, "
    "signature bigint"
)

_ANCHOR_DTYPE = np.dtype([("hash", "<u8"), ("text_key", "<i8"), ("offset", "<i4")])
_LOCATION_DTYPE = np.dtype(
    [("text_key", "<i8"), ("offset", "<i4"), ("signature", "<u4")]
)
_HASH_BATCH_SIZE = 1 << 16

# Sender tags: anchors that still need a duplicate check, and anchors already known to repeat.
_OPEN, _RECURRING = 0, 1


def _sliding_extremum(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def _find_repeated_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors sorted by hash and a mask of those that share a hash.

    Adjacent identical records, which come from copies of the same text, are deduplicated.
    """
    anchors = anchors.take(np.argsort(anchors["hash"]))
    anchors = anchors.compress(
        mark_run_starts(*(anchors[field] for field in _ANCHOR_DTYPE.names))
    )
    is_run_start = mark_run_starts(anchors["hash"])
    return anchors, ~(is_run_start & np.roll(is_run_start, -1))


@dataclass(frozen=True)
class WinnowingFilter:
    """Finds text segments that may contain a duplicate substring of ``window`` bytes."""

    window: int
    n_buckets: int
    stretch_windows: int

    @property
    def anchor_bytes(self) -> int:
        return max(1, 2 * self.window // 5)

    @property
    def slack(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.window - self.anchor_bytes

    def _anchors(self, batch: pa.RecordBatch) -> np.ndarray:
        texts = Ragged.from_binary(batch["text"])
        hashes = hash_ngrams(texts.values, self.anchor_bytes)
        hashes32 = hashes.astype(np.uint32)
        minima = np.pad(
            _sliding_extremum(np.minimum, hashes32, self.slack + 1), self.slack
        )
        is_window_min = hashes32 == _sliding_extremum(
            np.maximum, minima, self.slack + 1
        )
        positions = np.flatnonzero(is_window_min & texts.has_room(self.anchor_bytes))
        rows = texts.row_of(positions)
        keys = np.asarray(batch["text_key"])[rows]
        return parcels.build_records(
            _ANCHOR_DTYPE, hashes[positions], keys, positions - texts.starts[rows]
        )

    def send_anchors(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield anchors packed by shuffle bucket. Texts must be at least one window long.

        Two anchors are enough to show that a hash repeats, so only two per hash and batch are
        partitioned by hash. The rest are spread across buckets to avoid skew when a passage
        appears in every document.
        """
        chunks = slice_by_size(get_row_sizes(batch["text"]), _HASH_BATCH_SIZE)
        anchors, _ = _find_repeated_anchors(
            np.concatenate([self._anchors(batch[chunk]) for chunk in chunks])
        )
        is_overflow = positions_in_runs(anchors["hash"]) >= 2
        candidates = anchors.compress(~is_overflow)
        overflow = anchors.compress(is_overflow)
        yield parcels.pack_records(
            candidates, (candidates["hash"] >> 32) % self.n_buckets, _OPEN
        )
        overflow_buckets = (overflow["text_key"] ^ overflow["offset"]) % self.n_buckets
        yield parcels.pack_records(overflow, overflow_buckets, _RECURRING)

    def recurring_anchors(self, bucket: pa.Table) -> pa.Table:
        anchors, tags = parcels.unpack_records(bucket, _ANCHOR_DTYPE)
        candidates, is_repeated = _find_repeated_anchors(
            anchors.compress(tags == _OPEN)
        )
        repeated = np.concatenate(
            [candidates.compress(is_repeated), anchors.compress(tags != _OPEN)]
        )
        locations = parcels.build_records(
            _LOCATION_DTYPE,
            repeated["text_key"],
            repeated["offset"],
            repeated["hash"] >> 32,
        )
        return pa.table(
            parcels.pack_records(locations, repeated["text_key"] % self.n_buckets)
        )

    def anchors_by_text(self, bucket: pa.Table) -> pa.Table:
        """Return one row per ``text_key``, with its repeated ``anchors`` as packed records."""
        locations, _ = parcels.unpack_records(bucket, _LOCATION_DTYPE)
        locations = locations.take(np.argsort(locations["text_key"]))
        starts = np.flatnonzero(mark_run_starts(locations["text_key"]))
        packed = locations["offset"].astype(np.int64) << 32 | locations["signature"]
        anchors = Ragged(packed, np.append(starts, len(locations))).to_binary()
        return pa.table({"text_key": locations["text_key"][starts], "anchors": anchors})

    def _stretches_of(
        self, anchors: np.ndarray, length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each segment's start, size and signature. A window is in at most one segment."""
        offsets, signatures = np.divmod(np.sort(anchors), 1 << 32)
        ranges = np.maximum(offsets - self.slack, 0), np.minimum(
            offsets + self.window, length
        )
        lows, highs = merge_ranges(*ranges)
        # As in MinHash, segments that share most anchors usually share the minimum signature.
        min_signatures = np.minimum.reduceat(signatures, np.searchsorted(offsets, lows))
        for low, high, signature in zip(
            lows.tolist(), highs.tolist(), min_signatures.tolist()
        ):
            for start in range(low, high - self.window + 1, self.stretch_windows):
                yield start, min(
                    self.stretch_windows + self.window - 1, high - start
                ), signature

    def cut_stretches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Extract the segments around repeated ``anchors``. Each text begins at ``position``."""
        texts = Ragged.from_binary(batch["text"])
        anchors = Ragged.from_binary(batch["anchors"])
        segments = [
            (row, *segment)
            for row, length in enumerate(texts.lengths.tolist())
            for segment in self._stretches_of(anchors[row].view(np.int64), length)
        ]
        rows, starts, sizes, signatures = np.array(segments).T.copy()
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in ("doc_order", "text_key")},
                "start": starts,
                "position": np.asarray(batch["position"])[rows] + starts,
                "size": sizes,
                "data": [
                    texts[row][start:][:size].tobytes()
                    for row, start, size, _ in segments
                ],
                "signature": signatures,
            }
        )
