"""Block-local steps of the prefix doubling algorithm.

Positions are byte offsets in corpus order, with a gap after each document. The rank of a position
is the first position whose suffix has the same prefix. Ranks are stored as lags (position minus
rank), which are constant within a repeated passage and compress well with run-length encoding.

A block groups similar segments from anywhere in the corpus, so most of its keys are duplicates and
only the distinct keys need to be shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.llm.kernels import parcels
from reelrank.llm.kernels.hashing import hash_ngrams
from reelrank.llm.kernels.ragged import (
    Ragged,
    merge_ranges,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    slice_by_size,
)

UNIQUE = -1

_SEGMENT_FIELDS = (
    "doc_order: bigint, text_key: bigint, start: bigint, position: bigint, size: bigint"
)
BLOCK_SCHEMA = f"stretches array<struct<{_SEGMENT_FIELDS}>>, data binary"
RANKS_SCHEMA = f"block bigint, stretches array<struct<{_SEGMENT_FIELDS}>>, lags array<bigint>, lengths array<bigint>"
PAIR_SCHEMA = (
    "rank bigint, next_rank bigint, position bigint, block bigint, offset bigint"
)
SPAN_SCHEMA = "doc_order bigint, text_key bigint, start bigint, stop bigint"

REQUEST_DTYPE = np.dtype([("hash", "<u8"), ("shift", "<i8"), ("offset", "<i4")])
_RESPONSE_DTYPE = np.dtype([("offset", "<i4"), ("lag", "<i8")])


def _to_list_array(batch: pa.RecordBatch) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(batch.columns, batch.column_names)
    return pa.ListArray.from_arrays([0, len(batch)], structs)


def pack_blocks(stretches: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Pack consecutive segments into blocks of about ``size`` bytes."""
    for block_slice in slice_by_size(np.asarray(stretches["size"]), size):
        data = Ragged.from_binary(stretches["data"][block_slice]).values.tobytes()
        metadata = _to_list_array(stretches[block_slice].drop_columns("data"))
        yield pa.record_batch({"stretches": metadata, "data": [data]})


class Block:
    """Wrapper for a row with ``block``, ``stretches`` and either the block's bytes or its ranks."""

    def __init__(self, table: pa.RecordBatch | pa.Table, row: int = 0):
        self.fields = {name: table[name][row] for name in table.column_names}
        self.number = self.fields["block"].as_py()
        self.stretches = pa.RecordBatch.from_struct_array(
            self.fields["stretches"].values
        )
        self.bounds = lengths_to_offsets(np.asarray(self.stretches["size"]))

    @classmethod
    def each(cls, batch: pa.RecordBatch) -> Iterator["Block"]:
        return (cls(batch, row) for row in range(batch.num_rows))

    def positions(self) -> np.ndarray:
        return concat_ranges(
            np.asarray(self.stretches["position"]), np.diff(self.bounds)
        )

    def texts(self) -> Ragged:
        return Ragged(
            np.frombuffer(self.fields["data"].as_buffer(), np.uint8), self.bounds
        )

    def lags(self) -> np.ndarray:
        return np.repeat(
            *(np.asarray(self.fields[name].values) for name in ("lags", "lengths"))
        )

    def with_lags(self, lags: np.ndarray) -> pa.Table:
        starts = np.flatnonzero(mark_run_starts(lags))
        runs = {"lags": [lags[starts]], "lengths": [np.diff(starts, append=len(lags))]}
        return pa.table(
            {
                "block": [self.number],
                "stretches": _to_list_array(self.stretches),
                **runs,
            }
        )


class _EquivalenceClasses:
    """Offsets grouped by key. The input must be ordered so that equal keys are adjacent."""

    def __init__(self, members: np.ndarray, positions: np.ndarray, *keys: np.ndarray):
        starts = np.flatnonzero(mark_run_starts(*keys))
        self.members = members
        self.positions = positions[members]
        self.sizes = np.diff(starts, append=len(members))
        self.speakers = members[starts]
        self.firsts = np.minimum.reduceat(self.positions, starts)

    def rerank(self, lags: np.ndarray) -> None:
        """Update the lags of all members in place.

        On entry, each representative (``speakers``) holds the lag of its class's first position.
        """
        class_lags = lags[self.speakers]
        ranks = self.firsts - np.maximum(class_lags, 0)
        lags[self.members] = self.positions - np.repeat(ranks, self.sizes)
        lags[self.speakers[(class_lags == UNIQUE) & (self.sizes == 1)]] = UNIQUE


@dataclass(frozen=True)
class RankInitializer:
    """Computes initial ranks by hashing the ``width`` bytes at each position.

    Blocks send requests for one hash range in each of ``n_passes``, then apply all the responses.
    """

    width: int
    n_passes: int
    n_buckets: int

    def _classes(
        self, block: Block, share: int | None = None
    ) -> tuple[np.ndarray, _EquivalenceClasses]:
        texts = block.texts()
        hashes = hash_ngrams(texts.values, self.width).view(np.int64)
        is_selected = texts.has_room(self.width)
        if share is not None:
            is_selected &= (hashes >> 48 & 0xFFFF) * self.n_passes >> 16 == share
        offsets = np.flatnonzero(is_selected)
        # Sorting values is faster than argsort, so pack the offsets into the low hash bits.
        # If this splits a class, its parts are merged again in their hash bucket.
        offset_mask = (1 << len(hashes).bit_length()) - 1
        members = np.sort(hashes[offsets] & ~offset_mask | offsets) & offset_mask
        return hashes.view(np.uint64), _EquivalenceClasses(
            members, block.positions(), hashes[members]
        )

    def ask(self, blocks: pa.RecordBatch, share: int) -> Iterator[pa.RecordBatch]:
        """Yield bucketed requests with each block's distinct hashes and their first positions."""
        for block in Block.each(blocks):
            hashes, classes = self._classes(block, share)
            first_positions = np.full(len(hashes), -1)
            first_positions[classes.speakers] = classes.firsts
            offsets = np.flatnonzero(first_positions >= 0)
            shifts = first_positions[offsets] - offsets
            hashes = hashes[offsets]
            requests = parcels.build_records(REQUEST_DTYPE, hashes, shifts, offsets)
            yield parcels.pack_records(requests, hashes % self.n_buckets, block.number)

    def answer(self, bucket: pa.Table) -> pa.Table:
        """Respond to each request for a duplicated hash with the lag to its first occurrence."""
        requests, block_ids = parcels.unpack_records(bucket, REQUEST_DTYPE)
        hashes = requests["hash"].copy()
        order = np.argsort(hashes)
        lags = np.full(len(hashes), UNIQUE)
        _EquivalenceClasses(
            order, requests["shift"] + requests["offset"], hashes[order]
        ).rerank(lags)
        duplicates = np.flatnonzero(lags != UNIQUE)
        responses = parcels.build_records(
            _RESPONSE_DTYPE, requests["offset"][duplicates], lags[duplicates]
        )
        return pa.table(parcels.pack_records(responses, block_ids[duplicates]))

    def learn(self, row: pa.Table, packed_responses: pa.Table) -> pa.Table:
        hashes, classes = self._classes(block := Block(row))
        responses, _ = parcels.unpack_records(packed_responses, _RESPONSE_DTYPE)
        lags = np.full(len(hashes), UNIQUE)
        lags[responses["offset"]] = responses["lag"]
        classes.rerank(lags)
        return block.with_lags(lags)


@dataclass(frozen=True)
class PrefixDoublingStep:
    """One doubling round: reranks each position by its rank and the rank ``offset`` bytes ahead.

    A pair is unique if either half is unique. If both halves have the same lag, the pair first
    occurs where its first half does, so the rank is unchanged. All other pairs must be sorted.
    """

    offset: int

    def _pairs(
        self, block: Block
    ) -> tuple[np.ndarray, _EquivalenceClasses, np.ndarray]:
        """Return the resolved lags, the classes of unresolved pairs, and each class's rank pair."""
        lags, positions = block.lags(), block.positions()
        has_next = Ragged(lags, block.bounds).has_room(self.offset + 1)
        next_lags = np.where(has_next, np.roll(lags, -self.offset), UNIQUE)
        mismatches = np.flatnonzero(lags != next_lags)
        offsets = mismatches[
            (lags[mismatches] != UNIQUE) & (next_lags[mismatches] != UNIQUE)
        ]
        pairs = positions[offsets] - np.stack(
            [lags[offsets], next_lags[offsets] - self.offset]
        )
        order = np.lexsort(pairs)
        lags[mismatches], pairs = UNIQUE, pairs[:, order]
        return (
            lags,
            _EquivalenceClasses(offsets[order], positions, *pairs),
            pairs[:, mark_run_starts(*pairs)],
        )

    def open_pairs(self, blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct rank pairs that need sorting, with their first positions."""
        for block in Block.each(blocks):
            _, classes, (ranks, next_ranks) = self._pairs(block)
            yield pa.record_batch(
                {
                    "rank": ranks,
                    "next_rank": next_ranks,
                    "position": classes.firsts,
                    "block": np.full(len(ranks), block.number),
                    "offset": classes.speakers,
                }
            )

    def advance(self, row: pa.Table, reranked: pa.Table) -> pa.Table:
        """Compute a block's lags for the longer prefix from the lags of its cross-block pairs."""
        lags, classes, _ = self._pairs(block := Block(row))
        lags[np.asarray(reranked["offset"], np.int64)] = np.asarray(reranked["lag"])
        classes.rerank(lags)
        return block.with_lags(lags)


def covered_spans(blocks: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the document byte ranges covered by windows that also occur earlier in the corpus."""
    for block in Block.each(blocks):
        duplicate_offsets = np.flatnonzero(block.lags() > 0)
        # Use inclusive ends so that ranges from adjacent segments are not merged.
        starts, ends = merge_ranges(duplicate_offsets, duplicate_offsets + window - 1)
        rows = np.searchsorted(block.bounds, starts, side="right") - 1
        segments = block.stretches.take(rows)
        shifts = np.asarray(segments["start"]) - block.bounds[rows]
        keys = {name: segments[name] for name in ("doc_order", "text_key")}
        yield pa.record_batch(
            {**keys, "start": starts + shifts, "stop": ends + 1 + shifts}
        )
