"""Encoding and decoding with a SentencePiece vocabulary, using unigram Viterbi search.

Texts are split wherever no piece can span two adjacent bytes, which for most vocabularies is at
word boundaries. The best path through a text is then the concatenation of the best paths through
its segments, so each distinct segment in a batch is searched only once.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelrank.llm.columns import as_text, apply_in_slices
from reelrank.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
    to_struct_array,
)
from reelrank.llm.kernels.unigram import NO_PIECE, DoubleArrayTrie, Lattice

# SentencePiece's whitespace marker, and its decoded text and score penalty for unknown pieces.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_ENCODE_BATCH_SIZE = 1 << 21
_DECODE_BATCH_SIZE = 1 << 16


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each byte and the preceding byte into a 16-bit integer."""
    return np.roll(data, 1).astype(np.uint16) << 8 | data


def _log_scores(raw_scores: np.ndarray) -> np.ndarray:
    """Return unigram log scores unchanged, or convert BPE ranks to log scores using Zipf's law."""
    if (raw_scores != np.round(raw_scores)).any():
        return raw_scores
    ranks = np.argsort(np.argsort(-raw_scores, kind="stable")) + 1
    return -np.log(ranks * np.sum(1 / ranks))


@dataclass(frozen=True)
class UnigramTokenizer:
    """Tokenizer backed by a SentencePiece vocabulary indexed for Viterbi search.

    ``surfaces`` holds the bytes that each id decodes to, and ``marked`` flags the pieces that start
    with the space marker. ``byte_ids`` provides byte fallback for out-of-vocabulary characters; it
    is None if the vocabulary has no byte pieces.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: Ragged
    marked: np.ndarray
    joinable: np.ndarray
    byte_ids: np.ndarray | None
    unknown_id: int

    @classmethod
    def from_file(cls, path: str | Path) -> "UnigramTokenizer":
        """Load the vocabulary from a SentencePiece ``.model`` file.

        The model's normalisation rules are skipped so that texts round-trip unchanged. For a BPE
        model the ids are valid and decode to the same text, but may differ from BPE merge output.
        """
        model = SentencePieceProcessor(model_file=str(path))
        pieces = [
            model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())
        ]
        surfaces, normal_pieces, byte_ids = [], {}, {}
        for piece_id, piece in enumerate(pieces):
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif model.is_unknown(piece_id):
                surfaces.append(UNKNOWN_TEXT.encode())
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                normal_pieces[surfaces[-1]] = piece_id

        scores = np.zeros(len(pieces))
        normal_ids = list(normal_pieces.values())
        scores[normal_ids] = _log_scores(
            np.array([model.get_score(piece_id) for piece_id in normal_ids])
        )
        piece_bytes = Ragged.from_binary(pa.array(normal_pieces, pa.binary()))
        joinable = np.zeros(1 << 16, bool)
        joinable[_byte_pairs(piece_bytes.values)[piece_bytes.places() > 0]] = True
        # Never split before a UTF-8 continuation byte, so multi-byte characters stay intact.
        joinable.reshape(256, 256)[:, 0x80:0xC0] = True
        return cls(
            trie=DoubleArrayTrie.build(normal_pieces),
            scores=scores,
            surfaces=Ragged.from_binary(pa.array(surfaces)),
            marked=np.array([piece.startswith(SPACE_MARKER) for piece in pieces]),
            joinable=joinable,
            byte_ids=(
                np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None
            ),
            unknown_id=model.unk_id(),
        )

    def encode(self, text: Column | str) -> Column:
        """Prepend a space and encode the full text as its most likely sequence of token ids.

        Null and empty texts give an empty list, and invalid UTF-8 bytes are treated as U+FFFD.
        A literal space marker in the text uses byte fallback, so it does not decode to a space.
        Ties between paths are broken by the longest final piece. Texts are encoded independently,
        so duplicate rows, extra columns and empty input are all supported.
        """
        return apply_in_slices(
            self.encode_batch, as_text(text), "array<int>", _ENCODE_BATCH_SIZE
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text, stripping the leading space added by ``encode``.

        A null list gives an empty string. Null or out-of-range ids are treated as unknown, control
        ids are skipped, and byte pieces that are not valid UTF-8 decode to U+FFFD.
        """
        ids = F.col(ids) if isinstance(ids, str) else ids
        return as_text(
            apply_in_slices(self.decode_batch, ids, "binary", _DECODE_BATCH_SIZE)
        )

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``round_trip``, true if they decode to the input."""

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            chunks = split_by_size(ids, _DECODE_BATCH_SIZE)
            decoded = pa.concat_arrays([self.decode_batch(chunk) for chunk in chunks])
            return to_struct_array(
                token_ids=ids, round_trip=pc.equal(decoded, texts.cast(pa.binary()))
            )

        return_type = "struct<token_ids: array<int>, round_trip: boolean>"
        return apply_in_slices(
            encode_and_verify_batch, as_text(text), return_type, _ENCODE_BATCH_SIZE
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        text_bytes = Ragged.from_binary(prefixed_texts)
        segments, text_offsets = text_bytes.cut(
            ~self.joinable.take(_byte_pairs(text_bytes.values))
        )
        distinct_segments, segment_ids = segments.distinct()
        return (
            self._encode_segments(distinct_segments)
            .take(segment_ids)
            .joined(text_offsets)
            .to_lists()
        )

    def _encode_segments(self, segments: Ragged) -> Ragged:
        lattice = Lattice(
            segments, self.trie, self.scores, self.scores.min() - UNKNOWN_PENALTY
        )
        starts, widths, pieces = lattice.best_paths()
        fallback = self.unknown_id
        if self.byte_ids is not None:
            n_ids = np.where(pieces == NO_PIECE, widths, 1)
            starts = concat_ranges(starts, n_ids)
            pieces = np.repeat(pieces, n_ids)
            fallback = self.byte_ids[segments.values[starts]]
        ids = np.where(pieces == NO_PIECE, fallback, pieces).astype(np.int32)
        return Ragged(ids, np.searchsorted(starts, segments.offsets))

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        input_ids = Ragged.from_lists(id_lists, missing=-1)
        is_valid = (input_ids.values >= 0) & (input_ids.values < len(self.surfaces))
        ids = np.where(is_valid, input_ids.values, self.unknown_id)
        pieces = self.surfaces.take(ids)
        texts = pieces.joined(input_ids.offsets)
        has_space_prefix = texts.lengths > 0
        has_space_prefix[has_space_prefix] = self.marked[
            ids[pieces.row_of(texts.starts[has_space_prefix])]
        ]
        data = np.delete(texts.values, texts.starts[has_space_prefix])
        return Ragged(
            data, lengths_to_offsets(texts.lengths - has_space_prefix)
        ).to_binary()
