"""Hashed words and word stems as sparse features for a linear classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.llm.kernels.hashing import (
    LOW_BYTE_MASKS,
    hash_ngrams,
    mix64,
    sliding_uint64,
    hash_rows,
)
from reelrank.llm.kernels.ragged import Ragged, mark_run_starts, to_struct_array
from reelrank.llm.kernels.words import Words

# Word prefixes of these lengths are emitted as stems, so inflected forms share features.
_STEM_BYTES = (4, 5, 6)
_TERM_BITS = 40
_PREFILTER_BITS = 20
_SIGNATURE_BYTES = 64

# Term counts are length-normalized in texts with more terms than this.
_SHORT_TEXT_TERMS = 300


def extract_terms(words: Words) -> Ragged:
    """Return the hashes of each text's distinct words and their stems."""
    unique_words, word_ids = words.spellings.distinct()
    prefixes = sliding_uint64(unique_words.values)[unique_words.starts]
    stems = [mix64(prefixes & LOW_BYTE_MASKS[length]) for length in _STEM_BYTES]
    hashes = (
        np.column_stack([hash_rows(unique_words), *stems]) >> 64 - _TERM_BITS
    ).view(np.int64)
    is_valid = unique_words.lengths[:, None] > (0, *_STEM_BYTES)
    terms_by_word = Ragged.from_rows(
        hashes[is_valid], np.nonzero(is_valid)[0], len(unique_words)
    )

    pairs = np.sort(words.by_text(word_ids).rows() << 32 | word_ids)
    pairs = pairs[mark_run_starts(pairs)]
    bounds = np.searchsorted(pairs >> 32, np.arange(len(words.bounds)))
    return terms_by_word.take(pairs & 0xFFFFFFFF).joined(bounds)


def count_terms(terms: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, their document frequencies and their total counts.

    Within each text, a term counts once per distinct word that produces it.
    """
    row_bits = 63 - _TERM_BITS
    pairs = np.sort(terms.values << row_bits | terms.rows())
    unique_terms, n_words = np.unique(pairs >> row_bits, return_counts=True)
    return (
        unique_terms,
        np.unique(pairs[mark_run_starts(pairs)] >> row_bits, return_counts=True)[1],
        n_words,
    )


def signatures(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over byte n-grams, which near-duplicates usually share."""
    text_bytes = Ragged.from_binary(texts)
    hashes = (
        hash_ngrams(text_bytes[row], _SIGNATURE_BYTES) for row in range(len(text_bytes))
    )
    return pa.array(
        [row.view(np.int64).min(initial=2**63 - 1) for row in hashes], pa.int64()
    )


@dataclass(frozen=True)
class Evidence:
    """A sparse (COO) document-term matrix of square-rooted, length-normalized term counts."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, terms: Ragged, vocabulary: np.ndarray) -> "Evidence":
        """Build the matrix with one column per term in ``vocabulary``, which must be sorted."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[vocabulary >> _TERM_BITS - _PREFILTER_BITS] = True
        candidates = np.flatnonzero(
            prefilter[terms.values >> _TERM_BITS - _PREFILTER_BITS]
        )
        matches = candidates[np.isin(terms.values[candidates], vocabulary)]
        coords = terms.row_of(matches) << 32 | np.searchsorted(
            vocabulary, terms.values[matches]
        )
        coords, counts = np.unique(coords, return_counts=True)
        length_norms = np.maximum(terms.lengths[coords >> 32] / _SHORT_TEXT_TERMS, 1)
        return cls(
            coords >> 32,
            coords & 0xFFFFFFFF,
            np.sqrt(counts / length_norms),
            len(terms),
        )

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Evidence":
        columns, values = map(np.asarray, lists.flatten().flatten())
        return cls(
            np.asarray(lists.value_parent_indices()), columns, values, len(lists)
        )

    def to_lists(self) -> pa.ListArray:
        entries = to_struct_array(term=self.columns, value=self.values)
        return Ragged.from_rows(entries, self.rows, self.n_rows).to_lists()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def gradient(self, row_gradients: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_gradients[self.rows], n_columns
        )
