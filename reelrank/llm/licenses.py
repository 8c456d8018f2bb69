"""Licence notice detection using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency (IDF). Occurrences
of those words in a document vote for candidate start offsets. Candidates with enough votes are then
verified against the template: all key phrases must match and the minimum coverage must be met.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import frames
from reelrank.llm.columns import as_bytes, apply_in_slices
from reelrank.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    split_by_size,
    to_struct_array,
)
from reelrank.llm.kernels.words import LETTERS_AND_DIGITS, split_words
from reelrank.llm.license_templates import TEMPLATES, Template

MATCHES_TYPE = (
    "array<struct<template: int, label: string, start: bigint, score: double>>"
)

# Sentinel word id that carries the total document count in the document frequency aggregation.
_DOCUMENT_COUNT_KEY = -1


def _encode_words(texts: pa.Array, vocabulary: pa.Array) -> Ragged:
    """Encode each text as indices into ``vocabulary``, using -1 for out-of-vocabulary words."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    word_ids = pc.index_in(words.spellings.to_binary(), vocabulary)
    return words.by_text(np.asarray(word_ids.fill_null(-1)))


@dataclass(frozen=True)
class LicenseIndex:
    """Templates encoded as word ids, with postings that map words to their template positions."""

    labels: list[str]
    vocabulary: pa.Array
    templates: Ragged
    mandatory: np.ndarray
    allowed_misses: np.ndarray
    idf: np.ndarray
    postings: Ragged

    def scan(self, text: Column | str) -> Column:
        """Return a struct of the text's ``n_words`` and all its ``matches``, ordered by position.

        ``start`` is a zero-based word offset. ``score`` is the IDF-weighted fraction of the
        template's words that matched.
        """
        return_type = f"struct<n_words: bigint, matches: {MATCHES_TYPE}>"
        return apply_in_slices(self._scan, as_bytes(text), return_type)

    def _candidates(self, encoded_docs: Ragged) -> np.ndarray:
        """Return the document, start offset and template arrays of candidates with enough votes."""
        is_indexed = np.append(self.postings.lengths > 0, False)
        positions = np.flatnonzero(is_indexed[encoded_docs.values])
        postings = self.postings.take(encoded_docs.values[positions])
        positions = np.repeat(positions, postings.lengths)
        doc_idx = encoded_docs.row_of(positions)
        template_idx = self.templates.row_of(postings.values)
        starts = (
            positions
            - encoded_docs.starts[doc_idx]
            - (postings.values - self.templates.starts[template_idx])
        )
        candidates, votes = np.unique(
            np.stack([doc_idx, starts, template_idx]), axis=1, return_counts=True
        )
        min_matched_words = self.templates.lengths - self.allowed_misses
        return candidates[:, votes >= np.minimum(2, min_matched_words[candidates[2]])]

    def _scan(self, texts: pa.Array) -> pa.Array:
        encoded_docs = _encode_words(texts, self.vocabulary)
        doc_idx, starts, template_idx = self._candidates(encoded_docs)
        expected = self.templates.take(template_idx)
        candidate_idx = expected.rows()
        template_pos = expected.places()
        doc_pos = starts[candidate_idx] + template_pos
        word_doc_idx = doc_idx[candidate_idx]
        actual = encoded_docs.values.take(
            encoded_docs.starts[word_doc_idx] + doc_pos, mode="clip"
        )
        is_missing = (
            (actual != expected.values)
            | (doc_pos < 0)
            | (doc_pos >= encoded_docs.lengths[word_doc_idx])
        )

        def sum_by_candidate(weights: np.ndarray) -> np.ndarray:
            return np.bincount(candidate_idx, weights, len(template_idx))

        is_mandatory = self.mandatory[
            self.templates.starts[template_idx][candidate_idx] + template_pos
        ]
        is_match = (sum_by_candidate(is_missing & is_mandatory) == 0) & (
            sum_by_candidate(is_missing) <= self.allowed_misses[template_idx]
        )
        weights = self.idf[expected.values]
        matches = to_struct_array(
            template=template_idx[is_match].astype(np.int32),
            label=pa.array(self.labels, pa.string()).take(template_idx[is_match]),
            start=np.maximum(starts[is_match], 0),
            score=(sum_by_candidate(weights * ~is_missing) / sum_by_candidate(weights))[
                is_match
            ],
        )
        matches_by_doc = Ragged.from_rows(
            matches, doc_idx[is_match], len(encoded_docs)
        ).to_lists()
        return to_struct_array(n_words=encoded_docs.lengths, matches=matches_by_doc)


def build_license_index(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, text_col: str = "text"
) -> LicenseIndex:
    """Index ``templates`` by the words that are rarest in ``docs``, which may be empty.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Each template
    is indexed by its ``allowed_misses + 2`` rarest words, so there are no false negatives
    regardless of the document frequencies.
    """
    template_parts = [template.parts() for template in templates]
    all_parts = pa.array(
        [part for parts in template_parts for part in parts], pa.string()
    )
    words = split_words(all_parts, LETTERS_AND_DIGITS)
    is_key_phrase = np.array(
        [i % 2 for parts in template_parts for i in range(len(parts))], bool
    )
    distinct_words, word_ids = words.spellings.distinct()
    encoded = words.by_text(word_ids).joined(
        lengths_to_offsets([len(parts) for parts in template_parts])
    )
    vocabulary = distinct_words.to_binary()
    idf = _inverse_document_frequencies(docs, text_col, vocabulary)

    min_coverages = np.array([template.min_coverage for template in templates])
    allowed_misses = encoded.lengths - np.ceil(
        min_coverages * encoded.lengths - 1e-9
    ).astype(np.int64)
    rarest_first = np.lexsort([-idf[word_ids], encoded.rows()])
    indexed_positions = rarest_first[
        encoded.places() < np.repeat(allowed_misses + 2, encoded.lengths)
    ]
    indexed_positions = indexed_positions[
        np.argsort(word_ids[indexed_positions], kind="stable")
    ]
    return LicenseIndex(
        labels=[template.label for template in templates],
        vocabulary=vocabulary,
        templates=encoded,
        mandatory=np.repeat(is_key_phrase, np.diff(words.bounds)),
        allowed_misses=allowed_misses,
        idf=idf,
        postings=Ragged.from_rows(
            indexed_positions, word_ids[indexed_positions], len(vocabulary)
        ),
    )


def _inverse_document_frequencies(
    docs: DataFrame, text_col: str, vocabulary: pa.Array
) -> np.ndarray:
    vocab_size = len(vocabulary)

    def count_docs_per_word(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in split_by_size(batch["text"]):
            encoded_docs = _encode_words(chunk, vocabulary)
            known_positions = np.flatnonzero(encoded_docs.values >= 0)
            doc_word_pairs = np.unique(
                encoded_docs.row_of(known_positions) * vocab_size
                + encoded_docs.values[known_positions]
            )
            counts += np.bincount(doc_word_pairs % vocab_size, minlength=vocab_size)
        word_ids = np.append(np.arange(vocab_size), _DOCUMENT_COUNT_KEY)
        yield pa.record_batch(
            {"word": word_ids, "n": np.append(counts, batch.num_rows)}
        )

    texts = docs.select(as_bytes(text_col).alias("text"))
    partial_counts = frames.flat_map_batches(
        texts, count_docs_per_word, "word bigint, n bigint"
    )
    totals = dict(partial_counts.groupBy("word").agg(F.sum("n")).collect())
    doc_frequencies = np.array(
        [totals.get(word_id, 0) for word_id in range(vocab_size)]
    )
    return 1 + np.log((1 + totals.get(_DOCUMENT_COUNT_KEY, 0)) / (1 + doc_frequencies))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_col: str = "text",
    output_col: str = "licenses",
) -> DataFrame:
    """Add or replace ``output_col`` with a struct of each text's ``n_words`` and ``matches``.

    All rows and columns are preserved, including duplicate rows, and empty input gives empty output.
    Null is treated as an empty text with zero words. All matches are returned, even if they overlap.
    """
    index = build_license_index(docs, templates, text_col)
    return docs.withColumn(output_col, index.scan(text_col))
