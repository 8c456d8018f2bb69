"""Vectorized word tokenization for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.kernels.ragged import Ragged

SPACE = ord(" ")

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]+"
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def _build_translation_table(word_chars: str) -> bytes:
    """Build a byte table that lowercases A-Z and maps ASCII outside ``word_chars`` to spaces."""
    word_bytes = word_chars.encode()
    return bytes(
        code if code in word_bytes or code > 127 else SPACE for code in range(256)
    ).lower()


LETTERS = _build_translation_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(string.ascii_letters + string.digits)
NON_WHITESPACE = _build_translation_table(
    "".join({*map(chr, range(128))} - {*string.whitespace})
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: all words, each with one trailing space, and each text's word offset."""

    spellings: Ragged
    bounds: np.ndarray

    def by_text(self, values: np.ndarray) -> Ragged:
        """Group per-word values by text."""
        return Ragged(values, self.bounds)


def split_words(texts: pa.Array, alphabet: bytes) -> Words:
    """Split texts into maximal runs of ``alphabet``, which includes all non-ASCII characters."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    padded = Ragged.from_binary(terminated)
    data = np.frombuffer(padded.values.tobytes().translate(alphabet), np.uint8)
    in_word = data != SPACE
    is_word_end = np.roll(in_word, 1) & ~in_word
    word_bytes = data[in_word | is_word_end]
    offsets = np.concatenate([[0], np.flatnonzero(word_bytes == SPACE) + 1])
    return Words(
        Ragged(word_bytes, offsets),
        np.searchsorted(np.flatnonzero(is_word_end), padded.offsets),
    )


def split_normalized_words(
    texts: pa.Array, alphabet: bytes = LETTERS_AND_DIGITS
) -> Words:
    """Split into lowercase words without punctuation, one per character in unspaced scripts."""
    lowercased = pc.utf8_lower(texts)
    spaced = pc.replace_substring_regex(lowercased, _UNSPACED_SCRIPTS, r" \0 ")
    return split_words(
        pc.replace_substring_regex(spaced, _NON_ASCII_PUNCTUATION, " "), alphabet
    )
