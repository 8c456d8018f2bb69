"""Vectorized pre-tokenization for byte-level BPE tokenizers.

A pre-token is an English contraction; a run of letters, digits or other symbols, each with an
optional leading space; or a run of whitespace, excluding its last character if more text follows.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from reelrank.llm.kernels.hashing import LOW_BYTE_MASKS, sliding_uint64
from reelrank.llm.kernels.ragged import Ragged, concat_ranges, mark_run_starts
from reelrank.llm.kernels.words import SPACE

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# One example of each character class that forms runs: letter, digit and other symbol.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


def _classify_characters(characters: list[str]) -> np.ndarray:
    """Classify characters using ``tokenizers``, whose Unicode tables may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        class_matches = [
            len(split(example + character)) == 1 for example in _CHAR_CLASS_EXAMPLES
        ]
        return [*class_matches, True].index(True)

    return np.array([classify(character) for character in characters], np.uint8)


def _classify_bytes(data: np.ndarray, lookahead: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. The input must be valid UTF-8."""
    table = _classify_characters([chr(code) for code in range(128)]).tobytes() + bytes(
        128
    )
    char_classes = np.frombuffer(bytearray(data).translate(table), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    codes, inverse = np.unique(
        lookahead[lead_offsets] & LOW_BYTE_MASKS[widths], return_inverse=True
    )
    characters = [
        code.to_bytes(4, "little").rstrip(b"\0").decode() for code in codes.tolist()
    ]
    char_classes[concat_ranges(lead_offsets, widths)] = np.repeat(
        _classify_characters(characters)[inverse], widths
    )
    return char_classes


def pre_tokenize(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the pre-tokens of all texts and the offset at which each text's pre-tokens start."""
    data = texts.values
    lookahead = sliding_uint64(texts.values)
    char_classes = _classify_bytes(data, lookahead)
    is_boundary = np.append(mark_run_starts(char_classes), True)
    is_whitespace = char_classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace & ~np.roll(is_whitespace, -1) & texts.has_room(2)
    )
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace[data[last_whitespace] == SPACE] + 1] = False
    is_boundary[texts.offsets] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    remaining = texts.stops[texts.row_of(apostrophes)] - apostrophes
    for contraction in _CONTRACTIONS:
        width = len(contraction)
        code = int.from_bytes(contraction, "little")
        matches = apostrophes[
            (lookahead[apostrophes] & LOW_BYTE_MASKS[width] == code)
            & (remaining >= width)
        ]
        is_boundary[matches + 1], is_boundary[matches + width] = False, True
    return texts.cut(is_boundary[:-1])
