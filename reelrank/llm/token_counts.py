"""Exact token counts for byte-level BPE, with a fast path for single-token strings.

A vocabulary entry does not always encode to one token, because the merge rules may never produce
it. Each entry is therefore encoded once at load time. Pre-tokens verified to encode to one token
are counted by lookup; BPE merges run only on the rest, once per distinct pre-token.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reelrank.llm.columns import as_text, apply_in_slices
from reelrank.llm.kernels.byte_pairs import MergeRules
from reelrank.llm.kernels.pre_tokens import pre_tokenize
from reelrank.llm.kernels.ragged import Ragged, lengths_to_offsets, get_row_sizes

_COUNT_BATCH_SIZE = 1 << 23

# Bytes that map to their own code point in a vocabulary file; the rest map to 256 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _build_char_to_byte_map() -> dict[str, int]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    shifted = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | shifted


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


@dataclass(frozen=True)
class TokenCounter:
    """BPE token counter. ``whole_tokens`` holds the strings verified to encode to one token."""

    merges: MergeRules
    whole_tokens: pa.Array
    special_strings: list[str]

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Read a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        raw_merges = spec["model"]["merges"]
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule for rule in raw_merges
        ]
        rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        byte_tokens = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        merges = MergeRules(byte_tokens, *rules.T)

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )[::-1]
        ordinary_tokens = [entry for entry in vocab if entry not in special_tokens]
        entries = pa.array(
            [bytes(map(char_to_byte.get, entry)) for entry in ordinary_tokens]
        )
        is_single_token = merges.token_counts(Ragged.from_binary(entries)) == 1
        return cls(merges, entries.filter(is_single_token), special_tokens)

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the full text, without adding BOS or EOS tokens.

        Null and empty texts return 0. A special token's string counts as one token, and invalid
        UTF-8 bytes are treated as U+FFFD. The count depends only on the text, so duplicate rows,
        extra columns and empty tables are all supported.
        """
        return apply_in_slices(
            self.count_batch, as_text(text), "bigint", _COUNT_BATCH_SIZE
        )

    def count_batch(self, texts: pa.Array) -> pa.Array:
        if not self.special_strings:
            return pa.array(self._count_ordinary(texts))
        parts = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, self.special_strings))
        )
        n_parts = get_row_sizes(parts)
        part_counts = Ragged(
            self._count_ordinary(parts.flatten()), lengths_to_offsets(n_parts)
        )
        return pa.array(part_counts.sums() + n_parts - 1)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = pre_tokenize(Ragged.from_binary(texts))
        uniques, codes = pre_tokens.distinct()
        to_merge = np.flatnonzero(
            ~np.asarray(pc.is_in(uniques.to_binary(), self.whole_tokens))
        )
        counts = np.ones(len(uniques), np.int64)
        counts[to_merge] = self.merges.token_counts(uniques.take(to_merge))
        return Ragged(counts[codes], offsets).sums()
