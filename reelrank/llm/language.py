"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored with one bit per language in each slot, so a few lookups return the bitmask
of all languages that contain an n-gram. The predicted language is the one with the highest hit
rate, after correcting for its filter's expected false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm import frames
from reelrank.llm.columns import as_text, apply_in_slices
from reelrank.llm.kernels.hashing import LOW_BYTE_MASKS, mix64, sliding_uint64
from reelrank.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    split_by_size,
    to_struct_array,
)
from reelrank.llm.kernels.words import LETTERS, split_normalized_words
from reelrank.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_SLOTS_PER_NGRAM = 16
_SCORE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LanguageSettings:
    """N-gram selection settings for the Bloom filters. ``orders`` lists n-gram lengths in bytes.

    An n-gram's relative frequency in a language must be at least ``min_rate``, which bounds the
    filter size. It must also be at least ``min_share`` of its maximum across languages, which
    excludes quoted foreign text. Training fails if there are more than ``max_languages`` labels.
    """

    orders: tuple[int, ...] = (3, 5)
    min_rate: float = 2e-6
    min_share: float = 0.3
    max_languages: int = 256

    def __post_init__(self):
        if not self.orders or not all(1 <= order <= 8 for order in self.orders):
            raise ValueError("N-grams must be 1 to 8 bytes long.")


def _extract_ngrams(texts: pa.Array, orders: tuple[int, ...]) -> Iterator[Ragged]:
    """For each order, yield the integer-encoded byte n-grams of each normalized text."""
    words = split_normalized_words(texts, LETTERS)
    normalized = words.spellings.joined(words.bounds)
    windows = sliding_uint64(normalized.values)
    for order in orders:
        counts = np.maximum(normalized.lengths - order + 1, 0)
        yield Ragged(
            (windows & LOW_BYTE_MASKS[order])[normalized.has_room(order)],
            lengths_to_offsets(counts),
        )


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram to two Bloom filter slots. ``n_slots`` must be a power of two."""
    hashes = mix64(ngrams.view(np.uint64)).view(np.int64)
    return hashes & (n_slots - 1), (hashes >> 32) & (n_slots - 1)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``masks`` has one byte row per slot; bit ``i`` is ``languages[i]``."""

    languages: list[str]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and ``score``, its corrected n-gram hit rate.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
        languages. Ties are broken by most training text, then by name. Each prediction depends only
        on the row's full text; duplicate rows, extra columns and empty DataFrames are supported.
        """
        return_type = "struct<lang: string, score: double>"
        return apply_in_slices(
            self._predict, as_text(text), return_type, _SCORE_BATCH_SIZE
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        hits, totals = 0, 0
        for ngrams in _extract_ngrams(texts, self.orders):
            slots_a, slots_b = _hash_to_slots(ngrams.values, len(self.masks))
            lang_masks = self.masks.take(slots_a, axis=0) & self.masks.take(
                slots_b, axis=0
            )
            hits += Ragged(lang_masks, ngrams.offsets).bit_counts()[
                :, : len(self.languages)
            ]
            totals += ngrams.lengths
        hit_rates = hits / np.maximum(totals, 1)[:, None]
        corrected = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        return np.clip(corrected, 0, 1)

    def _predict(self, texts: pa.Array) -> pa.Array:
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        scores = np.where(has_letter[:, None], self._shares(texts), -1)
        scores = np.column_stack([scores, np.zeros(len(texts))])
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )


def train_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Build the Bloom filters from all labelled rows that contain words, including duplicates."""
    labelled_df = docs.select(
        F.col(lang_col).cast("string").alias("lang"), as_text(text_col).alias("text")
    ).filter(F.col("lang") != UNDETERMINED)
    with scratch_scope(docs.sparkSession):
        counts_df = materialize(_count_ngrams(labelled_df, settings.orders))
        totals_df = counts_df.groupBy("lang").agg(
            F.sum("n").alias("total"), F.count("*").alias("n_grams")
        )
        languages = totals_df.orderBy(F.desc("total"), "lang").take(
            settings.max_languages + 1
        )
        if len(languages) > settings.max_languages:
            raise ValueError(
                f"{lang_col} has more than {settings.max_languages} values."
            )

        max_ngrams = min(
            max((row.n_grams for row in languages), default=1), 1 / settings.min_rate
        )
        n_slots = 1 << int(_SLOTS_PER_NGRAM * max_ngrams - 1).bit_length()
        rates_df = counts_df.join(F.broadcast(totals_df), "lang").withColumn(
            "rate", F.expr("n / total")
        )
        frequent_df = rates_df.filter(F.col("rate") >= settings.min_rate)
        share = F.col("rate") / F.max("rate").over(Window.partitionBy("gram"))
        selected_df = frequent_df.withColumn("share", share).filter(
            F.col("share") >= settings.min_share
        )
        filters = dict(_build_bloom_filters(selected_df, n_slots).collect())

    masks = np.zeros((n_slots, 1 + max(len(languages) - 1, 0) // 8), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_index, row in enumerate(languages):
        bits = np.unpackbits(
            np.frombuffer(filters.get(row.lang, bytes(n_slots // 8)), np.uint8)
        )
        masks[:, lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = bits.mean()
    return LanguageModel(
        [row.lang for row in languages], settings.orders, masks, fill_ratios**2
    )


def _count_ngrams(labelled_df: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunk_counts = [
                pa.table(
                    np.unique(ngrams.values.view(np.int64), return_counts=True),
                    ["gram", "n"],
                )
                for chunk in split_by_size(texts)
                for ngrams in _extract_ngrams(chunk, orders)
            ]
            by_ngram = pa.concat_tables(chunk_counts).group_by(
                "gram", use_threads=False
            )
            counts = by_ngram.aggregate([("n", "sum")])
            yield from counts.append_column(
                "lang", pa.repeat(lang, len(counts))
            ).to_batches()

    partial_counts_df = frames.flat_map_batches(
        labelled_df, count_batch, "gram bigint, n_sum bigint, lang string"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("n_sum").alias("n"))


def _build_bloom_filters(ngrams_df: DataFrame, n_slots: int) -> DataFrame:
    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(n_slots, bool)
        bits[np.concatenate(_hash_to_slots(np.asarray(ngrams["gram"]), n_slots))] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    by_language = ngrams_df.select("lang", "gram").groupBy("lang")
    return by_language.applyInArrow(build_filter, "lang string, bits binary")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.55,
    languages: list[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. By default, one language must match clearly more than half of a
    text's n-grams. Null texts and texts without letters are always dropped.
    """
    prediction = model.predict(text_col)
    allowed_langs = [
        lang for lang in model.languages if languages is None or lang in languages
    ]
    return docs.filter(
        prediction["lang"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )
