"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no labelled negatives.

The negative-class risk is estimated as the loss on unlabelled texts minus the contribution of their
toxic fraction. A flexible model can drive that estimate below zero by overfitting the positives, so
training reverses its gradient whenever that happens (Kiryo et al., "Positive-unlabeled learning
with non-negative risk estimator", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import frames
from reelrank.llm.columns import as_text, apply_in_slices
from reelrank.llm.kernels.learning import Adam, sigmoid
from reelrank.llm.kernels.ragged import SLICE_BYTES, Ragged, split_by_size
from reelrank.llm.kernels.terms import Evidence, signatures, count_terms, extract_terms
from reelrank.llm.kernels.words import Words, split_normalized_words
from reelrank.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. ``max_positives`` and ``max_unlabelled`` cap the sample sizes.

    The features are the ``max_terms`` words and stems most over-represented among the positives.
    Each must occur in at least ``min_positives`` of them and reach an estimated precision of
    ``min_precision``. ``sparsity`` is the L1 penalty in units of one positive's loss. Each step
    masks a ``dropout`` fraction of the feature values, so that a few terms suffice to flag a text.
    """

    max_positives: int = 3_000
    max_unlabelled: int = 12_000
    max_terms: int = 512
    min_positives: int = 2
    min_precision: float = 0.3
    sparsity: float = 0.02
    dropout: float = 0.15
    steps: int = 600
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    passage_words: int = 1_000

    def score(self, text: Column | str) -> Column:
        """Return the maximum toxicity score, from 0 to 1, over all passages of the text.

        Null and empty texts get the model's minimum score. The score depends only on the text, so
        duplicate rows get the same score, and extra columns and empty tables are supported.
        """
        return apply_in_slices(self.score_batch, as_text(text), "double")

    def score_batch(self, texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        word_starts = words.by_text(words.spellings.starts)
        passages, text_offsets = word_starts.cut(
            word_starts.places() % self.passage_words == 0
        )
        features = Evidence.of(
            extract_terms(Words(words.spellings, passages.offsets)), self.vocabulary
        )
        passage_scores = Ragged(features.times(self.weights), text_offsets)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, passage_scores.rows(), passage_scores.values)
        return pa.array(sigmoid(self.bias + max_scores))


def fit_positive_unlabelled(
    features: Evidence,
    is_positive: np.ndarray,
    n_terms: int,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias that minimise the corrected risk under sigmoid loss."""
    weight_per_positive = prior / max(is_positive.sum(), 1)
    positive_coeffs = weight_per_positive * is_positive
    negative_coeffs = ~is_positive / max((~is_positive).sum(), 1) - positive_coeffs
    weights = np.zeros(n_terms)
    bias = np.array([np.log(prior / (1 - prior))])
    optimiser = Adam({"weights": weights, "bias": bias})
    rng = np.random.default_rng(0)
    for step in range(settings.steps):
        keep_mask = rng.random(len(features.values)) >= settings.dropout
        masked_features = replace(features, values=features.values * keep_mask)
        scores = sigmoid(bias + masked_features.times(weights))
        negative_class_risk = negative_coeffs @ scores
        logit_grads = (
            (np.sign(negative_class_risk) * negative_coeffs - positive_coeffs)
            * scores
            * (1 - scores)
        )
        weight_grads = (
            masked_features.gradient(logit_grads, n_terms)
            + settings.sparsity * weight_per_positive
        )
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        optimiser.step(
            {"weights": weight_grads, "bias": logit_grads.sum()}, learning_rate
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on ``docs``, given the ``confirmed`` toxic ids and the toxic fraction ``prior``.

    Rows with a null id are dropped, duplicates count once, and null texts are treated as empty.
    With no confirmed documents, the model gives every text the same score.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")
    with scratch_scope(docs.sparkSession):
        texts = docs.select(F.col(id_col).alias("id"), as_text(text_col).alias("text"))
        sample = materialize(
            _sample_training_texts(
                texts, confirmed.select(F.col(id_col).alias("id")), settings
            )
        )
        vocabulary = _select_discriminative_terms(sample, prior, settings)
        entries = apply_in_slices(
            lambda batch: Evidence.of(
                extract_terms(split_normalized_words(batch)), vocabulary
            ).to_lists(),
            F.col("text"),
            "array<struct<term: bigint, value: double>>",
        )
        rows = sample.select(
            "signature", "positive", entries.alias("entries")
        ).toArrow()
    rows = rows.sort_by([("signature", "ascending"), ("positive", "ascending")])
    features = Evidence.from_lists(rows["entries"].combine_chunks())
    is_positive = np.asarray(rows["positive"], bool)
    params = fit_positive_unlabelled(
        features, is_positive, len(vocabulary), prior, settings
    )
    return ToxicityModel(vocabulary, *params)


def _sample_training_texts(
    texts: DataFrame, confirmed: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample ``signature, positive, text`` rows, drawing unlabelled ones uniformly from all texts.

    Near-duplicates are removed; otherwise every word of a heavily duplicated text would look toxic.
    """
    ids = texts.select("id").dropna()
    positive_ids = frames.bounded_sample(
        confirmed.join(ids, "id", "left_semi"), settings.max_positives
    )
    unlabelled_ids = frames.bounded_sample(ids, settings.max_unlabelled)
    sampled_ids = positive_ids.selectExpr("id", "true AS positive").union(
        unlabelled_ids.selectExpr("id", "false")
    )
    sampled_texts = texts.join(F.broadcast(sampled_ids), "id")
    with_signatures = sampled_texts.withColumn(
        "signature", apply_in_slices(signatures, F.col("text"), "bigint")
    )
    deduplicated = with_signatures.groupBy("signature", "positive").agg(
        F.max("text").alias("text")
    )
    return deduplicated.repartition(texts.sparkSession.sparkContext.defaultParallelism)


def _select_discriminative_terms(
    sample: DataFrame, prior: float, settings: ToxicitySettings
) -> np.ndarray:
    """Return a sorted array of the terms most over-represented in positives versus all texts."""

    def count_batch_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for is_positive in (True, False):
            texts = batch["text"].filter(np.asarray(batch["positive"]) == is_positive)
            for chunk in split_by_size(texts, 4 * SLICE_BYTES):
                terms, n_texts, n_words = count_terms(
                    extract_terms(split_normalized_words(chunk))
                )
                counts = [
                    n_texts * is_positive,
                    n_words * is_positive,
                    n_texts * (not is_positive),
                ]
                yield pa.record_batch([terms, *counts], ["term", *count_cols])

    count_cols = ["positives", "words", "unlabelled"]
    partial_counts = frames.flat_map_batches(
        sample,
        count_batch_terms,
        ", ".join(f"{n} bigint" for n in ["term", *count_cols]),
    )
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    class_counts = {True: 1, False: 1} | dict(
        sample.groupBy("positive").count().collect()
    )
    positive_freq = F.col("positives") / class_counts[True]
    # Toxic texts set a lower bound on a term's frequency, even if the unlabelled sample misses it.
    overall_freq = F.greatest(
        F.col("unlabelled") / class_counts[False], prior * positive_freq
    )
    lift = positive_freq / overall_freq
    frequent_terms = totals.filter(F.col("positives") >= settings.min_positives)
    candidates = frequent_terms.filter(lift > max(1, settings.min_precision / prior))
    log_likelihood_ratio = F.col("words") * (F.log(lift) - 1 + 1 / lift)
    top_terms = candidates.orderBy(log_likelihood_ratio.desc(), "term").limit(
        settings.max_terms
    )
    return np.sort(
        np.array([row.term for row in top_terms.select("term").collect()], np.int64)
    )
