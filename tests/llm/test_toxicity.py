"""Test the positive-unlabelled (PU) toxicity classifier, including on held-out texts."""

import numpy as np
import pytest

from reelrank.llm.jobs import toxicity_scores
from reelrank.llm.toxicity import ToxicitySettings, train_toxicity_model
from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_to_texts,
    make_docs_df,
    generate_text,
    read_pandas_table,
    with_conflicting_columns,
)

# Synthetic insults; every fifth text contains two of them.
INSULTS = ["grumbix", "grumbixes", "snarflod", "snarflodden", "zorkwit"]
TEXTS = [
    generate_text(40, n)
    + (f" {INSULTS[n % 3]} {INSULTS[n % 4 + 1]}!" if n % 5 == 0 else "")
    for n in range(1_000)
]


def make_doc_ids_df(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *enumerate(TEXTS),
        (0, TEXTS[0]),
        (None, "no id"),
        (2_000, None),
        (2_001, ""),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    return train_toxicity_model(
        docs, make_doc_ids_df(spark, [*range(0, 250, 5), 0, None, -1]), prior=0.2
    )


def test_detects_unlabelled_toxic_texts(spark, model):
    scores = np.array(apply_to_texts(spark, model.score, TEXTS))
    assert np.array_equal(scores > 0.5, np.arange(len(TEXTS)) % 5 == 0)


def test_handles_edge_case_texts_and_unseen_inflections(spark, model):
    long_toxic_text = f"{generate_text(100_000, 'long')} ZORKWIT, grumbix"
    null_score, empty_score, clean_score, *toxic_scores = apply_to_texts(
        spark,
        model.score,
        [
            None,
            "",
            generate_text(60, "new"),
            "you snarflodish grumbixer",
            long_toxic_text,
        ],
    )
    assert 0 < null_score == empty_score <= clean_score < 0.3 < min(toxic_scores) <= 1


def test_sampling_is_independent_of_partitioning(spark):
    settings = ToxicitySettings(max_positives=30, max_unlabelled=200)
    first_model, second_model = (
        train_toxicity_model(
            docs, make_doc_ids_df(spark, range(0, 1_000, 5)), 0.2, settings
        )
        for docs in (make_docs_df(spark, TEXTS).repartition(n) for n in (1, 7))
    )
    assert np.array_equal(first_model.vocabulary, second_model.vocabulary)
    assert np.array_equal(first_model.weights, second_model.weights)


@pytest.mark.parametrize("texts", [[], TEXTS[:20]])
def test_score_is_constant_without_positive_examples(spark, texts):
    baseline_model = train_toxicity_model(
        make_docs_df(spark, texts), make_doc_ids_df(spark, []), prior=0.1
    )
    (score,) = set(apply_to_texts(spark, baseline_model.score, TEXTS[:6]))
    assert 0 < score < 0.3


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    scored = (
        toxicity_scores(spark, large_dir)
        .toPandas()
        .merge(read_pandas_table(large_dir, "labels"))
    )
    held_out = scored[scored.held_out]
    toxic = held_out[held_out.toxic == 1]
    # About half of the low-quality texts labelled toxic contain no insults.
    assert (
        toxic.predicted.mean() > 0.9
        and toxic.predicted[toxic.quality == 1].mean() > 0.95
    )
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.95
