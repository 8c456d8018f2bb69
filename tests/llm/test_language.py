"""Test language identification on held-out data and edge cases."""

import string

import pytest

from reelrank.llm.jobs import document_languages
from reelrank.llm.language import (
    LanguageSettings,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    apply_to_texts,
    make_docs_df,
    generate_text,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"

# Enough synthetic languages to require a multi-byte bitmask.
SYLLABLES = {
    f"x{first}": " ".join(
        consonant + vowel for consonant in (first, second) for vowel in "aeiou"
    )
    for first, second in zip("bcdfghjkl", "cdfghjklm")
} | {"cyrillic": "ка ло ми ра те", "han": "山 川 日 月 火"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(800, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(3)
    ]
    edge_case_rows = [
        (None, "xb"),
        ("", "empty"),
        ("unlabelled", None),
        ("unknown", "und"),
        *[rows[0]] * 9,
    ]
    return train_language_model(
        with_conflicting_columns(
            spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA)
        )
    )


def test_identifies_unseen_texts_across_scripts(spark, model):
    texts = [
        generate_text(15, "unseen", syllables).upper()
        for syllables in SYLLABLES.values()
    ]
    predictions = apply_to_texts(spark, model.predict, texts)
    assert [prediction.lang for prediction in predictions] == list(SYLLABLES)
    assert all(0.8 < prediction.score <= 1 for prediction in predictions)


def test_handles_edge_case_texts(spark, model):
    mixed_text = f"{generate_text(20_000, 1, SYLLABLES['xb'])} {generate_text(60_000, 1, SYLLABLES['xk'])}"
    predictions = apply_to_texts(
        spark, model.predict, [None, "", "12 + 3 …", "q", mixed_text]
    )
    assert [tuple(prediction) for prediction in predictions[:4]] == [
        *[("und", 0.0)] * 3,
        ("xb", 0.0),
    ]
    assert tuple(predictions[4]) == ("xk", pytest.approx(0.75, abs=0.05))


def test_false_positives_do_not_inflate_score(spark):
    training_text = generate_text(4_000, 1, " ".join(string.ascii_lowercase))
    latin_model = train_language_model(
        spark.createDataFrame([(training_text, "latin")], LABELLED_SCHEMA)
    )
    (prediction,) = apply_to_texts(
        spark,
        latin_model.predict,
        [generate_text(9_000, 2, " ".join("абвгдежзиклмнопрстуф"))],
    )
    assert prediction.score < latin_model.false_positive_rates[0] / 2


def test_filter_drops_rejected_rows(spark, model):
    texts = [
        generate_text(20, 1, SYLLABLES["xb"]),
        generate_text(20, 1, SYLLABLES["han"]),
        "zzz qqq www",
        None,
    ]
    docs = with_conflicting_columns(make_docs_df(spark, texts))
    assert collect_sorted_rows(filter_by_language(docs, model)) == [
        (n, texts[n], *CONFLICTING_COLUMN_NAMES) for n in (0, 1)
    ]
    assert collect_sorted_rows(
        filter_by_language(docs, model, languages=["han"]).select("doc_id")
    ) == [(1,)]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert [
        tuple(prediction)
        for prediction in apply_to_texts(spark, empty_model.predict, ["word"])
    ] == [("und", 0.0)]
    assert filter_by_language(make_docs_df(spark, []), empty_model).count() == 0


def test_raises_when_max_languages_is_exceeded(spark):
    docs = spark.createDataFrame(
        [("some words", lang) for lang in "abc"], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(docs, LanguageSettings(max_languages=2))


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    docs = (
        document_languages(spark, medium_dir)
        .toPandas()
        .merge(read_pandas_table(medium_dir, "documents"))
    )
    held_out = docs[docs.held_out]
    assert 0.15 < len(held_out) / len(docs) < 0.25
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
