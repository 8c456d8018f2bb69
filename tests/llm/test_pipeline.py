"""Test the corpus pipeline with dirty documents injected to exercise each stage."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelrank.llm.jobs import PIECE_MODEL, resolve_tokenizer_path
from reelrank.sources.scratch import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_TEXTS = {doc_id: generate_text(300, doc_id) for doc_id in range(20)}
ITEM = generate_text(12, "item")
OWN_START = generate_text(30, "own")
DIRTY_TEXTS = {
    100: None,
    101: "",
    102: "xqzw " * 40,
    103: CLEAN_TEXTS[0].upper(),
    104: f"{OWN_START}!{CLEAN_TEXTS[1][200:700]}?",
    105: CLEAN_TEXTS[2][:400],
    106: f"{generate_text(80, 'before')} {ITEM}",
}


def write_data_dir(spark, data_dir, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, None if doc_id in (5, 102) else "xx", None, len(text or ""))
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame([(0, ITEM)], "item_id bigint, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def planted_dir(spark, tmp_path):
    return write_data_dir(
        spark,
        tmp_path,
        [*CLEAN_TEXTS.items(), *DIRTY_TEXTS.items(), (3, CLEAN_TEXTS[3])],
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    remaining_dirty_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        remaining_dirty_ids.append(
            {row.doc_id for row in docs.collect()} ^ set(CLEAN_TEXTS)
        )
    assert remaining_dirty_ids == [
        {103, 104, 105, 106},
        {104, 105, 106},
        {104, 106},
        {104},
    ]


def test_token_ids_decode_to_cleaned_texts(spark, planted_dir):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    rows = corpus_pipeline.run(spark, planted_dir).collect()
    decoded = sorted(
        (row.doc_id, reference_tokenizer.decode(row.token_ids)) for row in rows
    )
    assert decoded == [*CLEAN_TEXTS.items(), (104, f"{OWN_START}!?")]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).count() == 0
