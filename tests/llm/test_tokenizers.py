"""Test token counts and token IDs against the tokenizers and SentencePiece libraries."""

from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from reelrank.llm import jobs
from reelrank.llm.sentence_pieces import UnigramTokenizer
from reelrank.llm.token_counts import TokenCounter
from tests.llm.corpus import apply_to_texts, generate_text, read_pandas_table
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"ast'  \n\t1!é漢\xa0\x85\x1c\0😀▁",
    "re",
    "ll",
    "<|endoftext|>",
    "<s>",
    "ab" * 60,
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "same",
    "same",
    generate_text(150_000, 1),
    "ab" * 30_000,
    " " * 5_000,
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_MODEL))


@pytest.fixture(scope="module")
def library_counts():
    reference_tokenizer = Tokenizer.from_file(
        str(jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_MODEL))
    )
    encode = partial(reference_tokenizer.encode, add_special_tokens=False)
    return lambda texts: [len(encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def unigram():
    return UnigramTokenizer.from_file(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(
        model_file=str(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))
    )


@settings(deadline=None, max_examples=60)
@given(texts=TEXT_LIST_STRATEGY)
def test_token_counts_match_reference(counter, library_counts, texts):
    assert counter.count_batch(pa.array(texts)).to_pylist() == library_counts(texts)


def test_token_counts_on_edge_case_texts(spark, counter, library_counts):
    assert apply_to_texts(spark, counter.count, EDGE_CASE_TEXTS) == library_counts(
        EDGE_CASE_TEXTS
    )
    assert apply_to_texts(spark, counter.count, []) == []


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    vocabulary = [*pre_tokenizers.ByteLevel.alphabet(), "ab", "bc", "abc"]
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    reference_tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocabulary)}, merges)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference_tokenizer.save(str(tmp_path / "small.json"))
    small_counter = TokenCounter.from_file(tmp_path / "small.json")
    assert b"abc" not in small_counter.whole_tokens.to_pylist()
    assert small_counter.count_batch(pa.array(["abc", "bc"])).to_pylist() == [
        len(reference_tokenizer.encode("abc")),
        1,
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(jobs.resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_on_sample_data(spark, medium_dir, library_counts):
    docs = read_pandas_table(medium_dir, "documents")
    docs_with_counts = zip(docs.doc_id, docs.text, library_counts(docs.text))
    expected = sorted(
        (doc_id, len(text.encode()), n, n > 512) for doc_id, text, n in docs_with_counts
    )
    assert (
        collect_sorted_rows(jobs.document_token_counts(spark, medium_dir)) == expected
    )


@settings(deadline=None, max_examples=60)
@given(texts=TEXT_LIST_STRATEGY)
def test_round_trip_with_unigram_and_sentencepiece_decoders(
    unigram, piece_library, texts
):
    ids = unigram.encode_batch(pa.array(texts))
    assert unigram.decode_batch(ids).cast(pa.string()).to_pylist() == texts
    assert [piece_library.decode(row) for row in ids.to_pylist()] == texts


def test_segmentation_scores_match_sentencepiece_unigram(unigram, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(
        jobs.resolve_tokenizer_path(jobs.PIECE_MODEL).read_bytes()
    )
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, unigram.scores):
        piece.score = score
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    tokenizer = UnigramTokenizer.from_file(path)
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))

    texts = [generate_text(6, seed) for seed in range(300)]
    texts += [
        "Ünï 漢字\n\t𓀀 x",
        "  two  spaces ",
        generate_text(200, 1).replace(" ", ""),
    ]
    for actual, expected in zip(
        tokenizer.encode_batch(pa.array(texts)).to_pylist(),
        reference_tokenizer.encode(texts),
    ):
        assert len(actual) == len(expected)
        assert tokenizer.scores[actual].sum() == pytest.approx(
            tokenizer.scores[expected].sum(), abs=1e-3
        )


def test_round_trip_on_edge_case_texts(spark, unigram):
    def round_trip(text):
        return unigram.decode(unigram.encode(text))

    assert apply_to_texts(spark, round_trip, EDGE_CASE_TEXTS) == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert apply_to_texts(spark, round_trip, []) == []


def test_decodes_edge_case_token_ids(spark, unigram, piece_library):
    hello_id, lead_byte_id = piece_library.piece_to_id(["▁Hello", "<0xC3>"])
    rows = [
        (None,),
        ([],),
        ([1, hello_id, hello_id, 2],),
        ([lead_byte_id],),
        ([None],),
        ([-1, 10**6],),
    ]
    decoded = (
        spark.createDataFrame(rows, "ids array<int>")
        .select(unigram.decode("ids"))
        .collect()
    )
    assert [row[0] for row in decoded] == ["", "", "Hello Hello", "�", " ⁇ ", " ⁇  ⁇ "]


def test_tokenization_on_sample_data(spark, medium_dir, piece_library):
    tokenized = jobs.document_pieces(spark, medium_dir).toPandas()
    docs = tokenized.merge(read_pandas_table(medium_dir, "documents"))
    assert docs.round_trip.all()
    assert [piece_library.decode(list(ids)) for ids in docs.token_ids] == list(
        docs.text
    )
    assert docs.n_tokens.sum() < 1.05 * sum(
        map(len, piece_library.encode(list(docs.text)))
    )
