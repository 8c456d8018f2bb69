"""Corpus preprocessing pipeline: runs the standard stages from raw documents to token ids.

Each stage takes the session, the previous stage's output, and the data directory.
All stages accept an empty DataFrame, and all but the last preserve the input columns.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.jobs import encode_documents, read_table
from reelrank.llm.language import filter_by_language, train_language_model
from reelrank.llm.repeats import remove_duplicate_spans
from reelrank.llm.simhash import drop_near_duplicates
from reelrank.sources.scratch import materialize, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Cap the Arrow batches sent to Python at 8 MB, unless the session already sets a limit.

    Executors retain the buffers of their largest batches, which accumulate over the five stages.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_BYTES, None) is None:
            spark.conf.set(_BATCH_BYTES, 8 << 20)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in a labelled language.

    Unlabelled documents can pass the filter, but the result is empty if no document has a ``lang``.
    """
    return filter_by_language(docs, train_language_model(docs))


@_with_arrow_batch_limit
def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each SimHash cluster.

    Exact duplicate rows are clustered too, and all empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that duplicate earlier text, update ``n_chars``, and drop rows with no text."""
    deduped_df = remove_duplicate_spans(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return deduped_df.filter("n_chars > 0")


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_arrow_batch_limit
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids. Null and empty texts produce no tokens."""
    return encode_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        prev_df = docs
        docs = materialize(stage(spark, limits.ensure_min_parallelism(docs), sf_dir))
        release(prev_df)
    return docs
