"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html), ``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.llm.columns import as_bytes
from reelrank.llm.decontamination import find_contamination
from reelrank.llm.embeddings import cluster_embeddings
from reelrank.llm.language import train_language_model
from reelrank.llm.license_templates import FAMILY_PHRASES, NOTICES
from reelrank.llm.licenses import scan_licenses
from reelrank.llm.main_text import train_block_labeller
from reelrank.llm.repeats import mark_duplicate_spans, remove_spans
from reelrank.llm.sentence_pieces import UnigramTokenizer
from reelrank.llm.simhash import cluster_near_duplicates
from reelrank.llm.token_counts import TokenCounter
from reelrank.llm.toxicity import train_toxicity_model

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return limits.ensure_min_parallelism(read_table(spark, data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir) / name


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity; a quarter is held out of training for evaluation.

    Non-toxic labels are used only to estimate the class prior.
    """
    held_out = _in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    n_toxic, n_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    train_docs = read_table(spark, data_dir, "documents").filter(~held_out)
    # Smooth with pseudocounts of one toxic label in ten, so the prior is never 0 or 1.
    prior = (n_toxic + 1) / (n_labelled + 10)
    model = train_toxicity_model(train_docs, labels.filter("toxic = 1"), prior)
    scored = _read_text_table(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and the positions of licence family phrases."""
    scanned = scan_licenses(_read_text_table(spark, data_dir), FAMILY_PHRASES + NOTICES)
    matches = F.col("licenses.matches")
    family_matches = F.filter(
        matches, lambda match: match["template"] < len(FAMILY_PHRASES)
    )

    def format_labels(license_matches: Column) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(license_matches["label"])), ","
        )

    return scanned.select(
        "doc_id",
        "licenses.n_words",
        F.size(family_matches).cast("bigint").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    labeller = train_block_labeller(read_table(spark, data_dir, "pages"))
    pages = _read_text_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", labeller.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``doc_id, token_ids, n_tokens`` and whether its text round-trips.

    Null text is treated as empty.
    """
    tokenizer = UnigramTokenizer.from_file(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded = docs.select("doc_id", tokenizer.encode_and_verify("text").alias("pieces"))
    n_tokens = F.size("pieces.token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "pieces.token_ids", n_tokens, "pieces.round_trip")


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and verify them by decoding."""
    return encode_documents(_read_text_table(spark, data_dir), tokenizer_dir)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's hexadecimal SimHash and its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_text_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a fifth is held out of training for evaluation."""
    docs = _read_text_table(spark, data_dir)
    held_out = _in_fold(0, 5)
    prediction = train_language_model(docs.filter(~held_out)).predict("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context length."""
    counter = TokenCounter.from_file(
        resolve_tokenizer_path(BYTE_PAIR_MODEL, tokenizer_dir)
    )
    counts = _read_text_table(spark, data_dir).select(
        "doc_id",
        F.length(as_bytes("text")).cast("bigint").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark matches and minimum edit distance."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(
        limits.ensure_min_parallelism(docs), read_table(spark, data_dir, "benchmark")
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("min_distance").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "min_distance",
        )
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors per label, and mark each cluster's lowest id as kept."""
    clusters = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), label_col="label"
    )
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, and a hash of the remainder."""
    marked = mark_duplicate_spans(
        _read_text_table(spark, data_dir).select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return marked.select(
        "doc_id",
        F.length(as_bytes("text")).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2(remove_spans("text", "repeats"), 256).alias("kept_sha256"),
    )
