"""Substring deduplication by ranking suffixes with distributed prefix doubling.

A byte is a duplicate if it lies in a window of ``min_bytes`` bytes that also occurs earlier in the
corpus (Lee et al., "Deduplicating training data makes language models better", 2022). Suffixes are
first ranked by a short prefix. Each iteration then sorts the pairs ``(rank[i], rank[i + offset])``,
which doubles the ranked prefix length, and discards positions that have become unique
(Dementiev et al., "Better external memory suffix array construction", 2008).

Two lossless steps shrink the input first: identical texts are ranked only once, and a winnowing
filter prunes positions that cannot be duplicates. Each block emits a distinct key only once, so
frequent passages do not become hot keys.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.kernels.memory import reuse_freed_arrays
from reelrank.llm import frames
from reelrank.llm.columns import as_bytes
from reelrank.llm.frames import DOCUMENT_KEY
from reelrank.llm.kernels import doubling, parcels
from reelrank.llm.kernels.doubling import PrefixDoublingStep, RankInitializer
from reelrank.llm.kernels.winnowing import SEGMENT_SCHEMA, WinnowingFilter
from reelrank.operators.ranking import with_running_total
from reelrank.sources.scratch import (
    materialize,
    prompt_shuffle_cleanup,
    release,
    scratch_scope,
)

_BLOCKS_PER_TASK = 12
_BLOCKS_PER_WINNOWING_BUCKET = 16
_MIN_BLOCKS_PER_PASS = 16


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication.

    ``min_bytes`` determines the result; the other settings only trade memory and disk for runtime.

    Initial ranks come from a 64-bit hash of ``seed_bytes`` bytes. A hash collision matters only if
    the two windows match in all their other bytes. A task ranks about ``block_bytes`` positions at
    a time. Rank initialization uses enough passes to keep the hashes shuffled per pass within
    ``shuffle_ratio`` times the total text size.
    """

    min_bytes: int = 100
    seed_bytes: int = 25
    block_bytes: int = 1 << 19
    shuffle_ratio: float = 3.0

    def __post_init__(self):
        if min(self.min_bytes, self.seed_bytes, self.block_bytes) < 1:
            raise ValueError("Lengths must be positive.")


def mark_duplicate_spans(
    docs: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "repeats",
) -> DataFrame:
    """Add or replace ``output_col`` with each text's maximal duplicate byte spans ``start, stop``.

    Occurrences are ordered by id, then by offset within the document. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document and get the same spans. Null texts and those shorter than ``min_bytes`` get an empty
    list. Texts are never truncated, other columns are preserved, and empty input gives empty output.
    """
    row_with_spans = F.col("row").withField(output_col, F.col("spans"))
    docs_with_spans = _attach_spans(docs, settings, id_col, text_col)
    return docs_with_spans.withColumn("row", row_with_spans).select("row.*")


def remove_duplicate_spans(
    docs: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``mark_duplicate_spans`` from each text.

    All rows are preserved and null texts stay null. Characters only partly covered by a span are
    kept, so valid UTF-8 remains valid.
    """
    row = F.col("row")
    deduped_text = remove_spans(
        row[text_col], F.col("spans"), whole_characters=True
    ).cast("string")
    updated_row = row.withField(
        text_col, F.when(row[text_col].isNotNull(), deduped_text)
    )
    docs_with_spans = _attach_spans(docs, settings, id_col, text_col)
    return docs_with_spans.withColumn("row", updated_row).select("row.*")


def remove_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` without ``spans``, which must be byte ranges in ascending order."""

    def remove_from_text(data: bytes, ranges: list[dict]) -> bytes:
        chunks, cursor = [], 0
        for span in ranges:
            start, stop = span["start"], span["stop"]
            while whole_characters and start < stop and data[start] & 0xC0 == 0x80:
                start += 1
            while (
                whole_characters
                and start < stop < len(data)
                and data[stop] & 0xC0 == 0x80
            ):
                stop -= 1
            chunks.append(data[cursor:start])
            cursor = stop
        return b"".join([*chunks, data[cursor:]])

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), span_lists.to_pylist()),
            pa.binary(),
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter.
    return F.arrow_udf(remove_from_batch, "binary").asNondeterministic()(
        as_bytes(text), spans
    )


def _attach_spans(
    docs: DataFrame, settings: SubstringDedupSettings, id_col: str, text_col: str
) -> DataFrame:
    texts = frames.select_with_document_key(
        docs, id_col, text_col, text=as_bytes(text_col)
    )
    spans = _find_duplicate_spans(
        texts.filter(F.length("text") >= settings.min_bytes), settings
    )
    joined = frames.nest_rows_with_key(docs, id_col, text_col).join(
        _with_hash_join_hint(spans), DOCUMENT_KEY, "left"
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``df`` fits one but is too large to broadcast.

    This avoids sorting full texts in a sort-merge join.
    """
    use_hash_join = limits.fits_hash_join(df) and not limits.fits_broadcast(df)
    return df.hint("shuffle_hash") if use_hash_join else df


def _find_duplicate_spans(
    texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return ``DOCUMENT_KEY, spans`` for the documents that contain duplicate bytes."""
    spark = texts.sparkSession
    with prompt_shuffle_cleanup(spark), scratch_scope(spark) as keep:
        digest = F.unhex(F.sha2("text", 256))
        n_bytes = F.length("text").cast("bigint")
        doc_digests = materialize(
            texts.withColumns({"text": digest, "n_bytes": n_bytes})
        )
        by_digest = doc_digests.groupBy("text", "text_key", "n_bytes")
        canonical_docs = materialize(
            by_digest.agg(F.min("doc_order").alias("doc_order")).drop("text")
        )
        exact_duplicates = doc_digests.join(canonical_docs, DOCUMENT_KEY, "left_anti")
        full_text_spans = exact_duplicates.select(
            *DOCUMENT_KEY, F.lit(0), "n_bytes"
        ).distinct()
        text_bytes = canonical_docs.agg(F.sum("n_bytes")).first()[0] or 1
        segments = _find_candidate_segments(texts, canonical_docs, text_bytes, settings)
        return keep(
            _merge_spans(
                _find_duplicates_by_rank(segments, text_bytes, settings).union(
                    full_text_spans
                )
            )
        )


def _find_candidate_segments(
    texts: DataFrame,
    canonical_docs: DataFrame,
    text_bytes: int,
    settings: SubstringDedupSettings,
) -> DataFrame:
    """Return the segments of canonical texts that pass the winnowing filter, with corpus offsets."""
    n_buckets = 1 + text_bytes // (_BLOCKS_PER_WINNOWING_BUCKET * settings.block_bytes)
    winnowing_filter = WinnowingFilter(
        settings.min_bytes, n_buckets, settings.block_bytes
    )
    # Sort to make batches deterministic: a retried task must route every anchor the same way.
    sorted_texts = texts.select("text_key", "text").sortWithinPartitions("text_key")
    anchor_messages = frames.flat_map_batches(
        sorted_texts, winnowing_filter.send_anchors, parcels.SCHEMA
    )
    duplicate_anchors = frames.map_groups(
        anchor_messages.groupBy("receiver"),
        winnowing_filter.recurring_anchors,
        parcels.SCHEMA,
    )
    anchors = frames.map_groups(
        duplicate_anchors.groupBy("receiver"),
        winnowing_filter.anchors_by_text,
        "text_key bigint, anchors binary",
    )
    padded_sizes = canonical_docs.withColumn("room", F.col("n_bytes") + 1)
    cumulative_sizes = with_running_total(padded_sizes, "room", DOCUMENT_KEY)
    positions = cumulative_sizes.selectExpr(*DOCUMENT_KEY, "running - room AS position")
    texts_with_anchors = texts.join(
        _with_hash_join_hint(materialize(positions.join(anchors, "text_key"))),
        DOCUMENT_KEY,
    )
    return materialize(
        frames.flat_map_batches(
            texts_with_anchors, winnowing_filter.cut_stretches, SEGMENT_SCHEMA
        )
    )


def _find_duplicates_by_rank(
    segments: DataFrame, text_bytes: int, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the byte spans covered by windows whose rank points to an earlier occurrence."""
    n_blocks = 1 + (segments.agg(F.sum("size")).first()[0] or 0) // settings.block_bytes
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(parallelism, n_blocks), n_blocks // _BLOCKS_PER_TASK)
    blocks = _build_blocks(segments, n_tasks, settings.block_bytes)
    release(segments)

    max_shuffle_bytes = (
        n_blocks * settings.block_bytes * doubling.REQUEST_DTYPE.itemsize
    )
    n_passes = math.ceil(max_shuffle_bytes / (settings.shuffle_ratio * text_bytes))
    n_passes = min(n_passes, 1 + n_blocks // _MIN_BLOCKS_PER_PASS)
    prefix_length = min(settings.seed_bytes, settings.min_bytes)
    ranks = _initialize_ranks(
        blocks,
        RankInitializer(prefix_length, n_passes, 1 + n_blocks // (2 * n_passes)),
        n_tasks,
    )
    release(blocks)
    while (
        prefix_length < settings.min_bytes
        and not ranks.filter(F.array_max("lags") > 0).isEmpty()
    ):
        offset = min(prefix_length, settings.min_bytes - prefix_length)
        ranks = _run_doubling_step(ranks, PrefixDoublingStep(offset), n_tasks)
        prefix_length += offset

    to_spans = partial(doubling.covered_spans, window=settings.min_bytes)
    return frames.flat_map_batches(ranks, to_spans, doubling.SPAN_SCHEMA)


def _build_blocks(segments: DataFrame, n_tasks: int, block_bytes: int) -> DataFrame:
    """Pack similar segments into blocks with unique ids. A frequent passage may fill several."""
    sort_cols = ["signature", "position"]
    sorted_segments = segments.repartitionByRange(
        n_tasks, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    pack = partial(doubling.pack_blocks, size=block_bytes)
    blocks = frames.flat_map_batches(
        sorted_segments.drop("signature"), pack, doubling.BLOCK_SCHEMA
    )
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _initialize_ranks(
    blocks: DataFrame, initializer: RankInitializer, n_tasks: int
) -> DataFrame:
    def run_pass(pass_idx: int) -> DataFrame:
        requests = frames.flat_map_batches(
            blocks, partial(initializer.ask, share=pass_idx), parcels.SCHEMA
        )
        buckets = requests.repartition(n_tasks, "receiver").groupBy("receiver")
        return materialize(
            frames.map_groups(buckets, initializer.answer, parcels.SCHEMA)
        )

    responses = reduce(DataFrame.union, map(run_pass, range(initializer.n_passes)))
    return _update_ranks(
        blocks,
        responses.withColumnRenamed("receiver", "block"),
        initializer.learn,
        n_tasks,
    )


def _run_doubling_step(
    ranks: DataFrame, step: PrefixDoublingStep, n_tasks: int
) -> DataFrame:
    """Partition positions by rank pair and use each group's minimum position as its new rank."""
    pairs = frames.flat_map_batches(ranks, step.open_pairs, doubling.PAIR_SCHEMA)
    pair_window = Window.partitionBy("rank", "next_rank")
    reranked = pairs.select(
        "block",
        "offset",
        (F.col("position") - F.min("position").over(pair_window)).alias("lag"),
        F.count("*").over(pair_window).alias("n_blocks"),
    )
    return _update_ranks(
        ranks, reranked.filter("n_blocks > 1").drop("n_blocks"), step.advance, n_tasks
    )


def _update_ranks(
    blocks: DataFrame, updates: DataFrame, kernel: Callable, n_tasks: int
) -> DataFrame:
    """Cogroup each block with its ``updates`` and apply ``kernel`` to compute the new ranks."""

    def apply_kernel(block: pa.Table, block_updates: pa.Table) -> pa.Table:
        reuse_freed_arrays()
        return kernel(block, block_updates)

    grouped_blocks, grouped_updates = (
        df.repartition(n_tasks, "block").groupBy("block") for df in (blocks, updates)
    )
    return materialize(
        grouped_blocks.cogroup(grouped_updates).applyInArrow(
            apply_kernel, doubling.RANKS_SCHEMA
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into one list per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    start, stop = F.col("start"), F.col("stop")
    is_span_start = F.coalesce(start > F.lag(stop).over(doc_window), F.lit(True))
    is_span_end = F.coalesce(stop < F.lead(start).over(doc_window), F.lit(True))
    boundaries = spans.withColumns(
        {"start": F.when(is_span_start, start), "stop": F.when(is_span_end, stop)}
    )
    agg_exprs = [
        F.sort_array(F.collect_list(col_name)).alias(col_name)
        for col_name in ("start", "stop")
    ]
    boundaries_by_doc = boundaries.groupBy(*DOCUMENT_KEY).agg(*agg_exprs)
    return boundaries_by_doc.select(
        *DOCUMENT_KEY, F.arrays_zip("start", "stop").alias("spans")
    )
