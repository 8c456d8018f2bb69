"""Detect benchmark contamination in a corpus, including copies with word-level edits.

Item-sized windows are embedded by random walks that map edit distance to Hamming distance. Sampled
coordinates of the embeddings are looked up in an index of the items, and every candidate is
verified by exact edit distance. Windows with too few of the benchmark's bigrams to match any item
are not embedded. The corpus is only scanned, never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import frames
from reelrank.llm.columns import as_text
from reelrank.llm.frames import DOCUMENT_KEY
from reelrank.llm.kernels.item_index import ItemIndex, hash_words
from reelrank.llm.kernels.ragged import SLICE_BYTES, get_row_sizes, slice_by_size
from reelrank.sources.scratch import materialize

_CONTAMINATION_COLUMNS = ["doc_id", "item_id", "item_words", "distance", "last_word"]


@dataclass(frozen=True)
class DecontaminationSettings:
    """An item matches passages within an edit distance of ``edit_share`` times its word count.

    Embeddings are repeated until they reach ``recall`` on synthetic copies with that many edits.
    Exact copies are always found, and there are no false positives. Items under ``min_words``
    words are ignored, since they occur by chance. The benchmark is indexed in blocks of about
    ``block_bytes`` of text, each of which requires one scan of the corpus.
    """

    edit_share: float = 0.2
    recall: float = 0.97
    sampled_coordinates: int = 4
    min_words: int = 5
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not (
            0 <= self.edit_share < 1 and 0 < self.recall <= 1 and self.min_words > 0
        ):
            raise ValueError(
                "Shares must lie between 0 and 1, and min_words must be positive."
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id, text``) that it contains.

    Returns ``doc_id, item_id, item_words, distance, last_word`` for the closest passage, or the
    earliest on a tie. Word positions are zero-based, and matching ignores case and punctuation.
    Null and empty texts match nothing. Null ids are preserved. Duplicate documents are each
    reported, while items are deduplicated. Other columns are ignored, and the result is empty if
    either table is empty.
    """
    return _find_benchmark_matches(docs, benchmark, settings, id_col, text_col).select(
        *_CONTAMINATION_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, for which ``find_contamination`` finds no match."""
    contaminated_keys = _find_benchmark_matches(
        docs, benchmark, settings, id_col, text_col
    ).select(*DOCUMENT_KEY)
    rows = frames.nest_rows_with_key(docs, id_col, text_col)
    return rows.join(materialize(contaminated_keys), DOCUMENT_KEY, "left_anti").select(
        "row.*"
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings,
    id_col: str,
    text_col: str,
) -> DataFrame:
    columns = {"doc_id": F.col(id_col).cast("bigint"), "text": as_text(text_col)}
    texts = frames.select_with_document_key(docs, id_col, text_col, **columns)
    items = benchmark.select(
        F.col("item_id").cast("bigint"), as_text("text").alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = (items.filter(block_id == i).toArrow() for i in range(n_blocks))
    return reduce(DataFrame.union, (_scan(texts, block, settings) for block in blocks))


def _scan(
    texts: DataFrame, items: pa.Table, settings: DecontaminationSettings
) -> DataFrame:
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    hashes = hash_words(items["text"].combine_chunks())
    eligible_rows = np.flatnonzero(hashes.lengths >= settings.min_words)
    item_ids = items["item_id"].combine_chunks().take(eligible_rows)
    hashes = hashes.take(eligible_rows)
    index = ItemIndex(
        hashes, settings.edit_share, settings.sampled_coordinates, settings.recall
    )

    def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_size(get_row_sizes(batch["text"]), 2 * SLICE_BYTES):
            if matches := list(index.occurrences(hash_words(batch["text"][row_slice]))):
                rows, item_idx, distance, stop = np.array(matches).T.copy()
                doc_cols = batch[row_slice].drop_columns("text").take(rows).columns
                match_cols = [
                    item_ids.take(item_idx),
                    hashes.lengths[item_idx],
                    distance,
                    stop - 1,
                ]
                yield pa.record_batch(
                    [*doc_cols, *match_cols], DOCUMENT_KEY + _CONTAMINATION_COLUMNS
                )

    schema = ", ".join(
        f"{name} bigint" for name in DOCUMENT_KEY + _CONTAMINATION_COLUMNS
    )
    return frames.flat_map_batches(texts, search_batch, schema)
