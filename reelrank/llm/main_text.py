"""Main text extraction from web pages using a recurrent network to classify blocks.

Each page is parsed into a sequence of text nodes. A bidirectional LSTM takes each node's tag path
and hashed words as input, so every prediction can use the whole page as context (Leonhardt et al.,
"Boilerplate removal using a neural sequence labeling model", 2020).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import frames
from reelrank.llm.columns import as_text, apply_in_slices
from reelrank.llm.kernels.hashing import hash_rows
from reelrank.llm.kernels.lstm import BiLstm
from reelrank.llm.kernels.markup import (
    FEATURE_BITS,
    PATH_BITS,
    TextNode,
    extract_text_nodes,
)
from reelrank.llm.kernels.ragged import Ragged, lengths_to_offsets
from reelrank.llm.kernels.words import split_normalized_words
from reelrank.llm.page_labels import (
    LabelledPage,
    SyntheticPageGenerator,
    labels_from_markup,
)

_WORD_BUCKETS = 32


@dataclass(frozen=True)
class LabellerSettings:
    """Training settings for the block labeller.

    Training samples at most ``max_pages`` pages of up to ``max_page_bytes`` each and generates
    ``typeset_pages`` synthetic pages from their words. These limits do not apply to extraction.
    """

    max_pages: int = 300
    max_page_bytes: int = 200_000
    typeset_pages: int = 1_200
    hidden_size: int = 16
    steps: int = 400
    pages_per_step: int = 24
    learning_rate: float = 0.02
    seed: int = 0


def _extract_features(pages: Sequence[Sequence[TextNode]]) -> Ragged:
    """Build per-node features: tag path bits, hashed word frequencies, length and layout."""
    nodes = [node for page in pages for node in page]
    packed_paths = b"".join(node.path.to_bytes(PATH_BITS // 8) for node in nodes)
    path_bits = np.unpackbits(np.frombuffer(packed_paths, np.uint8)).reshape(
        -1, PATH_BITS
    )
    words = split_normalized_words(pa.array([node.text for node in nodes], pa.string()))
    buckets = words.by_text(
        (hash_rows(words.spellings) % _WORD_BUCKETS).astype(np.int64)
    )
    flat_indices = buckets.rows() * _WORD_BUCKETS + buckets.values
    counts = np.bincount(flat_indices, minlength=len(nodes) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    n_words = buckets.lengths[:, None]
    page_offsets = lengths_to_offsets([len(page) for page in pages])
    layout_features = _extract_layout_features(
        nodes, Ragged(buckets.lengths, page_offsets)
    )
    columns = [
        path_bits,
        counts / (n_words + 2),
        np.log1p(n_words) / 2 - 1,
        layout_features,
    ]
    return Ragged(
        np.hstack([*columns, np.ones_like(n_words)], dtype=np.float32), page_offsets
    )


def _extract_layout_features(nodes: list[TextNode], n_words: Ragged) -> np.ndarray:
    """Build layout features from each node's inner and outer container elements.

    The features indicate which containers are shared with the previous node, and what fraction of
    the page's non-link words and headlines those containers hold.
    """
    page_idx = n_words.rows()
    containers = np.array([node.boxes for node in nodes], np.int64).reshape(-1, 2)
    inner, outer = (
        np.unique(page_idx[:, None] << 32 | containers, return_inverse=True)[1]
        .reshape(-1, 2)
        .T
    )
    columns = [
        current == np.insert(previous, 0, -1)[:-1]
        for current in (inner, outer)
        for previous in (inner, outer)
    ]
    n_non_link_words = n_words.values * [
        not node.path & FEATURE_BITS["a"] for node in nodes
    ]
    is_headline = [bool(node.path & FEATURE_BITS["h1"]) for node in nodes]
    for weights in (n_non_link_words, is_headline):
        direct, nested = (
            np.bincount(container_ids, weights, containers.size)
            for container_ids in (inner, outer)
        )
        page_totals = np.maximum(np.bincount(page_idx, weights), 1)[page_idx]
        columns += [
            2 * counts / page_totals
            for counts in (direct[inner], direct[outer], nested[outer])
        ]
    return np.column_stack(columns)


@dataclass(frozen=True)
class BlockLabeller:
    network: BiLstm

    @classmethod
    def fit(
        cls,
        examples: Sequence[LabelledPage],
        settings: LabellerSettings = LabellerSettings(),
    ) -> "BlockLabeller":
        """Train on pages whose text nodes are labelled as content or boilerplate."""
        features = _extract_features([[node for node, _ in page] for page in examples])
        labels = np.array([label for page in examples for _, label in page], np.float32)
        rng = np.random.default_rng(settings.seed)

        def sample_batches() -> Iterator[tuple[Ragged, np.ndarray]]:
            while True:
                page_idx = rng.integers(len(examples), size=settings.pages_per_step)
                yield features.take(page_idx), Ragged(labels, features.offsets).take(
                    page_idx
                ).values

        network = BiLstm(features.values.shape[1], settings.hidden_size, rng)
        network.fit(sample_batches(), settings.steps, settings.learning_rate)
        return cls(network)

    def main_text(self, html: Column | str) -> Column:
        """Extract all of a page's content blocks, one per line, with whitespace collapsed.

        Returns an empty string for pages that are null, empty or have no content. Malformed HTML is
        parsed on a best-effort basis, and duplicate blocks are kept. Pages are processed
        independently, so duplicate rows, extra columns and empty input are all supported.
        """
        return apply_in_slices(self.extract_batch, as_text(html), "string", 1 << 19)

    def extract_batch(self, pages: pa.Array) -> pa.Array:
        nodes_by_page = [extract_text_nodes(html) for html in pages.to_pylist()]
        features = _extract_features(nodes_by_page)
        logits = Ragged(self.network.logits(features), features.offsets)
        texts = [
            _select_content(nodes, logits[i].tolist())
            for i, nodes in enumerate(nodes_by_page)
        ]
        return pa.array(texts, pa.string())


def _select_content(nodes: list[TextNode], logits: list[float]) -> str:
    """Return the text of the blocks whose length-weighted sum of node logits is positive."""
    blocks = (
        list(block)
        for _, block in groupby(zip(nodes, logits), lambda pair: pair[0].block)
    )
    return "\n".join(
        " ".join("".join(node.text for node, _ in block).split())
        for block in blocks
        if sum(len(node.text) * logit for node, logit in block) > 0
    )


def train_block_labeller(
    pages: DataFrame,
    settings: LabellerSettings = LabellerSettings(),
    html_col: str = "html",
) -> BlockLabeller:
    """Train on a deduplicated sample of unlabelled pages. The input may be empty."""
    html_df = pages.select(as_text(html_col).alias("html"))
    eligible_pages = html_df.filter(F.octet_length("html") <= settings.max_page_bytes)
    sampled_rows = frames.bounded_sample(eligible_pages, settings.max_pages).collect()
    parsed_pages = [extract_text_nodes(row.html) for row in sampled_rows]
    examples = [page for page in map(labels_from_markup, parsed_pages) if page]
    words = [
        word for page in parsed_pages for node in page for word in node.text.split()
    ]
    generator = SyntheticPageGenerator(settings.seed, words)
    examples += [generator.page() for _ in range(settings.typeset_pages)]
    return BlockLabeller.fit(examples, settings)
