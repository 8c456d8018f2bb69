"""Helpers for small test corpora. All text is generated from random syllables."""

import random

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "spans",
    "text_key",
    "doc_order",
    "root",
    "copy",
    "group",
    "id",
    "score",
]


def generate_text(
    n_words: int, seed, syllables: str = "ka lo mi ra te su no vi de po an el"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_docs_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def apply_to_texts(spark, column_fn, texts) -> list:
    """Evaluate ``column_fn("text")`` on each text and return the results in input order."""
    rows = (
        with_conflicting_columns(make_docs_df(spark, texts))
        .select("doc_id", column_fn("text"))
        .collect()
    )
    return [row[1] for row in sorted(rows, key=lambda row: row[0])]


def read_pandas_table(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def reference_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using breadth-first search."""
    labels = {}
    for start in sorted(nodes):
        frontier = [] if start in labels else [start]
        while frontier:
            labels |= dict.fromkeys(frontier, start)
            frontier = [
                b
                for b in nodes
                if b not in labels and any(has_edge(a, b) for a in frontier)
            ]
    return labels
