"""Test benchmark contamination detection against a dynamic programming edit distance."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_contamination,
)
from reelrank.llm.jobs import contamination_report
from reelrank.llm.kernels.random_walks import find_best_fuzzy_match
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    make_docs_df,
    generate_text,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_closest_match(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for stop, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[i] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[i + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], stop))
    return best


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["other"], ["extra", words[pos]]])
    return " ".join(words)


@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=80), st.lists(st.integers(1, 4))
)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert find_best_fuzzy_match(pattern, text) == reference_closest_match(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1_500])
def test_high_recall_at_edit_threshold_without_false_positives(spark, block_bytes):
    rng = random.Random(1)
    items = [
        generate_text(length, f"item{length}")
        for length in (6, 10, 15, 22, 30, 45, 60, 150)
    ]
    texts, expected = [], set()
    for doc_id in range(400):
        item_id = doc_id % len(items)
        item_words = items[item_id].split()
        edited = apply_random_edits(
            items[item_id], len(item_words) // rng.choice([5, 5, 5, 3]), rng
        )
        texts.append(
            f"{generate_text(rng.randrange(30), doc_id)} {edited} {generate_text(rng.randrange(3), 0)}"
        )
        distance, stop = reference_closest_match(item_words, texts[-1].split())
        if distance <= len(item_words) // 5:
            expected.add((doc_id, item_id, len(item_words), distance, stop - 1))
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    settings = DecontaminationSettings(block_bytes=block_bytes)
    actual = set(
        collect_sorted_rows(
            find_contamination(make_docs_df(spark, texts), benchmark, settings)
        )
    )
    assert 250 < len(expected) < 400
    assert actual <= expected and len(actual) >= 0.93 * len(expected)


def test_handles_edge_case_rows(spark):
    item = generate_text(20, "item")
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    benchmark = spark.createDataFrame(
        [(1, item), (1, item), (2, None), (3, ""), (4, "ka")], ITEMS_SCHEMA
    )
    clean_rows = [(None, "ka lo"), (1, None), (2, ""), (3, halves[0]), (4, halves[1])]
    uppercase_row = (5, item.upper().replace(" ", ",\n"))
    contaminated_rows = [
        (None, item),
        uppercase_row,
        uppercase_row,
        (6, f"{generate_text(200_000, 1)} {item} {item}"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(clean_rows + contaminated_rows, DOCS_SCHEMA).coalesce(1)
    )
    assert collect_sorted_rows(find_contamination(docs, benchmark)) == [
        (doc_id, 1, 20, 0, end_pos)
        for doc_id, end_pos in [(None, 19), (5, 19), (5, 19), (6, 200_019)]
    ]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows
    ]


def test_handles_empty_tables(spark):
    text = generate_text(20, 1)
    assert (
        drop_contaminated(
            make_docs_df(spark, [text]), spark.createDataFrame([], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    for texts in ([], [None]):
        benchmark = spark.createDataFrame([(None, text)], ITEMS_SCHEMA)
        assert find_contamination(make_docs_df(spark, texts), benchmark).count() == 0


def test_report_on_sample_data(spark, medium_dir):
    docs = read_pandas_table(medium_dir, "documents")
    items = read_pandas_table(medium_dir, "benchmark")
    expected = {
        doc.doc_id: [
            item.item_id for item in items.itertuples() if item.text in doc.text
        ]
        for doc in docs.itertuples()
    }
    report = contamination_report(spark, medium_dir).collect()
    assert any(expected.values())
    assert {row.doc_id: row.item_ids for row in report} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in report)
