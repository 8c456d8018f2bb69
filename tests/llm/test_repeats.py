"""Test substring deduplication against a brute-force sliding window scan."""

import hashlib
import random
import re

import pytest

from reelrank.llm.jobs import repeated_bytes_report
from reelrank.llm.repeats import (
    SubstringDedupSettings,
    mark_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    make_docs_df,
    generate_text,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    seen, result = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        result.append([run.span() for run in re.finditer(b"x+", duplicate_mask)])
    return result


def collect_repeat_spans(docs, settings=SubstringDedupSettings()):
    rows = mark_duplicate_spans(docs, settings).orderBy("doc_id", "text").collect()
    return [[tuple(span) for span in row.repeats] for row in rows]


@pytest.mark.parametrize(
    "settings",
    [
        SubstringDedupSettings(min_bytes=13, seed_bytes=2, block_bytes=300),
        SubstringDedupSettings(min_bytes=20, seed_bytes=5, block_bytes=1_000),
        SubstringDedupSettings(min_bytes=3),
    ],
)
def test_spans_match_reference_on_repetitive_random_texts(spark, settings):
    rng = random.Random(settings.min_bytes)
    texts = ["".join(rng.choices("aaab\0", k=rng.randrange(200))) for _ in range(80)]
    texts += [texts[3] + texts[4], "".join(texts[5:30])]
    assert collect_repeat_spans(
        make_docs_df(spark, texts), settings
    ) == reference_spans(texts, settings.min_bytes)


def test_spans_respect_exact_threshold_and_document_boundaries(spark, both_plans):
    passage = generate_text(60, 1)
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"[{passage[120:220]}]",
        "1" * 50 + passage[:50].upper(),
        passage[50:100].upper() + "2" * 50,
        passage[:100].upper(),
        "é" * 51,
        None,
        "",
        passage,
    ]
    expected = [[], [], [(1, 101)], [], [], [], [(2, 102)], [], [], [(0, len(passage))]]
    assert collect_repeat_spans(make_docs_df(spark, texts)) == expected


def test_handles_long_texts_and_widely_duplicated_passage(spark):
    shared_passage = generate_text(40, "shared")
    long_text = generate_text(120_000, "long")
    texts = [
        f"{generate_text(20, n)} {shared_passage} {generate_text(5, -n)}"
        for n in range(300)
    ]
    texts += [long_text, f"again {long_text}", "z" * 700_000]
    assert collect_repeat_spans(make_docs_df(spark, texts)) == reference_spans(
        texts, 100
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = generate_text(40, 2)
    docs = spark.createDataFrame(
        [(None, text), (-5, text), (-5, text), (2**62, f"x{text}")], DOCS_SCHEMA
    )
    assert collect_repeat_spans(docs) == [
        [(0, len(text))],
        [],
        [],
        [(1, len(text) + 1)],
    ]


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    passage = generate_text(40, 3)
    # The characters adjacent to the passage differ in only one of their two UTF-8 bytes.
    docs = with_conflicting_columns(
        make_docs_df(spark, [f"ĩ{passage}é", f"é{passage}è", None])
    )
    result = remove_duplicate_spans(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result) == [
        (doc_id, text, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in enumerate([f"ĩ{passage}é", "éè", None])
    ]


def test_handles_empty_table(spark):
    marked = mark_duplicate_spans(
        make_docs_df(spark, []).selectExpr("*", "1 AS repeats")
    )
    assert marked.columns == ["doc_id", "text", "repeats"] and marked.count() == 0


def test_report_on_sample_data(spark, medium_dir):
    docs = read_pandas_table(medium_dir, "documents").sort_values("doc_id")
    expected = []
    for doc_id, text, spans in zip(
        docs.doc_id, docs.text, reference_spans(docs.text, 100)
    ):
        deduplicated = bytearray(data := text.encode())
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    assert collect_sorted_rows(repeated_bytes_report(spark, medium_dir)) == expected
