"""Test license matching against handwritten cases, a brute-force template scan and reference SQL."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from reelrank.llm.definitions import load_sql_definition
from reelrank.llm.jobs import license_report
from reelrank.llm.license_templates import TEMPLATES, Template
from reelrank.llm.licenses import build_license_index, scan_licenses
from tests.llm.corpus import make_docs_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows


def tokenize_words(text: str) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def reference_matches(text: str) -> list[tuple[int, int]]:
    words_by_pos = dict(enumerate(tokenize_words(text)))
    matches = []
    for template_id, template in enumerate(TEMPLATES):
        parts = enumerate(template.parts())
        template_words = [
            (word, i % 2) for i, part in parts for word in tokenize_words(part)
        ]
        for start in range(-len(template_words), len(words_by_pos)):
            alignment = enumerate(template_words, start)
            missing = [
                is_required
                for pos, (word, is_required) in alignment
                if words_by_pos.get(pos) != word
            ]
            if (
                not any(missing)
                and 1 - len(missing) / len(template_words)
                >= template.min_coverage - 1e-9
            ):
                matches.append((max(start, 0), template_id))
    return sorted(matches)


def collect_license_matches(spark, texts):
    docs = with_conflicting_columns(make_docs_df(spark, texts)).selectExpr(
        "*", "0 AS licenses"
    )
    return [row.licenses for row in scan_licenses(docs).orderBy("doc_id").collect()]


def test_matching_requires_key_phrases_but_not_every_word(spark):
    texts = [
        "Released under the MIT License.",
        "Distributed under the MIT license",
        "Released under the XYZ License.",
        "Licensed under CC BY-NC 4.0. ALL RIGHTS RESERVED",
        "all rights",
        "reserved",
        None,
        "",
        f"{generate_text(100_000, 1)} cc by cc by",
    ]
    scans = collect_license_matches(spark, texts)
    assert [
        [(match.label, match.start) for match in scan.matches] for scan in scans
    ] == [
        [("mit", 0)],
        [("mit", 0)],
        [],
        [("cc-by-nc", 0), ("cc-by", 2), ("reserved", 7)],
        *[[]] * 4,
        [("cc-by", 100_000), ("cc-by", 100_002)],
    ]
    assert scans[0].matches[0].score == 1 > scans[1].matches[0].score > 0.5
    assert [scan.n_words for scan in scans[4:]] == [2, 1, 0, 0, 100_004]


def test_index_matches_reference_on_corrupted_notices(spark):
    rng = random.Random(2)

    def make_corrupted_notice() -> str:
        # Synthetic test data: real notices with some words deleted or replaced.
        words = [word.decode() for word in tokenize_words(rng.choice(TEMPLATES).text)]
        return " ".join(rng.choices([word, "", "é"], [20, 1, 3])[0] for word in words)

    texts = [" ".join(make_corrupted_notice() for _ in range(3)) for _ in range(60)] * 2
    actual = [
        sorted((m.start, m.template) for m in scan.matches)
        for scan in collect_license_matches(spark, texts)
    ]
    assert actual == [reference_matches(text) for text in texts]


def test_template_is_indexed_by_rarest_words(spark):
    docs = make_docs_df(spark, ["you may", "may you not", "not"])
    index = build_license_index(
        docs, [Template("own", "[you may not resell this]", 1.0)]
    )
    assert index.vocabulary.filter(index.postings.lengths > 0).to_pylist() == [
        b"resell ",
        b"this ",
    ]


def test_handles_empty_table(spark):
    assert collect_license_matches(spark, []) == []


def test_report_on_sample_data(spark, medium_dir):
    report = license_report(spark, medium_dir).toArrow()
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{medium_dir}/documents.parquet"))
        expected = conn.sql(
            load_sql_definition("license_family_phrases")
        ).to_arrow_table()
    assert_same_rows(report.select(expected.column_names), expected)
    labels = set(report["labels"].to_pylist())
    assert {
        "",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
        "mit",
        "reserved",
    } <= labels
