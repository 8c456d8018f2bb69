"""Test SimHash clustering against reference fingerprints and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from reelrank.llm import simhash
from reelrank.llm.jobs import near_duplicate_documents
from reelrank.llm.simhash import SimHashSettings
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    apply_to_texts,
    make_docs_df,
    reference_connected_components,
    generate_text,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_components(texts: dict) -> tuple[dict, dict]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    return fingerprints, reference_connected_components(
        fingerprints, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a  B",
        "a b c d",
        "É\xa0É\x1fx\0 y\vz",
        generate_text(30_000, 1),
    ]
    actual = [
        value % 2**64 for value in apply_to_texts(spark, simhash.fingerprint, texts)
    ]
    assert actual == [reference_fingerprint(text) for text in texts]


@pytest.mark.parametrize("shard_size", [40, 5_000])
def test_finds_all_similar_pairs_with_dense_cluster(spark, shard_size):
    rng, points = random.Random(5), {bits << 20 for bits in range(512)}
    for point in [rng.getrandbits(64) for _ in range(300)]:
        for _ in range(5):
            points.add(point := point ^ 1 << rng.randrange(64))
    points = sorted(point - 2**63 for point in points)
    fingerprints_df = spark.createDataFrame(
        [*zip([*points, *points, None])], "fingerprint long"
    )
    settings = SimHashSettings(shard_size=shard_size, tile_size=4 * shard_size)
    actual = simhash.find_similar_fingerprints(fingerprints_df, settings)
    pairs = ((a, b, distance(a, b)) for a, b in combinations(points, 2))
    assert collect_sorted_rows(actual) == [pair for pair in pairs if pair[2] <= 2]


def test_clusters_near_duplicates_transitively(spark, both_plans):
    words, texts = generate_text(600, 2).split(), {}
    for doc_id in range(120):
        words[5 * doc_id] = f"edit{doc_id}"
        texts[doc_id] = " ".join(words)
    _, expected = reference_components(texts)
    docs = make_docs_df(spark, texts.values())
    clusters = simhash.cluster_near_duplicates(
        docs, SimHashSettings(shard_size=8, tile_size=32)
    )
    assert 1 < len(set(expected.values())) < 60
    assert dict(clusters.select("doc_id", "component_id").collect()) == expected


def test_keeps_one_row_per_cluster(spark):
    first, second, third = (generate_text(50, seed) for seed in range(3))
    rows = [
        (7, first),
        (3, first.upper()),
        (None, first),
        (4, second),
        (4, second),
        (None, third),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (9, ""), (8, None)], DOCS_SCHEMA)
    )
    expected = [(None, third), (3, first.upper()), (4, second), (8, None)]
    deduplicated = simhash.drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]
    clusters = simhash.cluster_near_duplicates(docs).select("doc_id", "component_id")
    null_id_rows = [(None, None), (None, 3)]
    assert collect_sorted_rows(clusters) == [
        *null_id_rows,
        (3, 3),
        (4, 4),
        (4, 4),
        (7, 3),
        (8, 8),
        (9, 8),
    ]


def test_handles_empty_table(spark):
    assert simhash.drop_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_clustering_on_sample_data(spark, medium_dir):
    docs = read_pandas_table(medium_dir, "documents")
    fingerprints, components = reference_components(dict(zip(docs.doc_id, docs.text)))
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert collect_sorted_rows(near_duplicate_documents(spark, medium_dir)) == expected
