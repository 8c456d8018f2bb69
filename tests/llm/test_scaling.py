"""Test scalability properties not visible in job output: skew, shuffle size and query plans."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import frames, jobs
from reelrank.llm.kernels import vantage
from reelrank.llm.kernels.doubling import REQUEST_DTYPE, RankInitializer, pack_blocks
from reelrank.llm.kernels.ragged import get_row_sizes
from reelrank.llm.kernels.winnowing import WinnowingFilter
from reelrank.llm.licenses import scan_licenses
from tests.llm.corpus import generate_text


def test_shared_passage_does_not_skew_winnowing_buckets():
    texts = [f"{i} {generate_text(25, 'shared')}".encode() for i in range(4_000)]
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
    batch = pa.record_batch({"text_key": keys, "text": texts})
    messages = pa.Table.from_batches(
        WinnowingFilter(100, 32, 1_000).send_anchors(batch)
    )
    bucket_sizes = np.bincount(
        messages["receiver"], get_row_sizes(messages["records"]), 32
    )
    assert bucket_sizes.max() < 1.5 * bucket_sizes.mean()


def test_rank_requests_are_deduplicated_within_block():
    passage = generate_text(100, 1).encode()
    indices = np.arange(300)
    sizes = np.full(300, len(passage))
    spans = pa.record_batch(
        {"position": 1_000 * indices, "size": sizes, "data": [passage] * 300}
    )
    (block,) = pack_blocks(spans, 1 << 20)
    (requests,) = RankInitializer(25, 1, 4).ask(
        block.append_column("block", pa.array([0])), share=0
    )
    assert get_row_sizes(requests["records"]).sum() == REQUEST_DTYPE.itemsize * (
        len(passage) - 24
    )


def test_fingerprint_shards_are_balanced_with_bounded_overlap():
    points = np.random.default_rng(1).integers(-(2**63), 2**63, 200_000)
    tree = vantage.ShardTree.fit(points[:1_000], radius=2, points_per_shard=64)
    shard_sizes = np.array([len(members) for _, members in tree.route(points)])
    assert shard_sizes.max() < len(points) / 8 and shard_sizes.sum() < 4 * len(points)


def test_dense_fingerprint_cluster_yields_fewer_edges_than_points():
    cluster = pa.table({"fingerprint": np.arange(4_096)})
    assert vantage.spanning_links(cluster, radius=2).num_rows == 4_095


def test_skewed_group_splits_into_bounded_tiles_covering_each_pair_once(spark):
    def count_rows_and_pairs(tile: pa.Table) -> pa.Table:
        n_left, n_diagonal, n_right = np.bincount(
            np.asarray(tile["side"]) + 1, minlength=3
        )
        return pa.table(
            {
                "rows": [len(tile)],
                "pairs": [n_left * n_right + n_diagonal * (n_diagonal - 1) // 2],
            }
        )

    members = spark.range(3_000).selectExpr("id", "if(id < 1000, 0, id div 2) AS key")
    schema = "rows bigint, pairs bigint"
    tiles = frames.compare_within_groups(
        members, ["key"], "id", count_rows_and_pairs, schema, 200
    ).toPandas()
    assert tiles.rows.max() < 260 and tiles.pairs.sum() == 1_000 * 999 // 2 + 1_000


@pytest.mark.parametrize("operator", [jobs.encode_documents, scan_licenses])
def test_row_wise_operators_use_single_pass_and_prune_columns(
    spark, small_dir, capsys, operator
):
    docs = jobs.read_table(spark, small_dir, "documents")
    operator(docs).drop("lang", "source", "n_chars").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "struct<doc_id:bigint,text:string>" in plan
