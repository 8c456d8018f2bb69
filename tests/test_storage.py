"""Tests for versioned tables, the model store and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from reelrank import FactorModel
from reelrank.operators.recommend import recommend_movies
from reelrank.operators.scoring import score_pairs
from reelrank.sources import folders, model_store, scratch, table
from reelrank.sources.dataset import Dataset
from reelrank.sources.table import Table
from tests.support import collect_sorted_rows, session_settings


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key long, value string")


@pytest.fixture
def model(spark, odd_dir):
    return Dataset(spark, odd_dir).model_with_metadata()


def inject_failure(df, column):
    return df.filter(F.assert_true(F.col(column).isNull()).isNull())


def test_table_supports_replace_append_and_upsert(spark, tmp_path, rows):
    target = Table(spark, tmp_path)
    assert not target.exists() and target.read(if_absent="key long").count() == 0
    with pytest.raises(FileNotFoundError):
        target.read()
    target.replace(rows((1, "gone")))
    target.replace(rows((2, "a")))
    snapshot_df = target.read()
    target.append(rows((3, "b")))
    target.upsert(rows((3, "c"), (4, "d")), ["key"])
    target.upsert(rows((4, None)), ["key"])
    target.append(rows((2, "e")))
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [
        (2, "a"),
        (2, "e"),
        (3, "c"),
        (4, None),
    ]
    assert collect_sorted_rows(snapshot_df) == [(2, "a")]


def test_failed_write_preserves_previous_table_version(spark, tmp_path, rows):
    target = Table(spark, tmp_path)
    target.replace(rows((1, "a")))
    with pytest.raises(Exception, match="is not true"):
        target.replace(inject_failure(rows((2, "b")), "key"))
    # Simulate a manifest truncated by an interrupted write.
    (tmp_path / "_versions" / "0000000002").write_text('{"parts": ["')
    assert collect_sorted_rows(target.read()) == [(1, "a")]
    target.append(rows((3, "c")))
    assert collect_sorted_rows(target.read()) == [(1, "a"), (3, "c")]


def test_replayed_batch_returns_previously_committed_rows(spark, tmp_path, rows):
    target = Table(spark, tmp_path)
    target.append(rows((1, "a")), batch_id=0)
    target.append(rows((2, "b")), batch_id=1)
    assert collect_sorted_rows(target.append(rows((2, "other")), batch_id=1)) == [
        (2, "b")
    ]
    assert collect_sorted_rows(target.read()) == [(1, "a"), (2, "b")]


def test_upserts_are_compacted_without_deleting_files(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(table, "PARTS_PER_TIER", 2)
    target = Table(spark, tmp_path)
    for batch_id in range(6):
        target.upsert(
            rows((0, str(batch_id)), (batch_id + 1, "new")), ["key"], batch_id
        )
    assert collect_sorted_rows(target.read()) == [
        (0, "5"),
        *[(key, "new") for key in range(1, 7)],
    ]
    active_dirs = set((tmp_path / "data").iterdir()) - set(
        map(Path, target.unused_folders())
    )
    assert len(active_dirs) <= 3 < len(target.unused_folders())


def test_appends_are_compacted_without_listing_manifests(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table, "PARTS_PER_TIER", 3)
    monkeypatch.delattr(folders, "names_descending")
    target = Table(spark, tmp_path)
    for batch_id in range(40):
        target.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert collect_sorted_rows(target.append(spark.range(0), 39)) == [(39,)]
    assert collect_sorted_rows(target.read()) == [(batch_id,) for batch_id in range(40)]
    manifests = [json.loads(path.read_text()) for path in tmp_path.glob("_versions/0*")]
    assert max(len(manifest["parts"]) for manifest in manifests) <= 7


@pytest.mark.parametrize("pointer", ["1", "", "torn"])
def test_manifest_log_tolerates_stale_or_corrupt_pointer(spark, tmp_path, pointer):
    manifest_log = table.ManifestLog(spark, str(tmp_path))
    for version in range(3):
        manifest_log.publish({"number": version})
    (tmp_path / "_versions" / "latest").write_text(pointer)
    assert manifest_log.latest() == {"number": 2}
    folders.create_text(spark, f"{tmp_path}/_versions/latest", pointer, overwrite=True)
    assert manifest_log.latest() == {"number": 2}


def test_saved_model_supersedes_previous_version_and_round_trips(
    spark, tmp_path, model
):
    old_factors = spark.range(1_000, 1_003).withColumn("features", F.lit([1.0]))
    old_version = model_store.save_model(
        FactorModel(old_factors, old_factors), str(tmp_path)
    )
    assert model_store.load_model(spark, str(tmp_path)).rank == 1
    model_store.save_model(model, str(tmp_path))
    assert model_store.superseded_versions(spark, str(tmp_path)) == [
        f"{tmp_path}/{old_version}"
    ]
    loaded = model_store.load_model(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.vectors()) == collect_sorted_rows(model.vectors())
    assert loaded.metadata == model.metadata
    assert collect_sorted_rows(
        loaded.described_vectors().drop("id", "features").distinct()
    ) == [
        ("movie", 10, "item", None, "drop"),
        ("user", 10, "user_id", None, "drop"),
    ]


def test_failed_model_save_raises_and_is_never_served(spark, tmp_path, model):
    failing_model = FactorModel(
        model.users, inject_failure(model.movies, "id"), model.metadata
    )
    with pytest.raises(model_store.ModelSaveFailed):
        model_store.save_model(failing_model, str(tmp_path))
    with pytest.raises(model_store.ModelNotFound):
        model_store.load_model(spark, str(tmp_path))
    version = model_store.save_model(model, str(tmp_path))
    with pytest.raises(model_store.ModelSaveFailed):
        model_store.save_model(failing_model, str(tmp_path))
    assert model_store.served_version(spark, str(tmp_path)) == version


@pytest.mark.parametrize("missing", ["metadata", "userFactors", "itemFactors"])
def test_load_model_rejects_incomplete_directory(spark, tmp_path, missing):
    for subdir in {"metadata", "userFactors", "itemFactors"} - {missing}:
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "part-00000").touch()
        (tmp_path / subdir / "_SUCCESS").touch()
    with pytest.raises(model_store.ModelNotFound, match=f"lacks {missing}$"):
        model_store.load_model(spark, str(tmp_path))


def test_loaded_mllib_model_gives_same_scores_and_recommendations(spark, tmp_path):
    ratings = spark.range(600).selectExpr(
        "id % 29 AS user_id",
        "id % 41 AS movie_id",
        "pmod(hash(id), 5) + 1.0D AS rating",
    )
    als = ALS(maxIter=2, seed=1, userCol="user_id", itemCol="movie_id").setNumBlocks(1)
    mllib_model = als.fit(ratings)
    mllib_model.save(f"{tmp_path}/model")
    loaded_model = model_store.load_model(spark, f"{tmp_path}/model")
    assert (loaded_model.rank, loaded_model.setting("predictionCol")) == (
        10,
        "prediction",
    )
    scored_df = score_pairs(loaded_model, mllib_model.transform(ratings))
    assert scored_df.filter("abs(score - prediction) < 1e-5").count() == 600
    mllib_recs = mllib_model.recommendForAllUsers(3).select(
        "user_id", F.posexplode("recommendations")
    )
    expected = collect_sorted_rows(
        mllib_recs.selectExpr("user_id", "pos + 1", "col.movie_id")
    )
    assert (
        collect_sorted_rows(recommend_movies(loaded_model, None, 3).drop("score"))
        == expected
    )


def test_scratch_data_is_written_to_session_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    session = spark.newSession()
    with session_settings(session, settings):
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone-elses").touch()
    unscoped_df = scratch.materialize(session.range(3))
    with scratch.scratch_scope(session):
        scoped_files = scratch.materialize(session.range(3)).inputFiles()
    assert all(
        str(tmp_path) in path for path in unscoped_df.inputFiles() + scoped_files
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == len(unscoped_df.inputFiles())
    assert unscoped_df.count() == 3 and (tmp_path / "someone-elses").exists()


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    with scratch.scratch_scope(spark) as retain:
        scratch_df = retain(external_df)
    (scratch_file, *_), row_count = scratch_df.inputFiles(), scratch_df.count()
    scratch.release(external_df, scratch_df)
    assert external_df.count() == row_count == 3 and not folders.exists(
        spark, scratch_file
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")
