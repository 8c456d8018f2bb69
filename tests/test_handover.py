"""Tests for exporting the model in Spark MLlib format."""

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from reelrank import FactorModel
from reelrank.operators.scoring import score_pairs
from reelrank.plans.handover import export_standard_model
from reelrank.sources import schemas
from reelrank.sources.dataset import Dataset
from reelrank.sources.mllib_export import export_for_mllib, load_export
from tests.support import collect_sorted_rows


def test_export_loads_in_mllib_with_matching_scores(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    rows = export_standard_model(spark, odd_dir, tmp_path).collect()
    (export_dir,) = tmp_path.iterdir()
    mllib_model = ALSModel.load(str(export_dir))
    params = (
        mllib_model.getUserCol(),
        mllib_model.getItemCol(),
        mllib_model.getColdStartStrategy(),
    )
    assert (mllib_model.rank, *params) == (10, "user_id", "item", "drop")
    assert sorted(
        (row.side, row.id, row.features) for row in rows
    ) == collect_sorted_rows(dataset.model.vectors())
    assert all((row.id == row.stored_id) == (abs(row.id) < 2**31) for row in rows)

    predictions = score_pairs(dataset.model, dataset.ratings).toPandas()
    for row in rows:
        scores = predictions.score[predictions[f"{row.side}_id"] == row.id]
        assert row.n_scored == len(scores)
        assert row.mean_score == (
            pytest.approx(scores.mean(), abs=1e-5) if len(scores) else None
        )


def test_surrogate_id_does_not_collide_with_existing_id(spark, tmp_path):
    colliding_id = (
        spark.range(2**40, 2**40 + 1).select(F.hash("id", F.lit(0))).first()[0]
    )
    vectors = spark.createDataFrame(
        [(2**40, [1.0]), (colliding_id, [2.0])], schemas.VECTORS
    )
    export_for_mllib(FactorModel(vectors, vectors), f"{tmp_path}/model")
    _, restored_model = load_export(spark, f"{tmp_path}/model")
    assert collect_sorted_rows(
        restored_model.users.drop("stored_id")
    ) == collect_sorted_rows(vectors)


def test_64_bit_ids_are_rejected_without_surrogate_ids(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="32-bit"):
        export_standard_model(spark, odd_dir, tmp_path, substitutes=False)
    assert not list(tmp_path.iterdir())
