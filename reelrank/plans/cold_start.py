"""Cold-start vectors for users and movies missing from the saved model, without retraining."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.model import explode_vectors
from reelrank.operators.genre_vectors import predict_vectors_from_genres
from reelrank.operators.least_squares import fold_in
from reelrank.sources.dataset import Dataset
from reelrank.sources.model_store import save_model
from reelrank.sources.scratch import output_folder


def fold_in_cold_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit vectors for cold users and movies to their ratings, and save the extended model."""
    data = Dataset(spark, data_dir)
    model = data.model
    new_factors = fold_in(model, data.ratings)
    save_model(
        model.extended_with(new_factors), f"{output_folder(spark, output_dir)}/model"
    )
    return explode_vectors(new_factors.vectors())


def cold_movie_vectors_from_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict vectors for cold catalog movies from their genres, even if they have no ratings."""
    data = Dataset(spark, data_dir)
    return predict_vectors_from_genres(data.movies, data.movie_factors)
