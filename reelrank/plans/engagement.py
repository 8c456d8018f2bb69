"""Recommendation engagement: uptake reporting and like-probability prediction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import (
    LIKE_THRESHOLD,
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    is_like,
    is_valid,
    is_rated_since,
    to_utc_date,
)
from reelrank.model import FactorModel
from reelrank.operators import requests as forms
from reelrank.operators.as_of import compute_prior_means, as_of_join
from reelrank.operators.catalog import movie_ids
from reelrank.operators.recommend import recommend_movies
from reelrank.operators.scoring import score_pairs
from reelrank.operators.skew import skew_join
from reelrank.plans.training import PROMOTION_HOLDOUT_START
from reelrank.sources.dataset import MODEL_SAVED_AT, Dataset
from reelrank.sources.scratch import materialize, output_folder
from reelrank.sources.table import Table

LIKE_FEATURES = ["score", "user_mean", "movie_mean"]

# Imputed mean for a user or movie with no prior ratings.
NEUTRAL_STARS = 3.0

_MICROS_PER_HOUR = 3_600_000_000


def recommendation_uptake(
    spark: SparkSession, data_dir: str, window_hours: int = 168
) -> DataFrame:
    """Count the impressions rated within ``window_hours`` (default: one week), by day and rank.

    A rating is attributed to the user's last impression of the movie before it was received.
    """
    data = Dataset(spark, data_dir)
    accepted = forms.deduplicate_requests(data.requests).filter(
        F.col("status") == forms.OK
    )
    day = to_utc_date(F.unix_seconds("requested_at")).alias("day")
    time = F.unix_micros("requested_at").alias("time")
    requests = materialize(accepted.select("user_id", "k", time, "request_id", day))
    top_movies = recommend_movies(
        data.model, requests, forms.DEFAULT_LIST_LENGTHS.longest
    ).drop("score")
    in_catalog = skew_join(
        top_movies, movie_ids(data.movies), "movie_id", "left_semi", costly=True
    )
    recs = materialize(in_catalog)

    request_counts = requests.groupBy("user_id", "k", "day").count()
    impressions = (
        request_counts.join(recs, "user_id").filter("rank <= k").groupBy("day", "rank")
    )
    conversions = (
        _attribute_ratings(requests, recs, data.live_ratings, window_hours)
        .groupBy("day", "rank")
        .agg(
            F.count("*").alias("n_rated"),
            F.count_if(F.col("best") >= LIKE_THRESHOLD).alias("n_liked"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        )
    )
    report = impressions.agg(F.sum("count").alias("n_shown")).join(
        conversions, ["day", "rank"], "left"
    )
    return report.fillna(0, ["n_rated", "n_liked"])


def _attribute_ratings(
    requests: DataFrame, recs: DataFrame, live_ratings: DataFrame, window_hours: int
) -> DataFrame:
    """Return the rating count (``n``), sum (``stars``) and max (``best``) per rated impression."""
    join_keys = ["user_id", "rank"]
    by_time = live_ratings.filter(is_valid()).groupBy(
        *USER_MOVIE_KEY, F.unix_micros("received_at").alias("time")
    )
    ratings = by_time.agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("stars"),
        F.max("rating").alias("best"),
    )
    ratings = materialize(ratings.join(recs, USER_MOVIE_KEY))
    impressions = skew_join(
        requests, ratings.select(*join_keys).distinct(), "user_id"
    ).filter("rank <= k")
    matched = as_of_join(ratings, impressions.drop("k"), join_keys, _MICROS_PER_HOUR)
    attributed = matched.filter(
        F.col("time") - F.col("event.time") < window_hours * _MICROS_PER_HOUR
    )
    return attributed.groupBy("event.request_id", "event.day", "rank").agg(
        F.sum("n").alias("n"),
        F.sum("stars").alias("stars"),
        F.max("best").alias("best"),
    )


def build_like_examples(
    model: FactorModel, ratings: DataFrame, since: int = MODEL_SAVED_AT
) -> DataFrame:
    """Return the scorable ratings from ``since`` on, with point-in-time ``LIKE_FEATURES``."""
    timestamped = ratings.filter(is_valid() & F.col("ts").isNotNull())
    examples = score_pairs(model, timestamped.filter(is_rated_since(since)))
    for side in ("user", "movie"):
        means = compute_prior_means(timestamped, f"{side}_id", since).fillna(
            NEUTRAL_STARS, "mean"
        )
        join_keys = [f"{side}_id", "ts"]
        examples = examples.join(means.toDF(*join_keys, f"{side}_mean"), join_keys)
    return examples.select(*RATING_COLUMNS, *LIKE_FEATURES)


def fit_like_weights(
    examples: DataFrame, l2_penalty: float = 0.01
) -> dict[str, float] | None:
    """Fit a logistic regression and return its ``intercept`` and feature weights.

    Minimises the summed log loss plus ``l2_penalty`` times the sum of the squared weights.
    Returns None unless both classes are present.
    """
    n_examples, n_liked = examples.agg(F.count("*"), F.count_if(is_like())).first()
    if not 0 < n_liked < n_examples:
        return None
    # Rescale regParam because MLlib averages the loss and halves the L2 penalty.
    estimator = LogisticRegression(
        regParam=2 * l2_penalty / n_examples,
        standardization=False,
        tol=1e-12,
        maxIter=1_000,
    )
    features = array_to_vector(F.array(*LIKE_FEATURES)).alias("features")
    model = estimator.fit(
        examples.select(features, is_like().cast("double").alias("label"))
    )
    return {
        "intercept": model.intercept,
        **dict(zip(LIKE_FEATURES, model.coefficients.tolist())),
    }


def like_probability(weights: dict[str, float]) -> Column:
    logit = sum(
        (F.col(name) * weights[name] for name in LIKE_FEATURES), weights["intercept"]
    )
    return 1 / (1 + F.exp(-logit))


def train_like_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: int = PROMOTION_HOLDOUT_START,
) -> DataFrame:
    """Train a model of the probability that a user likes a movie, and score the holdout set.

    The weights are fitted to the ratings before ``holdout_start`` and saved as ``like_weights``.
    """
    data = Dataset(spark, data_dir)
    examples = materialize(build_like_examples(data.model, data.ratings))
    weights = fit_like_weights(examples.filter(~is_rated_since(holdout_start)))
    if weights is None:
        return examples.withColumn("probability", F.lit(None).cast("double")).limit(0)
    weights_df = spark.range(0, 1, 1, 1).select(
        [F.lit(weights[name]).alias(name) for name in weights]
    )
    Table(spark, f"{output_folder(spark, output_dir)}/like_weights").replace(weights_df)
    holdout = examples.filter(is_rated_since(holdout_start))
    return holdout.withColumn("probability", like_probability(weights))
