"""Vector clustering with MLlib's k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.draws import DEFAULT_SEED
from reelrank.functions.vectors import distance, aggregate_elementwise
from reelrank.operators.ranking import top_k
from reelrank.sources.scratch import materialize

_INITIAL_MAX_ITER = 20


def segment(
    vectors: DataFrame, k: int = 10, seed: int = DEFAULT_SEED, settled: float = 0.97
) -> DataFrame:
    """Cluster ``id, features`` into ``k`` segments, as ``id, segment, segment_size, distance``.

    ``distance`` is measured to the segment's centroid. ``settled`` is the minimum fraction of
    vectors assigned to their nearest centroid. Raises ``RuntimeError`` if no fit reaches it.
    """
    # Deduplicate so that a heavily repeated vector cannot become several of the initial centroids.
    points = materialize(vectors.groupBy("features").agg(F.count("*").alias("copies")))
    sample = points.take(k + 1)
    rank = len(sample[0].features) if sample else 1
    if len(sample) <= k:
        segment_lookup = top_k(points, k, ["features"]).selectExpr(
            "features", "rank - 1 AS segment"
        )
        assignments = vectors.join(F.broadcast(segment_lookup), "features")
    else:
        point = array_to_vector(F.col("features"))
        model = _fit_until_converged(
            points.withColumn("point", point), k, rank, seed, settled
        )
        assignments = model.transform(vectors.withColumn("point", point))

    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("segment_size"),
        aggregate_elementwise("avg", "features", rank).alias("centre"),
    )
    return assignments.join(F.broadcast(centroids), "segment").select(
        "id",
        "segment",
        "segment_size",
        distance("features", "centre", rank).alias("distance"),
    )


def _fit_until_converged(
    points: DataFrame, k: int, rank: int, seed: int, settled: float
) -> KMeansModel:
    """Refit with a growing iteration limit until k-means converges with no empty segments.

    Extreme outliers can leave a short k-means|| initialization with too few centroids, so retries
    also use more initialization steps.
    """
    kmeans = KMeans(
        k=k, featuresCol="point", weightCol="copies", predictionCol="segment"
    )
    for attempt, init_steps in enumerate([2, k, 2 * k, 4 * k, 8 * k]):
        kmeans.setSeed(seed + attempt).setInitSteps(init_steps).setMaxIter(
            _INITIAL_MAX_ITER << attempt
        )
        model = kmeans.fit(points)
        assignments = model.transform(points)
        weighted = assignments.selectExpr(
            "*", "transform(features, x -> double(x) * copies) AS mass"
        )
        sums = weighted.groupBy("segment").agg(
            aggregate_elementwise("sum", "mass", rank), F.sum("copies")
        )
        centroids = [
            [x / size for x in vector_sum]
            for _, vector_sum, size in sorted(sums.collect())
        ]
        if (
            len(centroids) == k
            and _converged_fraction(assignments, centroids, rank) >= settled
        ):
            return model
    raise RuntimeError(f"K-means did not settle on {k} segments.")


def _converged_fraction(
    assignments: DataFrame, centroids: list[list[float]], rank: int
) -> float:
    """Return the fraction of vectors that are assigned to their nearest centroid."""
    columns = [f"mean_{i}" for i in range(len(centroids))]
    with_centroids = assignments.withColumns(
        {name: F.lit(np.array(c)) for name, c in zip(columns, centroids)}
    )
    distances = F.array(*[distance("features", name, rank) for name in columns])
    fraction = F.expr(
        "sum(if(gaps[segment] = array_min(gaps), copies, 0)) / sum(copies)"
    )
    return with_centroids.withColumn("gaps", distances).agg(fraction).first()[0]
