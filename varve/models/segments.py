"""K-means segmentation for data where many entities have identical feature values."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.sources.scratch import materialize

# k-means converges to a local optimum, so keep the best of this many random initializations.
N_INITIALIZATIONS = 3
MAX_ITERATIONS = 50
# A run has converged when no cluster center moves further than this.
TOLERANCE = 1e-3


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], n_segments: int
) -> DataFrame:
    """Add a k-means `segment`, numbered from 0 in descending order of the cluster centers."""
    centers = sorted(_fit_cluster_centers(df, feature_cols, n_segments), reverse=True)
    distances = F.array(
        *[
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(feature_cols, center, strict=True)
            )
            for center in centers
        ]
    ).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return df.withColumn("segment", nearest.cast("int"))


def _fit_cluster_centers(
    df: DataFrame, feature_cols: Sequence[str], k: int
) -> list[list[float]]:
    """Fit k-means on the distinct points, weighted by row count, and return the centers.

    This has the same optimum as fitting on all rows, but the cost barely grows with the row count.
    """
    points = materialize(df.groupBy(*feature_cols).count())
    sample_points = points.select(*feature_cols).take(k + 1)
    if len(sample_points) <= k:
        return [list(point) for point in sample_points]
    vectors = points.withColumn("features", array_to_vector(F.array(*feature_cols)))
    estimator = KMeans(
        k=k, weightCol="count", initMode="random", maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    models = [
        estimator.fit(vectors, {estimator.seed: seed})
        for seed in range(N_INITIALIZATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [center.tolist() for center in best_model.clusterCenters()]
