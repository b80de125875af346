"""Tenure regression and k-means segmentation of live accounts."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.operators.aggregates import summarize
from renewlens.session import materialize, run_concurrently

SEGMENT_MEASURES = ("price", "tenure", "noofanchorings")

# A single initialisation can waste a cluster on an outlier, so keep the best of several runs.
_KMEANS_STARTS = 4

# Centroid shifts below this are rounding noise; cluster assignments no longer change.
_CONVERGENCE_TOLERANCE = 1e-12


def tenure_anchoring_fit(live: DataFrame) -> DataFrame:
    """Return the least-squares regression of tenure on anchorings, and their correlation, per band.

    A statistic is null where a constant column leaves it undefined.
    """
    x, y = F.col("noofanchorings"), F.col("tenure")
    # Rounding can leave a constant column with a tiny variance, so compare min and max instead.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = F.when(y_varies, F.covar_pop(x, y)).otherwise(0.0)
    slope = F.when(x_varies, F.try_divide(covariance, F.var_pop(x)))
    correlation = F.try_divide(covariance, F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return summarize(
        live.filter(x.isNotNull() & y.isNotNull()),
        ["band"],
        customers=F.count("*"),
        slope=slope,
        intercept=F.avg(y) - slope * F.avg(x),
        correlation=F.when(x_varies & y_varies, correlation),
    )


def customer_segments(
    live: DataFrame, k: int = 6, feature_cols: Sequence[str] = SEGMENT_MEASURES
) -> DataFrame:
    """Assign each account to one of `k` segments using k-means on standardised features.

    Segments are numbered from 1, ordered by their mean of the first feature. Accounts with a
    missing feature get a null segment. Accounts with identical features are aggregated into one
    weighted point, so training iterates over far fewer rows than the table has.
    """
    accounts = materialize(
        live.select("coref", *(F.col(c).cast("double") for c in feature_cols))
    )
    complete_df = accounts.dropna(subset=list(feature_cols))
    stats = complete_df.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c)) for c in feature_cols)
    ).first()
    if stats[0][0] is None:
        return accounts.select("coref", F.lit(None).cast("int").alias("segment"))

    scaled_features = [
        (F.col(c) - mean) / (stddev or 1.0)
        for c, (mean, stddev) in zip(feature_cols, stats)
    ]
    weighted_df = summarize(complete_df, feature_cols, weight=F.count("*")).select(
        array_to_vector(F.array(*scaled_features)).alias("features"), "weight"
    )
    centroids = _fit_centroids(materialize(weighted_df), k)
    return accounts.select(
        "coref", _nearest_centroid(scaled_features, centroids).alias("segment")
    )


def _fit_centroids(weighted_df: DataFrame, k: int) -> list[list[float]]:
    # KMeans fails unless initialisation finds k distinct points; each init step adds at least one.
    points = weighted_df.take(k + 1)
    if len(points) <= k:
        return sorted(point.features.toArray().tolist() for point in points)
    estimators = [
        KMeans(
            k=k,
            weightCol="weight",
            initSteps=k,
            maxIter=500,
            tol=_CONVERGENCE_TOLERANCE,
            seed=seed,
        )
        for seed in range(_KMEANS_STARTS)
    ]
    models = run_concurrently(
        weighted_df.sparkSession, [partial(e.fit, weighted_df) for e in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the nearest centroid, or null if any coordinate is null."""
    distances = F.array(
        *(sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids)
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")
