"""Repeatable k-means."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import run_concurrently
from wardline.sources.scratch import stage_with_count

_POINTS_PER_PARTITION = 50_000
_RESTARTS = 3


def cluster_rows(
    rows: DataFrame,
    traits: Sequence[str],
    add_features: Callable[[DataFrame], DataFrame],
    clusters: int,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Add ``cluster`` to stored or staged ``rows``, and return the centres as well.

    Rows with equal ``traits`` are fitted as one weighted point, which shrinks the work and keeps a
    very common point from being drawn as several centres.

    Args:
        add_features: Adds the vector column ``features``, computed from ``traits`` alone.
    """
    points, point_count = stage_with_count(rows.groupBy(*traits).count())
    if point_count < 2:
        centres = [point.features.toArray() for point in add_features(points).collect()]
        return rows.withColumn("cluster", F.lit(0)), centres

    # MLlib draws its starting centres partition by partition. This layout depends on the points
    # alone, so the draw is the same on any cluster and however the input was stored.
    partitions = point_count // _POINTS_PER_PARTITION + 1
    laid_out = points.repartition(partitions, *traits).sortWithinPartitions(*traits)
    training = add_features(laid_out).persist()
    try:
        fit = partial(_fit, training, min(clusters, point_count))
        attempts = {seed: partial(fit, seed) for seed in range(_RESTARTS)}
        best = min(
            run_concurrently(rows.sparkSession, attempts).values(), key=_model_sort_key
        )
    finally:
        training.unpersist()
    assigned = best.transform(add_features(rows)).select(*rows.columns, "cluster")
    return assigned, best.clusterCenters()


def _fit(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    learner = KMeans(
        k=clusters, initSteps=clusters, tol=0.01, seed=seed, weightCol="count"
    )
    return learner.setPredictionCol("cluster").fit(points)


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Orders fits by how many clusters they use, then by their squared error."""
    used = sum(size > 0 for size in model.summary.clusterSizes)
    return -used, float(f"{model.summary.trainingCost:.9g}")
