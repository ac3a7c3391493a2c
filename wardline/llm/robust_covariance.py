"""Per-group minimum covariance determinant (MCD) estimation using built-in Spark functions.

The estimate is the mean and covariance of the most concentrated half of a group. It is computed
with the C-steps of Rousseeuw and Van Driessen (1999): fit, keep the nearest half by Mahalanobis
distance, and refit until the determinant stops decreasing. As in the regularized estimator of
Boudt et al. (2020), the identity matrix is added to each covariance so that it is invertible even
for tiny groups or constant features. Features must therefore be scaled so that a difference of 1
is negligible.

A C-step never sorts a group's rows. They are aggregated map-side into narrow distance bins, and
the half is selected from those. A group has a few hundred bins regardless of its row count.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.sources.scratch import stage, stage_with_metrics

_BINS_PER_DOUBLING = 16
_SMALLEST_DISTANCE = 2.0**-10
# Stop iterating once no group's determinant decreases by more than this fraction.
_TOLERANCE = 0.01
# Convergence usually takes a few steps. This cap only guards against oscillation due to binning.
_MAX_STEPS = 100


def add_robust_distances(
    points: DataFrame, dimensions: int, cutoff: float
) -> DataFrame:
    """Add ``distance``, each point's Mahalanobis distance from its group's robust center.

    Args:
        points: A stored or staged table with a non-null ``group``, an array of doubles
            ``vector``, and a boolean ``fit`` marking the rows used for estimation. The distance is
            null for groups with no such rows.
        cutoff: The final estimate is refitted on all points within this distance of the raw MCD
            estimate, which corrects its tendency to underestimate the variance.
    """
    fit_points = points.where("fit").select("group", "vector")
    sums = _moment_sums(dimensions)
    estimates = stage(
        _estimate_covariance(fit_points.groupBy("group").agg(*sums), dimensions)
    )
    for _ in range(_MAX_STEPS):
        support_sums = _sum_nearest_half(
            _with_mahalanobis_distance(fit_points, estimates, dimensions), dimensions
        )
        estimates, metrics = stage_with_metrics(
            _estimate_covariance(support_sums, dimensions),
            gain=F.max(F.col("previous") - F.col("log_determinant")),
        )
        if (metrics["gain"] or 0) < _TOLERANCE:
            break
    inliers = _with_mahalanobis_distance(fit_points, estimates, dimensions).where(
        F.col("distance") <= cutoff
    )
    estimates = stage(
        _estimate_covariance(inliers.groupBy("group").agg(*sums), dimensions)
    )
    return _with_mahalanobis_distance(points, estimates, dimensions).drop(
        "log_determinant"
    )


def _moment_terms(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions to sum for a mean and covariance, keyed by output column."""
    first_order = {f"sum_{i}": f"vector[{i}]" for i in range(dimensions)}
    second_order = {
        f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i in range(dimensions)
        for j in range(i + 1)
    }
    return {"n": "1D"} | first_order | second_order


def _moment_sums(dimensions: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _sum_nearest_half(distances: DataFrame, dimensions: int) -> DataFrame:
    """Sum moments over each group's nearest ``n // 2 + 1`` rows, prorating the last bin."""
    distance = F.greatest("distance", F.lit(_SMALLEST_DISTANCE))
    bins = distances.groupBy(
        "group", F.floor(F.log2(distance) * _BINS_PER_DOUBLING).alias("bin")
    ).agg(F.max("log_determinant").alias("previous"), *_moment_sums(dimensions))
    group_window = Window.partitionBy("group")
    support_size = F.floor(F.sum("n").over(group_window) / 2) + 1
    preceding_rows = F.sum("n").over(group_window.orderBy("bin")) - F.col("n")
    return (
        bins.withColumn(
            "weight", F.least((support_size - preceding_rows) / F.col("n"), F.lit(1.0))
        )
        .where("weight > 0")
        .groupBy("group")
        .agg(
            F.max("previous").alias("previous"),
            *(
                F.expr(f"sum(weight * {name}) AS {name}")
                for name in _moment_terms(dimensions)
            ),
        )
    )


def _estimate_covariance(sums: DataFrame, dimensions: int) -> DataFrame:
    """Compute ``centre``, ``log_determinant`` and the Cholesky ``factor`` from moment sums."""
    passthrough_cols = [
        name for name in sums.columns if name not in _moment_terms(dimensions)
    ]

    def build_residual(i: int, j: int) -> str:
        covariance = f"sum_{i}_{j} / n - sum_{i} * sum_{j} / (n * n) + {int(i == j)}"
        return " - ".join([covariance, *(f"l_{i}_{k} * l_{j}_{k}" for k in range(j))])

    for j in range(dimensions):
        below_diagonal = (
            f"({build_residual(i, j)}) / l_{j}_{j} AS l_{i}_{j}"
            for i in range(j + 1, dimensions)
        )
        sums = sums.selectExpr(
            "*", f"sqrt({build_residual(j, j)}) AS l_{j}_{j}"
        ).selectExpr("*", *below_diagonal)
    axes = range(dimensions)
    return sums.select(
        *passthrough_cols,
        F.array(*(F.expr(f"sum_{i} / n") for i in axes)).alias("centre"),
        F.array(*(F.array(*(f"l_{i}_{j}" for j in range(i + 1))) for i in axes)).alias(
            "factor"
        ),
        (2 * reduce(add, (F.log(f"l_{i}_{i}") for i in axes))).alias("log_determinant"),
    )


def _with_mahalanobis_distance(
    points: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Add ``distance``, computed by forward substitution, and the group's ``log_determinant``."""
    group_estimates = estimates.select("group", "centre", "factor", "log_determinant")
    joined = points.join(group_estimates, "group", "left")
    for i in range(dimensions):
        terms = [
            f"vector[{i}]",
            f"centre[{i}]",
            *(f"factor[{i}][{k}] * z_{k}" for k in range(i)),
        ]
        joined = joined.selectExpr(
            "*", f"({' - '.join(terms)}) / factor[{i}][{i}] AS z_{i}"
        )
    sum_of_squares = " + ".join(f"z_{i} * z_{i}" for i in range(dimensions))
    return joined.select(
        *points.columns,
        "log_determinant",
        F.expr(f"sqrt({sum_of_squares}) AS distance"),
    )
