"""Minimum covariance determinant (MCD) estimates for many strata, using only DataFrame operations.

Implements the concentration step (C-step) of Rousseeuw and Van Driessen (1999), initialised at the
median: select the fraction of each stratum closest to the current estimate and refit on it. As in
Boudt et al. (2020), ridge regularisation keeps the covariance non-singular when most values of a
feature are equal. Each step makes one pass over the points without sorting or collecting a stratum:
moments are aggregated into narrow distance bins, which are then accumulated from nearest to
farthest.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.corpus import store
from landledger.operators.joins import salted_join

# Maximum number of strata to broadcast (a few hundred bytes each). Larger tables use a salted join.
BROADCAST_STRATA = 20_000

_SHELLS_PER_E_FOLD = 16
_LOG_DETERMINANT_TOLERANCE = 0.02


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the probability that a chi-square variable is at most ``value``."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(400)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 400.0
    for _ in range(48):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def join_strata(
    rows: DataFrame, table: DataFrame, count: int, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a table of ``count`` strata with a broadcast or salted join."""
    if count <= BROADCAST_STRATA:
        return rows.join(F.broadcast(table), "stratum", how)
    return salted_join(rows, table, ["stratum"], how)


@dataclass(frozen=True)
class RobustEstimates:
    """A centre ``mean_i`` and a Cholesky factor ``factor_i_j`` for each of ``count`` strata."""

    table: DataFrame
    count: int
    features: tuple[str, ...]

    def measure(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Join the estimates on ``stratum`` and add the Mahalanobis ``squared_distance``."""
        whitened_exprs = [
            f"({feature} - mean_{i}{''.join(f' - factor_{i}_{j} * white_{j}' for j in range(i))})"
            f" / factor_{i}_{i} AS white_{i}"
            for i, feature in enumerate(self.features)
        ]
        sum_of_squares = " + ".join(
            f"white_{i} * white_{i}" for i in range(len(self.features))
        )
        joined = join_strata(points, self.table, self.count, how)
        return joined.selectExpr(
            "*", *whitened_exprs, f"{sum_of_squares} AS squared_distance"
        )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _initialize_from_medians(
    points: DataFrame, ridges: Mapping[str, float]
) -> DataFrame:
    # Round to a grid so an exact median needs only one count per grid value, at any stratum size.
    min_stddevs = list(ridges.values())
    median_exprs = [
        F.expr(f"median(round({feature} / {ridge / 4}D)) * {ridge / 4}D AS mean_{i}")
        for i, (feature, ridge) in enumerate(ridges.items())
    ]
    factor_exprs = [
        f"{min_stddevs[i] * (i == j)}D AS factor_{i}_{j}"
        for i, j in _lower_triangle_indices(len(ridges))
    ]
    medians = points.groupBy("stratum").agg(*median_exprs)
    return medians.selectExpr("*", *factor_exprs, "double('inf') AS log_determinant")


def _run_concentration_step(
    scored_points: DataFrame, ridges: Mapping[str, float], support: float
) -> DataFrame:
    features = list(ridges)
    min_stddevs = list(ridges.values())
    n_features = len(ridges)
    indices = _lower_triangle_indices(n_features)
    moments = {f"mean_{i}": feature for i, feature in enumerate(features)}
    moments |= {
        f"product_{i}_{j}": f"{features[i]} * {features[j]}" for i, j in indices
    }
    distance_bin = F.floor(
        F.log(F.col("squared_distance") + 1e-6) * _SHELLS_PER_E_FOLD
    ).alias("shell")
    bin_moments = scored_points.groupBy(
        "stratum", F.col("log_determinant").alias("earlier"), distance_bin
    ).agg(
        F.count("*").alias("points"),
        *(F.expr(f"avg({expr}) AS {name}") for name, expr in moments.items()),
    )
    stratum_window = Window.partitionBy("stratum")
    n_closer = F.sum("points").over(stratum_window.orderBy("shell")) - F.col("points")
    n_remaining = F.ceil(support * F.sum("points").over(stratum_window)) - n_closer
    inlier_moments = (
        bin_moments.withColumn("kept", F.least("points", n_remaining))
        .filter(F.col("kept") > 0)
        .groupBy("stratum", "earlier")
        .agg(*(F.expr(f"sum(kept * {name}) / sum(kept) AS {name}") for name in moments))
    )

    # Trimming a normal sample shrinks its covariance by a known factor, so correct for it.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )
    factor_exprs = []
    for i, j in indices:
        residual = f"{consistency_factor}D * (product_{i}_{j} - mean_{i} * mean_{j})"
        residual += "".join(f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j))
        expr = (
            f"sqrt({residual} + {min_stddevs[i] ** 2}D)"
            if i == j
            else f"({residual}) / factor_{j}_{j}"
        )
        factor_exprs.append(f"{expr} AS factor_{i}_{j}")
    log_determinant = " + ".join(f"2 * ln(factor_{i}_{i})" for i in range(n_features))
    return inlier_moments.selectExpr(
        "stratum",
        *(f"mean_{i}" for i in range(n_features)),
        *factor_exprs,
        f"least({log_determinant}, earlier) AS log_determinant",
        "earlier - log_determinant AS gain",
    )


def fit_robust_estimates(
    points: DataFrame, ridges: Mapping[str, float], support: float
) -> RobustEstimates:
    """Run concentration steps until the covariance determinant of every stratum converges.

    The ridge terms bound the determinants from below, which guarantees termination.

    Args:
        points: Rows with a bigint ``stratum`` and finite feature values. Scanned once per step.
        ridges: Mapping from feature column to its minimum standard deviation.
        support: Fraction of each stratum to fit. The remaining points can be arbitrary outliers.
    """
    estimates = store(_initialize_from_medians(points, ridges), "robust-estimates")
    n_strata = estimates.count()
    features = tuple(ridges)
    while True:
        scored_points = RobustEstimates(estimates, n_strata, features).measure(points)
        estimates = store(
            _run_concentration_step(scored_points, ridges, support), "robust-estimates"
        )
        if estimates.filter(F.col("gain") > _LOG_DETERMINANT_TOLERANCE).isEmpty():
            return RobustEstimates(estimates, n_strata, features)
