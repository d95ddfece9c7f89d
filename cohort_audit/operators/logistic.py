"""Batched logistic regression with one model per group, including standard errors.

MLlib fits one model per call, in dozens of passes. Folds, years and subgroups need many small models, so
each pass here is a single aggregation that computes the gradient and Hessian for all of them, and
Newton's method needs about six passes. Input rows are never collected: as in MLlib, only the aggregated
sums leave the executors.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from cohort_audit.frames import union_all
from cohort_audit.functions.rates import has_label
from cohort_audit.functions.statistics import sigmoid
from cohort_audit.operators.ranking import class_counts
from cohort_audit.runtime import materialize, materialize_result, get_shuffle_partitions

log = logging.getLogger(__name__)

MAX_FITS_PER_BATCH = 50_000
MAX_PASSES = 100
MAX_COORDINATE_SWEEPS = 1_000
STEP_TOLERANCE = 1e-7
# Changes in mean loss below this are indistinguishable from double-precision rounding error.
LOSS_TOLERANCE = 1e-14
# The Hessian vanishes when probabilities saturate. These keep the Newton step well-defined and bounded.
MIN_CURVATURE = 1e-12
MAX_STEP = 4.0

# Maps each fit's coefficients and active flag to its mean loss, gradient and Hessian.
LossEvaluator = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def aggregate_label_counts(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Materialize the ``positives`` and ``negatives`` counts for each distinct combination of ``columns``.

    The counts are sufficient statistics for the likelihood, so later passes need not read the raw rows. Each
    partition is sorted so that adjacent rows follow the same branches when scored by tree models. ``weight_col``
    names an optional frequency weight column.
    """
    counts_df = df.filter(has_label()).groupBy(*columns).agg(*class_counts(weight_col))
    repartitioned_df = counts_df.repartition(
        get_shuffle_partitions(df.sparkSession), *columns
    )
    return materialize(repartitioned_df.sortWithinPartitions(*counts_df.columns))


def fit_logistic_by_group(
    counts_df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    *,
    having: Column | bool = True,
    lasso: Column | float = 0.0,
    ridge: Column | float = 0.0,
) -> DataFrame:
    """Fit a logistic model with intercept per group, from counts in the :func:`aggregate_label_counts` schema.

    Return one row per group that meets the aggregate condition ``having``, with the row count ``n``, the
    label-1 count ``events``, the mean ``log_loss``, and the arrays ``coefficients`` and
    ``std_errors`` (intercept first). Standard errors come from the inverse information matrix. They are
    null if the data do not determine a finite fit.

    ``lasso`` and ``ridge`` may depend on ``by``. They add ``lasso * sum(abs(b)) + ridge * sum(b^2) / 2`` to
    the mean loss, where ``b`` are the coefficients of the standardized features.
    """
    n = col("positives") + col("negatives")

    def weighted_mean(name: str) -> Column:
        return F.sum(n * col(name).cast("double")) / F.sum(n)

    def inverse_stddev(name: str) -> Column:
        sum_squares = F.sum(n * F.pow(name, 2)) - F.sum(n) * F.pow(
            weighted_mean(name), 2
        )
        has_variance = (F.min(name) < F.max(name)) & (sum_squares > 0)
        return when(
            has_variance, sqrt(try_divide(F.sum(n) - 1, sum_squares))
        ).otherwise(0.0)

    groups_df = counts_df.groupBy(*by).agg(
        F.sum(n).alias("n"),
        F.sum("positives").alias("events"),
        array(*map(weighted_mean, features)).alias("center"),
        array(*map(inverse_stddev, features)).alias("scale"),
        lit(having).alias("wanted"),
    )
    penalties = {"lasso": lit(lasso).cast("double"), "ridge": lit(ridge).cast("double")}
    return _fit_groups(
        counts_df, groups_df.filter("wanted").withColumns(penalties), by, features
    )


def _fit_groups(
    counts_df: DataFrame,
    groups_df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    depth: int = 0,
) -> DataFrame:
    """Fit all groups in one batch if few enough to broadcast; otherwise hash them into two buckets and recurse."""
    spark = counts_df.sparkSession
    group_table = groups_df.limit(MAX_FITS_PER_BATCH + 1).toArrow()
    if group_table.num_rows > MAX_FITS_PER_BATCH:
        materialized_df = materialize(groups_df)
        bucket = pmod(xxhash64(lit(depth), to_json(struct(*by))), lit(2))

        def fit_bucket(bucket_id: int) -> DataFrame:
            bucket_counts_df = materialize(counts_df.filter(bucket == bucket_id))
            return _fit_groups(
                bucket_counts_df,
                materialized_df.filter(bucket == bucket_id),
                by,
                features,
                depth + 1,
            )

        return union_all(
            materialize_result(spark, partial(fit_bucket, bucket_id))
            for bucket_id in (0, 1)
        )

    batch = _FitBatch.of(group_table, len(features))
    solution = _minimize(
        batch, _make_spark_loss_evaluator(counts_df, group_table, by, features)
    )
    result = group_table.select([*by, "n", "events"])
    for name, values in _unstandardize_results(batch, *solution).items():
        result = result.append_column(name, values)
    return spark.createDataFrame(result)


@dataclass(frozen=True)
class _FitBatch:
    """Counts, penalties and standardization parameters for a batch of fits. Each array has one row per fit."""

    n: np.ndarray
    events: np.ndarray
    lasso: np.ndarray
    ridge: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, group_table: pa.Table, num_features: int) -> _FitBatch:
        def to_numpy(name: str) -> np.ndarray:
            return np.array(group_table[name].to_pylist(), dtype=float)

        feature_stats = (
            to_numpy(name).reshape(-1, num_features) for name in ("center", "scale")
        )
        return cls(*map(to_numpy, ("n", "events", "lasso", "ridge")), *feature_stats)

    @property
    def shape(self) -> tuple[int, int]:
        """The number of fits and the number of coefficients per fit."""
        return len(self.n), self.center.shape[1] + 1


def _make_spark_loss_evaluator(
    counts_df: DataFrame,
    group_table: pa.Table,
    by: Sequence[str],
    features: Sequence[str],
) -> LossEvaluator:
    """Build an evaluator that makes one distributed pass over ``counts_df`` per call, standardizing features by group."""
    num_fits = group_table.num_rows
    num_coefs = len(features) + 1
    fit_table = group_table.select([*by, "center", "scale"]).append_column(
        "fit", pa.array(range(num_fits), pa.int32())
    )
    fit_table = fit_table.rename_columns({name: f"fit_{name}" for name in by})
    join_conditions = [col(name).eqNullSafe(col(f"fit_{name}")) for name in by]
    x = [
        lit(1.0),
        *(
            (col(name) - col("center")[k]) * col("scale")[k]
            for k, name in enumerate(features)
        ),
    ]
    upper_triangle = list(combinations_with_replacement(range(num_coefs), 2))

    logit = sum((col("theta")[k] * x[k] for k in range(1, num_coefs)), col("theta")[0])
    eta = col("eta")
    p = col("p")
    positives = col("positives")
    n = positives + col("negatives")
    probability = sigmoid(eta)
    softplus = greatest(eta, lit(0.0)) - F.log(greatest(p, 1 - p))
    sums = array(
        F.sum(n * softplus - positives * eta),
        *(F.sum((n * p - positives) * x[k]) for k in range(num_coefs)),
        *(F.sum(n * p * (1 - p) * x[i] * x[j]) for i, j in upper_triangle),
    )

    def evaluate_loss(
        theta: np.ndarray, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        active_fits = fit_table.append_column("theta", pa.array(theta.tolist())).filter(
            active
        )
        joined_df = counts_df.join(
            broadcast(counts_df.sparkSession.createDataFrame(active_fits)),
            join_conditions,
        )
        sums_df = (
            joined_df.withColumn("eta", logit)
            .withColumn("p", probability)
            .groupBy("fit")
            .agg(sums)
        )
        means = np.zeros((num_fits, 1 + num_coefs + len(upper_triangle)))
        for fit_id, values in sums_df.collect():
            means[fit_id] = np.array(values) / group_table["n"][fit_id].as_py()
        hessian = np.zeros((num_fits, num_coefs, num_coefs))
        i, j = np.transpose(upper_triangle)
        hessian[:, i, j] = hessian[:, j, i] = means[:, 1 + num_coefs :]
        return means[:, 0], means[:, 1 : 1 + num_coefs], hessian

    return evaluate_loss


def _minimize(
    batch: _FitBatch, evaluate_loss: LossEvaluator
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Run Newton's method with step halving. Return coefficients, mean losses, Hessians and convergence flags."""
    num_fits, num_coefs = batch.shape
    theta = np.zeros((num_fits, num_coefs))
    theta[:, 0] = np.log((batch.events + 0.5) / (batch.n - batch.events + 0.5))
    best_theta = theta.copy()
    best_objective = np.full(num_fits, np.inf)
    losses = np.zeros(num_fits)
    hessians = np.zeros((num_fits, num_coefs, num_coefs))
    active = np.ones(num_fits, dtype=bool)

    for _ in range(MAX_PASSES):
        if not active.any():
            break
        loss, gradient, hessian = evaluate_loss(theta, active)
        slopes = theta[:, 1:]
        objective = (
            loss
            + batch.lasso * np.abs(slopes).sum(1)
            + batch.ridge * (slopes**2).sum(1) / 2
        )
        accepted = active & (objective <= best_objective + LOSS_TOLERANCE)
        overshot = active & ~accepted
        plateaued = accepted & (objective > best_objective - LOSS_TOLERANCE)

        best_theta[accepted], best_objective[accepted] = (
            theta[accepted],
            objective[accepted],
        )
        losses[accepted], hessians[accepted] = loss[accepted], hessian[accepted]
        step = _solve_newton_subproblem(batch, theta, gradient, hessian) - theta
        step_ratio = np.abs(step).max(1) / np.maximum(np.abs(theta).max(1), MAX_STEP)
        theta[accepted] += (step / np.maximum(step_ratio, 1)[:, None])[accepted]
        theta[overshot] = (theta[overshot] + best_theta[overshot]) / 2
        active &= ~plateaued & (np.abs(theta - best_theta).max(1) > STEP_TOLERANCE)

    if active.any():
        log.warning(
            "%d logistic fits had not converged after %d passes",
            active.sum(),
            MAX_PASSES,
        )
    # Check convergence by step size: with separable labels, the loss plateaus while the steps stay large.
    converged = np.abs(theta - best_theta).max(1) < np.sqrt(STEP_TOLERANCE)
    return np.where(converged[:, None], theta, best_theta), losses, hessians, converged


def _solve_newton_subproblem(
    batch: _FitBatch, theta: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the minimizer of each fit's penalized quadratic approximation. The intercept is not penalized."""
    num_coefs = batch.shape[1]
    penalized = np.arange(num_coefs) > 0
    reg_hessian = (
        hessian
        + batch.ridge[:, None, None] * np.diag(penalized)
        + MIN_CURVATURE * np.eye(num_coefs)
    )
    reg_gradient = gradient + batch.ridge[:, None] * penalized * theta
    solution = theta - np.linalg.solve(reg_hessian, reg_gradient[:, :, None])[:, :, 0]

    # Lasso has no closed-form solution, so refine the ridge solution by coordinate descent with soft thresholding.
    for _ in range(MAX_COORDINATE_SWEEPS if batch.lasso.any() else 0):
        prev_solution = solution.copy()
        for k in range(num_coefs):
            curvature = reg_hessian[:, k, k]
            raw_coef = (
                solution[:, k]
                - (reg_gradient[:, k] + (reg_hessian[:, k] * (solution - theta)).sum(1))
                / curvature
            )
            solution[:, k] = np.sign(raw_coef) * np.maximum(
                np.abs(raw_coef) - penalized[k] * batch.lasso / curvature, 0
            )
        if np.abs(solution - prev_solution).max() < STEP_TOLERANCE / 1_000:
            break
    return solution


def _unstandardize_results(
    batch: _FitBatch,
    theta: np.ndarray,
    losses: np.ndarray,
    hessians: np.ndarray,
    converged: np.ndarray,
) -> dict[str, pa.Array]:
    """Build the result columns, with coefficients and standard errors on the original feature scale."""
    num_fits, num_coefs = batch.shape
    transform = np.zeros((num_fits, num_coefs, num_coefs))
    transform[:, 0, 0] = 1
    transform[:, 0, 1:] = -batch.center * batch.scale
    transform[:, range(1, num_coefs), range(1, num_coefs)] = batch.scale

    covariance = np.linalg.pinv(hessians * batch.n[:, None, None], hermitian=True)
    std_errors = np.sqrt(
        np.abs(np.einsum("fij,fjk,fik->fi", transform, covariance, transform))
    )
    identifiable = converged & (np.linalg.eigvalsh(hessians)[:, 0] > MIN_CURVATURE)
    list_type = pa.list_(pa.float64())
    return {
        "log_loss": pa.array(losses),
        "coefficients": pa.array(
            np.einsum("fij,fj->fi", transform, theta).tolist(), list_type
        ),
        "std_errors": pa.array(std_errors.tolist(), list_type, mask=~identifiable),
    }
