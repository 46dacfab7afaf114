"""Measure and correct the probability calibration of model scores.

The input is a table of label counts, as in `metrics`.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.errors import KerbsightError
from kerbsight.frames import create_literal_df
from kerbsight.operators.metrics import sum_by_score
from kerbsight.sources.scratch import materialize

CALIBRATION_BINS = 10
MAX_ITERATIONS = 100
TOLERANCE = 1e-10


def compute_calibration_bins(
    label_counts_df: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted and observed rates in equal-width bins, with fallback scores separate."""
    row_count = F.col("full") + F.col("free")
    bin_no = F.least(F.floor(F.col("score") * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    is_fallback = F.col("fallback_rows") > 0
    # Clamp the mean so floating-point error cannot push it outside the range of its scores.
    weighted_mean = F.sum(row_count * F.col("score")) / F.sum(row_count)
    mean_score = F.greatest(F.min("score"), F.least(F.max("score"), weighted_mean))
    return label_counts_df.groupBy(
        bin_no.alias("bin_no"), is_fallback.alias("is_fallback")
    ).agg(
        F.sum(row_count).alias("test_rows"),
        F.sum("full").alias("full_rows"),
        mean_score.alias("mean_score"),
        (F.sum("full") / F.sum(row_count)).alias("full_share"),
    )


def fit_logistic_calibration(label_counts_df: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood logistic curve from score to probability (Platt scaling).

    Returns one row. The fit uses distinct scores weighted by row count. If the score ranges of full
    and free rows do not overlap, there is no finite optimum and the coefficients are null.
    """
    scores_df = materialize(
        sum_by_score(label_counts_df.select("score", "full", "free")), "scores"
    )
    full_score, free_score = (
        F.when(F.col(label) > 0, F.col("score")) for label in ("full", "free")
    )
    row_count, labels_overlap = scores_df.agg(
        F.coalesce(F.sum("full") + F.sum("free"), F.lit(0)),
        (F.min(full_score) < F.max(free_score))
        & (F.min(free_score) < F.max(full_score)),
    ).first()
    fit_result = (
        _fit_logistic_curve(scores_df) if labels_overlap else (None, None, None, 0)
    )
    schema = "test_rows bigint, intercept double, slope double, log_loss double, iterations int"
    return create_literal_df(
        label_counts_df.sparkSession, [(row_count, *fit_result)], schema
    )


def _fit_logistic_curve(scores_df: DataFrame) -> tuple[float, float, float, int]:
    """Return (intercept, slope, log loss, iterations) from Newton's method with step halving.

    MLlib's solvers are unsuitable: IRLS never reduces the step size and diverges on imbalanced
    weights, while L-BFGS stops early when the labels are nearly separable.
    """
    coefficients = np.zeros(2)
    step = np.zeros(2)
    best_loss = math.inf
    for iteration in range(1, MAX_ITERATIONS + 1):
        loss, gradient, hessian = _log_loss_with_derivatives(
            scores_df, *(coefficients + step).tolist()
        )
        if loss > best_loss * (1 + TOLERANCE):
            step /= 2
            continue
        coefficients = coefficients + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if np.allclose(
            coefficients + step, coefficients, rtol=TOLERANCE, atol=TOLERANCE
        ):
            return *coefficients.tolist(), loss, iteration
    raise KerbsightError(
        f"the calibration did not converge in {MAX_ITERATIONS} iterations"
    )


def _log_loss_with_derivatives(
    scores_df: DataFrame, intercept: float, slope: float
) -> tuple[float, list, list]:
    """Compute the mean log loss, its gradient and its Hessian in a single aggregation."""
    score = F.col("score")
    full_count = F.col("full")
    row_count = F.col("full") + F.col("free")
    logit = intercept + slope * score
    loss_if_free = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    probability = F.exp(logit - loss_if_free)
    terms = [
        row_count * loss_if_free - full_count * logit,
        *((row_count * probability - full_count) * score**power for power in range(2)),
        *(
            row_count * probability * (1 - probability) * score**power
            for power in range(3)
        ),
    ]
    means = scores_df.agg(*(F.sum(term) / F.sum(row_count) for term in terms)).first()
    return means[0], means[1:3], [means[3:5], means[4:6]]
