import math
import random

import numpy as np
import pytest

from kerbsight.operators.calibration import fit_logistic_calibration
from kerbsight.operators.metrics import (
    to_label_counts,
    binned_auc,
    exact_auc,
    roc_points,
    compute_score_metrics,
)
from kerbsight.plans import features, profile_quality
from kerbsight.schemas import LABEL, RATIO
from tests.brute_force import brier, pairwise_auc
from tests.builders import table
from tests.comparison import assert_same_rows


def scored_table(spark, rows):
    return table(spark, f"p double, {LABEL} int", rows)


def make_label_counts(spark, rows):
    return to_label_counts(scored_table(spark, rows), "p")


def mixed_scores(seed: int, size: int = 300) -> list[tuple[float, int]]:
    """Generate random (score, label) pairs.

    Scores are widely spread, clustered in one coarse bin or one finest bin, tied, or exactly 0 or 1.
    """
    rng = random.Random(seed)
    spreads = [rng.choice([0, 1e-12, 1e-6, 0.7]) for _ in range(size)]
    scores = [0.0, 1.0, *(0.25 + spread * rng.random() for spread in spreads)]
    return [(score, int(rng.random() < score)) for score in scores]


def test_auc_and_brier_match_reference_per_group(spark):
    groups = {seed: mixed_scores(seed) for seed in range(3)}
    rows = [(seed, *row) for seed in groups for row in groups[seed]]
    scored_df = table(spark, f"seed int, p double, {LABEL} int", rows)
    expected = [
        (
            seed,
            len(group),
            sum(label for _, label in group),
            pairwise_auc(group),
            brier(group),
        )
        for seed, group in groups.items()
    ]
    assert_same_rows(
        compute_score_metrics(to_label_counts(scored_df, "p", "seed"), ["seed"]),
        expected,
    )


@pytest.mark.parametrize(
    ("rows", "auc"),
    [
        ([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], 0.75),
        ([(0.3, 0), (0.3, 1), (0.3, 1)], 0.5),
        ([(0.1, 1), (0.9, 1)], None),
        ([], None),
    ],
)
def test_auc_of_simple_cases(spark, rows, auc):
    assert exact_auc(scored_table(spark, rows), "p") == auc
    assert binned_auc(make_label_counts(spark, rows)).first().auc == auc


def test_binned_auc_approximates_exact_auc(spark):
    rows = mixed_scores(seed=5, size=6000)
    estimate = binned_auc(make_label_counts(spark, rows)).first()
    assert estimate[:2] == (len(rows), sum(label for _, label in rows))
    assert estimate.auc == pytest.approx(pairwise_auc(rows), abs=0.005)


def test_roc_points_count_rows_at_or_above_each_threshold(spark):
    rows = mixed_scores(seed=4)
    num_positives = sum(label for _, label in rows)
    expected = []
    for rank, threshold in enumerate(
        sorted({score for score, _ in rows}, reverse=True), 1
    ):
        labels = [label for score, label in rows if score >= threshold]
        tp, fp = labels.count(1), labels.count(0)
        rates = (tp / num_positives, fp / (len(rows) - num_positives), tp / len(labels))
        expected.append((rank, threshold, tp, fp, *rates))
    assert_same_rows(roc_points(make_label_counts(spark, rows)), expected)


def test_calibration_fit_maximizes_likelihood(spark, town_dir):
    rows = features.encode_holdout(spark, town_dir).select(RATIO, LABEL).collect()
    fit = profile_quality.calibration_fit(spark, town_dir).first()
    residuals = [
        label - 1 / (1 + math.exp(-fit.intercept - fit.slope * ratio))
        for ratio, label in rows
    ]
    assert fit.test_rows == len(rows)
    assert sum(residuals) == pytest.approx(0, abs=1e-7)
    assert sum(
        residual * row[RATIO] for residual, row in zip(residuals, rows)
    ) == pytest.approx(0, abs=1e-7)
    assert fit.log_loss == pytest.approx(
        -sum(math.log(1 - abs(residual)) for residual in residuals) / len(rows)
    )


@pytest.mark.parametrize(
    "counts",
    [
        [
            (0.0, 900, 8000),
            (0.5, 3000, 4000),
            (1.0, 3000, 1000),
            (0.01, 1, 0),
            (0.99, 0, 1),
        ],
        [(0.0, 3 * 10**10, 10**12), (0.3, 10**9, 10**9), (1.0, 5 * 10**11, 10**10)],
        [(0.1, 0, 500), (0.49, 1, 0), (0.51, 0, 1), (0.9, 500, 0)],
    ],
    ids=["uneven weights", "huge weights", "nearly separable"],
)
def test_calibration_converges_on_extreme_label_counts(spark, counts):
    schema = "score double, full bigint, free bigint"
    fit = fit_logistic_calibration(table(spark, schema, counts)).first()
    scores, positives, negatives = np.array(counts).T
    design_matrix = np.stack([np.ones_like(scores), scores])
    probabilities = 1 / (1 + np.exp(-fit.intercept - fit.slope * scores))
    hessian = (
        design_matrix * (positives + negatives) * probabilities * (1 - probabilities)
    ) @ design_matrix.T
    newton_step = np.linalg.solve(
        hessian, design_matrix @ (positives - (positives + negatives) * probabilities)
    )
    assert abs(newton_step).max() < 1e-6


@pytest.mark.parametrize(
    "rows",
    [
        [(0.2, 1), (0.8, 1)],
        [(0.5, 0), (0.5, 1)],
        [(0.2, 0), (0.5, 0), (0.5, 1), (0.8, 1)],
        [(0.2, 1), (0.8, 0)],
    ],
)
def test_calibration_fit_is_null_without_class_overlap(spark, rows):
    assert_same_rows(
        fit_logistic_calibration(make_label_counts(spark, rows)),
        [(len(rows), None, None, None, 0)],
    )
