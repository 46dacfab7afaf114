"""Brute-force reference implementations used to verify the library's results."""

import math
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.ml.linalg import Vectors

from kerbsight.operators.forest import Forest
from kerbsight.operators.requests import check_requests
from kerbsight.schemas import CELL_KEY, PROBABILITY, RATIO
from tests.comparison import assert_same_rows

RESPONSE_COLUMNS = (PROBABILITY, "top_alternatives")


def pairwise_auc(scored: Iterable[tuple[float, int]]) -> float | None:
    """Compute ROC AUC from (score, label) rows by comparing every positive-negative pair."""
    rows = list(scored)
    positives, negatives = (
        [score for score, label in rows if label == target] for target in (1, 0)
    )
    if not positives or not negatives:
        return None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def brier(scored: Iterable[tuple[float, int]]) -> float:
    squared_errors = [(score - label) ** 2 for score, label in scored]
    return sum(squared_errors) / len(squared_errors)


def forest_probability(forest: Forest, features: Mapping[str, float]) -> float:
    """Predict the positive-class probability for one row directly with MLlib."""
    vector = Vectors.dense([features[name] for name in forest.features])
    return float(forest.model.predictProbability(vector)[1])


def answer(scores: dict[int, float], target: int, top_k: int | None) -> tuple:
    """Return the target segment's probability and top alternatives by sorting all segments."""

    def round_score(segment: int) -> float:
        return math.floor(scores[segment] * 10_000 + 0.5) / 10_000

    candidates = sorted(
        scores.keys() - {target}, key=lambda segment: (scores[segment], segment)
    )
    return round_score(target), top_k and [
        (str(segment), round_score(segment)) for segment in candidates[:top_k]
    ]


def make_segment_scorer(forecaster, get_context):
    """Return a function that scores every known segment for a time slot, row by row with MLlib."""
    ratios = {
        row[:3]: row[3] for row in forecaster.profile.select(*CELL_KEY, RATIO).collect()
    }

    @cache
    def score_segments(hour: int, day: int, month: int) -> dict[int, float]:
        slot = {"hour": hour, "day_of_week": day, "month": month}

        def score(segment: int) -> float:
            features = (
                get_context(segment)
                | slot
                | {RATIO: ratios.get((segment, hour, day), 0.5)}
            )
            return forest_probability(forecaster.forest, features)

        return {
            segment: score(segment) for segment in {cell_key[0] for cell_key in ratios}
        }

    return score_segments


def assert_responses_match_reference(
    responses, requests, score_segments, get_weekday=lambda row: row.day_of_week
):
    expected = []
    for row in check_requests(requests).collect():
        scores = (
            {} if row.problem else score_segments(row.hour, get_weekday(row), row.month)
        )
        if row.segment_number in scores:
            response = ("ok", *answer(scores, row.segment_number, row.search_depth))
        else:
            response = (
                "invalid_request" if row.problem else "unknown_segment",
                None,
                None,
            )
        expected.append((row.request_id, *response))
    assert_same_rows(
        responses.select("request_id", "status", *RESPONSE_COLUMNS), expected
    )
