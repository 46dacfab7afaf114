"""Check the default forest's quality against the occupancy ratio baseline on the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbsight.operators.forest import DEFAULT_FOREST
from kerbsight.plans import inputs
from kerbsight.plans.catalog import named_queries
from kerbsight.plans.serving import WEATHER_SCENARIOS
from kerbsight.schemas import LABEL, PROBABILITY, RATIO
from kerbsight.sources.model_store import ModelStore
from tests.brute_force import pairwise_auc

QUERY_NAMES = """
    feature_elimination forest_tuning retraining_benefit backtest_by_time permutation_importance
    backtest_metrics feature_importance serving_skew score_new_rows publish_serving_tables
    recommend recommend_real_context recommend_profile week_forecast weather_scenarios
    encode_holdout
""".split()


@pytest.fixture(scope="module")
def result(spark, data_root, tmp_path_factory):
    """Return a function mapping a query name to its pandas result. The default model is fit once."""
    data_dir = f"{data_root}/sf0.01"
    model_dir = str(tmp_path_factory.mktemp("model"))
    fold = inputs.fold(spark, data_dir)
    original_fit, forecaster = fold.fit, fold.fit()
    fold.fit = lambda settings=DEFAULT_FOREST: (
        forecaster if settings == DEFAULT_FOREST else original_fit(settings)
    )
    ModelStore(spark, model_dir).publish(forecaster)

    def run_query(name):
        return named_queries()[name](spark, data_dir).toArrow().to_pandas()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(inputs, "fold", lambda *_: fold)
        patch.setattr(inputs, "published_model", lambda *_: model_dir)
        futures = {name: pool.submit(run_query, name) for name in QUERY_NAMES}
    return lambda name: futures[name].result()


def auc(pdf, score_col):
    return pairwise_auc(zip(pdf[score_col], pdf[LABEL]))


@pytest.mark.parametrize(
    "name, score, allowance",
    [
        ("backtest_by_time", PROBABILITY, 0.02),
        ("score_new_rows", PROBABILITY, 0.02),
        ("serving_skew", "probability_real", 0.01),
        ("serving_skew", "probability_default", 0.03),
    ],
)
def test_forecast_auc_meets_ratio_baseline_within_tolerance(
    result, name, score, allowance
):
    assert auc(result(name), score) >= auc(result(name), RATIO) - allowance


def test_evaluated_forests_meet_ratio_baseline_within_tolerance(result):
    metrics_pdf, retraining_pdf, tuning_pdf = map(
        result, ("backtest_metrics", "retraining_benefit", "forest_tuning")
    )
    assert all(metrics_pdf.forest_auc >= metrics_pdf.ratio_auc - 0.01)
    assert all(metrics_pdf.forest_brier <= metrics_pdf.ratio_brier + 0.01)
    assert all(retraining_pdf.forest_auc >= retraining_pdf.ratio_auc - 0.02)
    assert tuning_pdf.forest_auc.max() >= tuning_pdf.ratio_auc.max() - 0.01


def test_feature_analyses_meet_baseline_and_rank_ratio_first(result):
    ratio_auc = auc(result("encode_holdout"), RATIO)
    elimination_pdf = result("feature_elimination")
    assert all(elimination_pdf.features.str.contains(RATIO)) and all(
        elimination_pdf.test_auc >= ratio_auc - 0.03
    )
    assert all(result("permutation_importance").baseline_auc >= ratio_auc - 0.01)
    assert list(result("feature_importance").query("rank_no == 1").feature) == [RATIO]


@pytest.mark.parametrize(
    "name, score, least",
    [
        ("publish_serving_tables", PROBABILITY, 0.7),
        ("week_forecast", PROBABILITY, 0.8),
        *(("weather_scenarios", score, 0.7) for score in WEATHER_SCENARIOS),
    ],
)
def test_forecasts_correlate_with_ratio_baseline(result, name, score, least):
    assert result(name)[score].corr(result(name)[RATIO]) >= least


@pytest.mark.parametrize(
    "name, least", [("recommend", 0.8), ("recommend_real_context", 0.7)]
)
def test_recommendations_correlate_with_profile_baseline(result, name, least):
    model_pdf, baseline_pdf = (
        result(query_name).set_index("request_id")
        for query_name in (name, "recommend_profile")
    )
    assert model_pdf[PROBABILITY].corr(baseline_pdf[PROBABILITY]) >= least
