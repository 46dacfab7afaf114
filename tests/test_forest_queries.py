"""Tests for the queries that fit the default forest, using edge-case data.

Expected features come from the SQL definitions and are scored with MLlib one row at a time. This
relies on training being deterministic: the same rows always produce the same forest.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from kerbsight.operators.cleaning import training_table
from kerbsight.operators.context import DEFAULT_CONTEXT
from kerbsight.operators.csv_lines import parse_archived_sources
from kerbsight.operators.profiles import with_calendar_and_label
from kerbsight.plans import inputs
from kerbsight.plans.catalog import named_queries
from kerbsight.plans.definitions import build_sql_definition
from kerbsight.plans.serving import WEATHER_SCENARIOS
from kerbsight.schemas import (
    CELL_KEY,
    FEATURES,
    LABEL,
    OBSERVATION_KEY,
    OBSERVED_AT,
    RATIO,
    SEGMENT,
)
from kerbsight.sources.tables import read_table
from tests.awkward import MAY_DAY
from tests.brute_force import (
    assert_responses_match_reference,
    brier,
    forest_probability,
    make_segment_scorer,
    pairwise_auc,
)
from tests.comparison import assert_same_rows, connect

QUERY_NAMES = """
    feature_elimination forest_tuning retraining_benefit permutation_importance feature_importance
    train_forecaster model_roundtrip backtest backtest_by_time backtest_metrics serving_skew
    recommend recommend_real_context week_forecast weather_scenarios score_new_rows
""".split()


@pytest.fixture(scope="module")
def result(spark, awkward_dir):
    """Run the queries concurrently and return a function that looks up a result by query name."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(named_queries()[name], spark, awkward_dir)
            for name in QUERY_NAMES
        }
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def sql(awkward_dir):
    """Yield a function that runs a named SQL definition and returns its rows."""
    with connect(awkward_dir) as connection:
        yield lambda name: connection.sql(
            build_sql_definition(name)
        ).to_arrow_table().to_pylist()


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return inputs.fold(spark, awkward_dir).fit()


@pytest.fixture(scope="module")
def held_out(sql, model):
    return with_probability(sql("encode_holdout"), model)


def with_probability(rows, model):
    return [row | {"p": forest_probability(model.forest, row)} for row in rows]


def pick(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def with_ratio(rows, history):
    labels_by_cell = {}
    for *cell, label in pick(history, *CELL_KEY, LABEL):
        labels_by_cell.setdefault(tuple(cell), []).append(label)
    ratios = {
        cell: sum(labels) / len(labels) for cell, labels in labels_by_cell.items()
    }
    return [
        row | {RATIO: ratios.get(cell, 0.5)}
        for row, cell in zip(rows, pick(rows, *CELL_KEY))
    ]


def test_train_forecaster_returns_saved_model_summary(result, sql):
    summary = result("train_forecaster").first()
    labels = [row[LABEL] for row in sql("encode_train")]
    row_counts = (len(sql(name)) for name in ("occupancy_profile", "known_segments"))
    assert summary[:6] == (len(labels), sum(labels), *row_counts, 18, 100)
    assert 0 < summary.max_tree_depth <= 10 and summary.node_count > 100


def test_holdout_rows_are_scored_with_observed_features(result, held_out, model):
    assert_same_rows(result("backtest"), pick(held_out, *OBSERVATION_KEY, LABEL, "p"))
    assert_same_rows(
        result("model_roundtrip"), pick(held_out, *OBSERVATION_KEY, RATIO, "p", "p")
    )
    rescored_rows = with_probability(
        [row | {"real": row["p"]} | DEFAULT_CONTEXT for row in held_out], model
    )
    assert_same_rows(
        result("serving_skew"),
        pick(rescored_rows, *OBSERVATION_KEY, LABEL, RATIO, "real", "p"),
    )


def test_backtest_metrics_cover_forest_and_ratio_on_train_and_test_splits(
    result, sql, held_out, model
):
    expected = []
    for split, rows in (
        ("train", with_probability(sql("encode_train"), model)),
        ("test", held_out),
    ):
        predictions = [pick(rows, score_col, LABEL) for score_col in (RATIO, "p")]
        metrics = [
            metric(scored_rows)
            for scored_rows in predictions
            for metric in (pairwise_auc, brier)
        ]
        expected.append((split, len(rows), sum(row[LABEL] for row in rows), *metrics))
    assert_same_rows(result("backtest_metrics"), expected)


def test_feature_experiments_use_same_baseline_forest(result, held_out, model):
    auc = pairwise_auc(pick(held_out, "p", LABEL))
    ranking = model.forest.ranked_importances()
    importances_df = result("feature_importance").select("feature", "importance")
    assert_same_rows(importances_df, list(ranking.items()))
    baselines_df = result("permutation_importance").select(
        "feature", "test_rows", "baseline_auc"
    )
    assert_same_rows(baselines_df, [(name, len(held_out), auc) for name in FEATURES])

    rounds = result("feature_elimination").orderBy("round_no").collect()
    assert [row.feature_count for row in rounds] == [18, 13, 8, 3]
    assert rounds[0].test_auc == pytest.approx(auc)
    assert set(rounds[1].features.split(",")) == set(list(ranking)[:13])


def test_time_and_tuning_splits_encode_ratio_without_leakage(result, sql):
    rows = sql("labelled_rows")

    def filter_by_time(since=datetime.min, until=datetime.max):
        return [row for row in rows if since <= row[OBSERVED_AT] < until]

    holdout_rows = with_ratio(
        filter_by_time(since=MAY_DAY), filter_by_time(until=MAY_DAY)
    )
    columns = (*OBSERVATION_KEY, LABEL, RATIO)
    assert_same_rows(
        result("backtest_by_time").select(*columns), pick(holdout_rows, *columns)
    )

    for evaluation in result("retraining_benefit").collect():
        history = filter_by_time(
            until=datetime.fromisoformat(str(evaluation.trained_until))
        )
        test_rows = pick(
            with_ratio(filter_by_time(since=datetime(2025, 6, 1)), history),
            RATIO,
            LABEL,
        )
        assert (evaluation.history_rows, evaluation.test_rows) == (
            len(history),
            len(test_rows),
        )
        assert evaluation.ratio_auc == pytest.approx(pairwise_auc(test_rows))

    train_rows = [row for row in rows if row["bucket"] < 6400]
    validation_rows = with_ratio(
        [row for row in rows if 6400 <= row["bucket"] < 8000], train_rows
    )
    shared_stats = (
        len(train_rows),
        len(validation_rows),
        pairwise_auc(pick(validation_rows, RATIO, LABEL)),
    )
    expected = [
        (num_trees, max_depth, *shared_stats)
        for num_trees in (25, 100)
        for max_depth in (5, 10)
    ]
    assert_same_rows(result("forest_tuning").drop("forest_auc", "is_best"), expected)


def test_recommendations_match_brute_force_ranking(
    spark, awkward_dir, result, sql, model
):
    requests_df = inputs.requests(spark, awkward_dir)
    context_by_segment = {row[SEGMENT]: row for row in sql("segment_context")}
    context_lookups = {
        "recommend": lambda _: DEFAULT_CONTEXT,
        "recommend_real_context": context_by_segment.get,
    }
    for name, get_context in context_lookups.items():
        assert_responses_match_reference(
            result(name), requests_df, make_segment_scorer(model, get_context)
        )


def test_forecasts_cover_every_known_segment_and_hour(result, model):
    default_scorer, *scenario_scorers = (
        make_segment_scorer(
            model, lambda _, overrides=overrides: DEFAULT_CONTEXT | overrides
        )
        for overrides in WEATHER_SCENARIOS.values()
    )
    expected_week = [
        (segment, ts, probability)
        for ts in (
            datetime(2025, 6, 30) + timedelta(hours=offset) for offset in range(168)
        )
        for segment, probability in default_scorer(
            ts.hour, ts.isoweekday() % 7 + 1, ts.month
        ).items()
    ]
    assert_same_rows(result("week_forecast").drop(RATIO), expected_week)
    expected_friday = [
        (
            segment,
            hour,
            *(
                scorer(hour, 6, 7)[segment]
                for scorer in (default_scorer, *scenario_scorers)
            ),
        )
        for hour in range(24)
        for segment in default_scorer(hour, 6, 7)
    ]
    assert_same_rows(result("weather_scenarios").drop(RATIO), expected_friday)


def test_new_rows_are_scored_without_retraining(spark, awkward_dir, result, sql, model):
    raw = inputs.sources(spark, awkward_dir)
    combined = raw.append(
        parse_archived_sources(read_table(spark, awkward_dir, "source_lines"))
    )
    new_rows = (
        with_calendar_and_label(training_table(combined).subtract(training_table(raw)))
        .toArrow()
        .to_pylist()
    )
    expected = with_probability(with_ratio(new_rows, sql("encode_train")), model)
    assert expected
    assert_same_rows(
        result("score_new_rows"), pick(expected, *OBSERVATION_KEY, LABEL, RATIO, "p")
    )
