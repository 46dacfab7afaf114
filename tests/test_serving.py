from datetime import date

import pytest

from kerbsight.errors import NoModelError
from kerbsight.jobs import serving
from kerbsight.operators.cleaning import training_table
from kerbsight.operators.context import (
    DEFAULT_CONTEXT,
    with_segment_context,
    with_default_context,
)
from kerbsight.operators.outlook import all_slots, expand_segments_to_slots
from kerbsight.operators.recommender import Recommender, rank_least_occupied
from kerbsight.operators.requests import check_requests
from kerbsight.schemas import (
    FORECAST_COLUMNS,
    MESSAGE_SCHEMA,
    PROBABILITY,
    RATIO,
    REQUEST_SCHEMA,
    SEGMENT,
    SLOT_KEY,
)
from kerbsight.sources.model_store import ModelStore
from kerbsight.sources.sinks import read_result
from tests import builders
from tests.brute_force import (
    RESPONSE_COLUMNS,
    assert_responses_match_reference,
    make_segment_scorer,
)
from tests.builders import (
    FRIDAY,
    SourceRows,
    numbered_requests,
    weather_reading,
    road,
    table,
)
from tests.comparison import assert_same_rows, physical_plan

REQUEST_TIMESTAMP = FRIDAY.isoformat()


@pytest.fixture(scope="module")
def requests(spark):
    return table(spark, REQUEST_SCHEMA, builders.town_requests())


def build_friday_profile(spark, ratios: dict, id_type: str = "bigint"):
    schema = f"{SEGMENT} {id_type}, hour int, day_of_week int, {RATIO} double"
    return table(
        spark, schema, [(segment, 8, 6, ratio) for segment, ratio in ratios.items()]
    )


def answers(profile, *fields):
    validated_df = check_requests(
        table(profile.sparkSession, REQUEST_SCHEMA, numbered_requests(fields))
    )
    responses_df = (
        Recommender.from_profile(profile).answer(validated_df).orderBy("request_id")
    )
    return [
        tuple(row) for row in responses_df.select("status", *RESPONSE_COLUMNS).collect()
    ]


def test_top_ranked_segment_gets_full_alternatives_with_ties_broken_by_numeric_id(
    spark,
):
    profile = build_friday_profile(spark, {5: 0.0} | dict.fromkeys(range(6, 18), 1.0))
    alternatives = [(str(segment), 1.0) for segment in range(6, 16)]
    driver_types = ("active", "standard", "inactive", None)
    actual = answers(
        profile,
        *(("5", REQUEST_TIMESTAMP, driver_type) for driver_type in driver_types),
    )
    assert actual == [
        ("ok", 0.0, expected)
        for expected in (alternatives, alternatives[:5], None, None)
    ]


def test_alternatives_are_empty_for_single_segment_and_null_for_failed_requests(spark):
    fields = [
        *((segment, REQUEST_TIMESTAMP, "active") for segment in ("001", "2", "x")),
        ("2", "", None),
    ]
    assert answers(build_friday_profile(spark, {1: 0.03125}), *fields) == [
        ("ok", 0.0313, []),
        ("unknown_segment", None, None),
        ("unknown_segment", None, None),
        ("invalid_request", None, None),
    ]


def test_alternatives_are_ranked_before_rounding(spark):
    profile = build_friday_profile(spark, {1: 2 / 3, 2: 0.33334, 3: 1 / 3})
    alternatives = [("3", 0.3333), ("2", 0.3333)]
    assert answers(profile, ("1", REQUEST_TIMESTAMP, "standard")) == [
        ("ok", 0.6667, alternatives)
    ]


def test_string_ids_require_exact_match(spark):
    profile = build_friday_profile(spark, {"A7": 0.25, "007": 1.0}, "string")
    actual = answers(
        profile, ("A7", REQUEST_TIMESTAMP, "active"), ("7", REQUEST_TIMESTAMP, None)
    )
    assert actual == [("ok", 0.25, [("007", 1.0)]), ("unknown_segment", None, None)]


def test_shortlist_limit_is_applied_before_shuffle(forecaster):
    plan = physical_plan(Recommender.from_profile(forecaster.profile).shortlists)
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_forest_responses_match_brute_force_ranking(
    model_dir, forecaster, requests, tmp_path
):
    responses = serving.answer_requests(model_dir, requests, str(tmp_path))
    scorer = make_segment_scorer(forecaster, lambda _: DEFAULT_CONTEXT)
    assert_responses_match_reference(responses, requests, scorer)

    overrides = {"precip_mm": 5.0}
    output = str(tmp_path)
    rerun = serving.answer_requests(
        model_dir, requests, output, context=overrides, iso_weekday=True
    )
    scorer = make_segment_scorer(forecaster, lambda _: DEFAULT_CONTEXT | overrides)
    assert_responses_match_reference(
        rerun, requests, scorer, lambda row: row.wall_time.isoweekday()
    )


def test_segment_missing_from_sources_uses_default_context(spark):
    raw = builders.sources(
        spark, SourceRows(roads=[road(2)], readings=[weather_reading(2)])
    )
    context = with_segment_context(table(spark, f"{SEGMENT} bigint", [(1,)]), raw)
    assert_same_rows(context, [(1, None, *DEFAULT_CONTEXT.values())])


def test_unknown_override_key_is_rejected(requests):
    with pytest.raises(ValueError, match="temperature"):
        with_default_context(requests, {"temperature": 5})


def test_serving_requires_published_model(requests, tmp_path):
    with pytest.raises(NoModelError):
        serving.answer_requests(
            str(tmp_path / "model"), requests, str(tmp_path / "responses")
        )


def test_json_responses_include_null_fields(spark, tmp_path):
    recommender = Recommender.from_profile(build_friday_profile(spark, {1: 1.0}))
    messages = table(spark, MESSAGE_SCHEMA, [(4, FRIDAY, "{}")])
    serving.write_json_responses(recommender, messages, str(tmp_path))
    assert "".join(part.read_text() for part in tmp_path.glob("current/part-*")) == (
        '{"message_id":4,"status_code":422,"road_segment_id":null,"requested_time":null,'
        '"driver_profile":"inactive","occupancy_probability":null,"top_alternatives":null}\n'
    )


def test_forecast_rerun_overwrites_only_target_week(spark, model_dir, tmp_path):
    first_week = date(2025, 6, 30)
    second_week = date(2025, 7, 7)
    output = str(tmp_path)
    dry_rows = serving.forecast_week(spark, model_dir, first_week, output).collect()
    second_week_rows = serving.forecast_week(
        spark, model_dir, second_week, output
    ).collect()
    wet_rows = serving.forecast_week(
        spark, model_dir, first_week, output, {"precip_mm": 5.0}
    ).collect()
    assert len(wet_rows) == 14 * 168 and set(wet_rows) != set(dry_rows)
    assert_same_rows(read_result(spark, f"{output}/{first_week}"), wet_rows)
    assert_same_rows(read_result(spark, f"{output}/{second_week}"), second_week_rows)


def test_saved_model_scores_match_trained_model(
    model_dir, forecaster, fold, town, tmp_path
):
    forecasts = serving.score_observations(
        model_dir, training_table(town), str(tmp_path)
    )
    expected = forecaster.forecast(fold.history.union(fold.held_out))
    assert_same_rows(forecasts, expected.select(*FORECAST_COLUMNS))


def test_published_forecasts_are_exploded_by_month_after_last_shuffle(
    spark, forecaster, model_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    recommender = ModelStore(spark, model_dir).recommender()
    forecasts = recommender.forecasts()
    assert "Generate explode" in physical_plan(forecasts).partition("Exchange")[0]
    scored_df = forecaster.score(
        with_default_context(
            expand_segments_to_slots(recommender.weeks, all_slots(spark))
        )
    )
    expected = rank_least_occupied(
        scored_df, SLOT_KEY, PROBABILITY, recommender.weeks.count()
    ).selectExpr(
        SEGMENT, *SLOT_KEY, RATIO, PROBABILITY, "if(rank_no <= 11, rank_no, NULL)"
    )
    assert_same_rows(forecasts, expected)
