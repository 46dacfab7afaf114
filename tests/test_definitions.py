"""Compare every query that has an exact result with its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from kerbsight.plans.catalog import named_queries
from kerbsight.plans.definitions import build_sql_definition
from tests import builders
from tests.comparison import assert_matches_sql, physical_plan

QUERIES = named_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if (files("kerbsight.plans") / f"sql/{name}.sql").is_file()
]

# One query for each call site that chooses between a broadcast and a salted join.
QUERIES_WITH_LOOKUPS = [
    "training_table",
    "rejected_rows",
    "encode_holdout",
    "recommend_profile",
    "answer_outcomes",
    "request_model_version",
]

# Expected row counts for queries that return rows even when the input tables are empty.
EXPECTED_ROW_COUNTS = {
    "row_audit": 13,
    "column_completeness": 22,
    "feature_stats": 18,
    "roc_auc": 2,
    "roc_auc_binned": 1,
    "calibration_fit": 1,
    "model_status": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    extra_tables = dict.fromkeys(
        ["requests", "request_bodies", "training_runs", "source_lines"], ()
    )
    return builders.write_data_folder(
        tmp_path_factory.mktemp("empty"), builders.SourceRows(), **extra_tables
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark, data_root, awkward_dir):
    """Run the selected comparisons concurrently, since a query on small tables uses one core."""
    data_dir = awkward_dir if request.param == "awkward" else f"{data_root}/sf0.001"
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, spark, name, data_dir) for name in query_names
        }


def compare(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, build_sql_definition(name), data_dir)
    return result_df


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_and_avoids_slow_operators(comparisons, name):
    plan = physical_plan(comparisons[name].result())
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_large_table_code_paths_match_sql(spark, awkward_dir, as_if_large, name):
    compare(spark, name, awkward_dir)


def test_approximate_queries_are_exact_on_small_edge_case_dataset(spark, awkward_dir):
    auc_sql = f"SELECT row_count AS test_rows, full_rows, auc FROM ({build_sql_definition('roc_auc')})"
    binned_auc_df = QUERIES["roc_auc_binned"](spark, awkward_dir)
    assert_matches_sql(
        binned_auc_df, f"{auc_sql} WHERE split_name = 'test'", awkward_dir
    )

    coverage_sql = f"""
        WITH seen AS (
            SELECT observed_at::DATE AS day, road_segment_id
            FROM ({build_sql_definition("valid_observations")})
        )
        SELECT
            observed_date,
            count(DISTINCT road_segment_id) FILTER (day = observed_date) AS segments_day,
            count(DISTINCT road_segment_id) AS segments_week
        FROM (SELECT DISTINCT day AS observed_date FROM seen)
        JOIN seen ON day BETWEEN observed_date - 6 AND observed_date
        GROUP BY observed_date
    """
    assert_matches_sql(
        QUERIES["daily_coverage"](spark, awkward_dir), coverage_sql, awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [*EXPECTED_ROW_COUNTS, *QUERIES_WITH_LOOKUPS, "feature_quantiles", "roc_curve"],
)
def test_row_counts_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS.get(
        name, 0
    )
