from dataclasses import replace
from datetime import date

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from kerbsight.errors import NoTrainingRowsError
from kerbsight.jobs.training import run_backtest
from kerbsight.operators import experiments
from kerbsight.operators.forecaster import Fold, build_examples
from kerbsight.operators.forest import ForestSettings, fit_forest
from kerbsight.plans import features, forests
from kerbsight.schemas import FEATURES, LABEL, OBSERVATION_KEY, PROBABILITY, RATIO
from kerbsight.sources import storage
from kerbsight.sources.scratch import materialize
from tests.brute_force import pairwise_auc
from tests.builders import SMALL_FOREST
from tests.comparison import assert_same_rows, physical_plan


def collect_scores_and_labels(df, score_col=PROBABILITY):
    return df.select(score_col, LABEL).collect()


def held_out_auc(fold, settings):
    return pairwise_auc(
        collect_scores_and_labels(fold.fit(settings).forecast(fold.held_out))
    )


def test_default_forest_outperforms_ratio_baseline_on_holdout(spark, data_root):
    forecasts = collect_scores_and_labels(
        forests.backtest(spark, f"{data_root}/sf0.01")
    )
    baseline = collect_scores_and_labels(
        features.encode_holdout(spark, f"{data_root}/sf0.01"), RATIO
    )
    assert pairwise_auc(forecasts) > pairwise_auc(baseline) > 0.7
    assert abs(sum(p - label for p, label in forecasts)) / len(forecasts) < 0.05


def test_backtest_reports_auc_of_written_forecasts(fold, tmp_path):
    result = run_backtest(fold, str(tmp_path), SMALL_FOREST)
    assert_same_rows(
        result.forecasts.select(*OBSERVATION_KEY, LABEL),
        fold.held_out.select(*OBSERVATION_KEY, LABEL),
    )
    assert result.auc == pytest.approx(
        pairwise_auc(collect_scores_and_labels(result.forecasts))
    )
    assert result.auc > 0.7


def test_forest_is_independent_of_partitioning_and_row_order(fold, forecaster):
    shuffled_df = fold.encoded_history.repartition(5).sortWithinPartitions(
        F.desc("temp_c")
    )
    forest = fit_forest(shuffled_df, fold.history_rows, SMALL_FOREST)
    holdout_df = fold.encoded_held_out
    assert_same_rows(forest.score(holdout_df), forecaster.score(holdout_df))


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_predicts_that_class(spark, fold, label):
    history_df = fold.encoded_history.withColumn(LABEL, F.lit(label))
    forest = fit_forest(history_df, fold.history_rows, SMALL_FOREST)
    assert_same_rows(
        forest.score(history_df).select(PROBABILITY).distinct(), [(float(label),)]
    )
    expected = [
        (name, position, 0.0, position)
        for position, name in enumerate(FEATURES, start=1)
    ]
    assert_same_rows(forest.importance_table(spark), expected)


def test_fit_raises_without_training_rows(fold):
    with pytest.raises(NoTrainingRowsError):
        Fold.by_time(fold.history, date(2000, 1, 1)).fit(SMALL_FOREST)


def test_importances_sum_to_one_and_are_zero_for_constant_features(forecaster):
    importances = forecaster.forest.ranked_importances()
    assert next(iter(importances)) == RATIO
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["schools"] == importances["windspeed_kmph"] == 0


def test_model_age_evaluation_uses_same_holdout_for_all_cutoffs(town):
    examples_df = build_examples(town)
    cutoffs = [date(2024, 1, 1), date(2025, 2, 1), date(2025, 6, 1)]
    holdout_df = Fold.by_time(examples_df, cutoffs[-1]).held_out
    holdout_count = holdout_df.count()
    expected = [(cutoffs[0], 0, holdout_count, holdout_count, None, None)]
    for cutoff in cutoffs[1:]:
        fold = Fold.by_time(examples_df, cutoff)
        forecasts_df = fold.fit(SMALL_FOREST).forecast(holdout_df)
        aucs = (
            pairwise_auc(collect_scores_and_labels(forecasts_df, score_col))
            for score_col in (RATIO, PROBABILITY)
        )
        fallback_count = forecasts_df.filter("is_fallback").count()
        expected.append(
            (cutoff, fold.history.count(), holdout_count, fallback_count, *aucs)
        )
    assert_same_rows(
        experiments.evaluate_by_model_age(examples_df, cutoffs, SMALL_FOREST), expected
    )


def test_tuning_selects_best_forest_without_using_test_split(town):
    tuning_fold = Fold.for_tuning(town)
    assert tuning_fold.history.filter("bucket >= 6400").isEmpty()
    assert tuning_fold.held_out.filter("bucket NOT BETWEEN 6400 AND 7999").isEmpty()
    candidates = [ForestSettings(1, 1), SMALL_FOREST]
    report_df = experiments.compare_forests(tuning_fold, candidates)
    weak_auc, strong_auc = (
        held_out_auc(tuning_fold, settings) for settings in candidates
    )
    expected = [(1, weak_auc, False), (SMALL_FOREST.num_trees, strong_auc, True)]
    assert_same_rows(report_df.select("num_trees", "forest_auc", "is_best"), expected)


def test_tuning_breaks_auc_ties_by_smallest_forest(fold):
    candidates = [ForestSettings(num_trees, max_depth=0) for num_trees in (3, 2)]
    report_df = experiments.compare_forests(fold, candidates).select(
        "num_trees", "forest_auc", "is_best"
    )
    assert_same_rows(report_df, [(3, 0.5, False), (2, 0.5, True)])


def test_feature_elimination_keeps_top_features_in_original_order(fold, forecaster):
    top_features = list(forecaster.forest.ranked_importances())[:3]
    selected_features = tuple(name for name in FEATURES if name in top_features)
    expected = []
    for round_no, feature_names in enumerate([FEATURES, selected_features], start=1):
        auc = held_out_auc(fold, replace(SMALL_FOREST, features=feature_names))
        expected.append((round_no, len(feature_names), ",".join(feature_names), auc))
    report_df = experiments.eliminate_features(fold, step=15, settings=SMALL_FOREST)
    assert_same_rows(report_df.drop("test_rows"), expected)


def test_permutation_importance_matches_scoring_permuted_rows(
    fold, forecaster, monkeypatch
):
    monkeypatch.setattr(experiments, "ROWS_PER_RING", 100)
    df = fold.encoded_held_out
    forest = forecaster.forest
    importances = {
        row.feature: row
        for row in experiments.compute_permutation_importance(df, forest).collect()
    }
    assert importances[RATIO].baseline_auc == pytest.approx(
        pairwise_auc(collect_scores_and_labels(forest.score(df)))
    )
    assert (
        importances[RATIO].auc_drop > 0.02 and importances["precip_mm"].auc_drop > 0.01
    )
    assert importances["schools"].auc_drop == 0

    permuted_df = experiments.with_permuted_features(df, FEATURES, df.count())
    assert_same_rows(permuted_df.select("donor"), permuted_df.select("own"))
    for name in (RATIO, "precip_mm"):
        scored_df = forest.score(
            permuted_df.withColumn(name, F.col("donor")[FEATURES.index(name)])
        )
        assert importances[name].shuffled_auc == pytest.approx(
            pairwise_auc(collect_scores_and_labels(scored_df))
        )


def test_permuting_duplicate_rows_rarely_keeps_values_and_avoids_skew(spark):
    df = spark.range(15_000).selectExpr("double(if(id % 3 = 0, -1, id DIV 8)) AS value")
    permuted_df = materialize(
        experiments.with_permuted_features(df, ["value"], 15_000), "dealt"
    )
    assert_same_rows(permuted_df.select(F.col("donor")[0]), df)
    assert permuted_df.filter("value >= 0 AND own = donor").count() < 20
    assert permuted_df.groupBy("ring").count().agg(F.max("count")).first()[0] < 2_200


def test_forest_is_independent_of_shuffle_partition_count(fold, configure, monkeypatch):
    monkeypatch.setattr("kerbsight.operators.forest._ROWS_PER_TASK", 500)
    scored_dfs = []
    for num_partitions in ("2", "7"):
        configure("spark.sql.shuffle.partitions", num_partitions)
        scored_dfs.append(fold.fit(SMALL_FOREST).score(fold.encoded_held_out))
    assert_same_rows(*scored_dfs)


def test_scoring_repartitions_only_when_input_has_fewer_partitions_than_cores(
    spark, fold, forecaster, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in (1, 2 * num_cores):
        df = materialize(fold.held_out.repartition(num_files), "rows")
        assert ("RoundRobin" in physical_plan(forecaster.forecast(df))) == (
            num_files < num_cores
        )


def test_max_training_rows_downsamples_forest_input_but_not_profile(fold, monkeypatch):
    def spy_fit(classifier, df):
        fit_row_counts.append(df.count())
        return original_fit(classifier, df)

    original_fit = RandomForestClassifier.fit
    fit_row_counts = []
    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    model = fold.fit(replace(SMALL_FOREST, max_training_rows=400))
    assert fit_row_counts == [pytest.approx(400, rel=0.15)]
    assert model.summary().first().training_rows == fold.history_rows > 2000


def test_concurrently_fitted_candidates_share_one_training_table(
    fold, forecaster, monkeypatch
):
    def fake_fit_forest(df, *_):
        input_dirs.append({path.rpartition("/")[0] for path in df.inputFiles()})
        return forecaster.forest

    input_dirs = []
    candidates = [ForestSettings(num_trees) for num_trees in (1, 2)]
    monkeypatch.setattr("kerbsight.operators.forecaster.fit_forest", fake_fit_forest)
    experiments.compare_forests(
        Fold.by_time(fold.history, date(2025, 5, 1)), candidates
    )
    assert len(input_dirs) == 2 and len(set.union(*input_dirs)) == 1


def test_scratch_tables_are_deleted_between_sequential_fits(
    spark, fold, forecaster, monkeypatch
):
    def fake_fit_forest(df, *_):
        scratch_files.append(df.inputFiles()[0])
        existing_file_counts.append(
            sum(storage.exists(spark, path) for path in scratch_files)
        )
        return forecaster.forest

    scratch_files, existing_file_counts = [], []
    monkeypatch.setattr(experiments, "MAX_ROWS_SIDE_BY_SIDE", 100)
    monkeypatch.setattr("kerbsight.operators.forecaster.fit_forest", fake_fit_forest)
    experiments.evaluate_by_model_age(
        fold.history, [date(2025, 2, 1), date(2025, 6, 1)]
    )
    assert existing_file_counts == [1, 1] and not any(
        storage.exists(spark, path) for path in scratch_files
    )
