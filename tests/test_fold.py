from kerbsight.operators.forecaster import Fold
from kerbsight.sources.scratch import materialize
from tests.builders import SMALL_FOREST
from tests.comparison import assert_same_rows


def test_large_training_set_is_materialized_only_for_multiple_fits(fold, monkeypatch):
    def spy_materialize(df, purpose):
        materialized.append(purpose)
        return materialize(df, purpose)

    materialized = []
    new_fold = Fold(fold.history, fold.history["bucket"] % 2 == 0)
    monkeypatch.setattr("kerbsight.operators.forecaster.materialize", spy_materialize)
    monkeypatch.setattr("kerbsight.operators.forest._MAX_CACHED_ROWS", 0)
    single_fit_model = new_fold.fit(SMALL_FOREST)
    assert materialized == ["profile"]
    new_fold.expect_several_fits()
    multi_fit_model = new_fold.fit(SMALL_FOREST)
    assert materialized == ["profile", "encoded"]
    assert_same_rows(
        single_fit_model.forecast(new_fold.held_out),
        multi_fit_model.forecast(new_fold.held_out),
    )
