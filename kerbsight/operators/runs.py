"""Query the training run log for the active model, either now or at a past point in time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.frames import union_all
from kerbsight.functions.clock import whole_seconds_between
from kerbsight.operators.joins import lookup_join
from kerbsight.sources.scratch import materialize


def get_model_readiness(runs: DataFrame) -> DataFrame:
    """Return exactly one row: readiness status and the latest model's training time and run id."""
    latest_model_df = _published_models(runs).agg(F.max("model").alias("model"))
    is_ready = F.isnotnull("model")
    return latest_model_df.select(
        F.when(is_ready, "ok").otherwise("not_ready").alias("status"),
        is_ready.alias("model_ready"),
        F.col("model.trained_at").alias("last_trained_at_utc"),
        "model.run_id",
    )


def with_active_model(
    df: DataFrame, runs: DataFrame, time_col: str = "received_at"
) -> DataFrame:
    """Add the model that was active at each row's `time_col`, regardless of the model's age.

    This is an as-of join implemented as an equi-join on the day: each day is split into validity
    intervals with one model each, and a row is compared only with the intervals of its own day.
    """
    event_time = F.col(time_col)
    dated_df = df.withColumn("day", event_time.cast("date"))
    intervals = materialize(
        _daily_validity_intervals(runs, dated_df.select("day")), "model-periods"
    )
    in_interval = (F.col("since") <= event_time) & (
        F.isnull("until") | (event_time < F.col("until"))
    )
    matched_df = lookup_join(dated_df, intervals, ["day"]).filter(in_interval)
    return matched_df.select(
        *df.columns,
        F.isnotnull("trained_at").alias("model_ready"),
        "run_id",
        "trained_at",
        whole_seconds_between(F.col("trained_at"), event_time).alias(
            "model_age_seconds"
        ),
    )


def _published_models(runs: DataFrame) -> DataFrame:
    """Return a `model` struct per published run. Each supersedes those that sort before it."""
    published_runs = runs.filter(
        (F.col("outcome") == "published") & F.isnotnull("finished_at")
    )
    model = F.struct(F.col("finished_at").alias("trained_at"), "run_id")
    return published_runs.select(model.alias("model"))


def _daily_validity_intervals(runs: DataFrame, days: DataFrame) -> DataFrame:
    """Split each day into validity intervals at the times when models were published.

    A day's first interval carries forward the latest model from any earlier day.
    """
    published_at = F.col("model.trained_at")
    model_changes = _published_models(runs).select(
        published_at.cast("date").alias("day"), published_at.alias("since"), "model"
    )
    # One row per calendar day is small enough for an unpartitioned window in a single task.
    daily_models = (
        union_all([model_changes, days])
        .groupBy("day")
        .agg(F.max("model").alias("model"))
    )
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_start_models = daily_models.select(
        "day",
        F.col("day").cast("timestamp_ntz").alias("since"),
        F.max("model").over(prior_days_window).alias("model"),
    )
    valid_until = F.lead("since").over(
        Window.partitionBy("day").orderBy("since", "model")
    )
    return day_start_models.unionByName(model_changes).select(
        "day", "since", valid_until.alias("until"), "model.*"
    )
