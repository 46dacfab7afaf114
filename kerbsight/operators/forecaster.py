"""Forecasters that pair an occupancy profile with a random forest trained on its ratios."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import cached_property
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.frames import Sources, ensure_min_partitions
from kerbsight.functions.clock import wall_time
from kerbsight.functions.splits import DEFAULT_SPLIT, Split
from kerbsight.operators.cleaning import training_table
from kerbsight.operators.forest import (
    DEFAULT_FOREST,
    Forest,
    ForestSettings,
    fit_forest,
    uses_histogram_training,
)
from kerbsight.operators.profiles import (
    encode,
    with_calendar_and_label,
    occupancy_profile,
    training_profile,
)
from kerbsight.schemas import (
    CONTEXT_FEATURES,
    LABEL,
    OBSERVATION_KEY,
    OBSERVED_AT,
    PROBABILITY,
    RATIO,
    SEGMENT,
    SLOT_KEY,
)
from kerbsight.sources.scratch import materialize


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Forecaster:
    """The model artifacts needed for inference. Without a forest, it predicts the profile ratio."""

    profile: DataFrame
    forest: Forest | None
    trained_at: datetime

    @classmethod
    def from_history(cls, df: DataFrame, cutoff: datetime) -> Self:
        """Build a profile-only forecaster from the labelled training rows before `cutoff`."""
        return cls(
            training_profile(df.filter(F.col(OBSERVED_AT) < wall_time(cutoff))),
            None,
            cutoff,
        )

    def score(self, features_df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the probability of being full to rows that have all feature columns."""
        if self.forest is None:
            return features_df.withColumn(output_col, F.col(RATIO))
        return self.forest.score(features_df, output_col)

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add the ratio and probability to stored rows with segment, slot and context columns."""
        return self.score(encode(ensure_min_partitions(df), self.profile))

    def summary(self) -> DataFrame:
        """Return a single-row summary of the training data and forest size."""
        trees = self.forest.model.trees if self.forest else []
        return self.profile.agg(
            F.sum("row_count").alias("training_rows"),
            F.sum("full_rows").alias("full_rows"),
            F.count("*").alias("profile_rows"),
            F.count_distinct(SEGMENT).alias("known_segments"),
            F.lit(len(self.forest.features) if self.forest else 0).alias(
                "feature_count"
            ),
            F.lit(len(trees)).alias("tree_count"),
            F.lit(max((tree.depth for tree in trees), default=0)).alias(
                "max_tree_depth"
            ),
            F.lit(sum(tree.numNodes for tree in trees))
            .cast("bigint")
            .alias("node_count"),
        )


def build_examples(raw: Sources, split: Split = DEFAULT_SPLIT) -> DataFrame:
    """Build the labelled training table with its split `bucket` and materialize it for reuse."""
    df = with_calendar_and_label(training_table(raw)).withColumn(
        "bucket", split.moment_bucket()
    )
    return materialize(
        df.select(*OBSERVATION_KEY, LABEL, *SLOT_KEY, *CONTEXT_FEATURES, "bucket"),
        "examples",
    )


class Fold:
    """Examples split into a training set (`history`) and a held-out evaluation set.

    The data is split before the profile is built, so held-out labels cannot leak into features.
    """

    def __init__(self, df: DataFrame, is_training: Column):
        self.history = df.filter(is_training)
        self.held_out = df.filter(~is_training)
        self._preparing = Lock()
        self._has_several_fits = False

    @classmethod
    def by_hash(cls, raw: Sources, split: Split = DEFAULT_SPLIT) -> Self:
        """Build the training table and split it by each observation's hash bucket."""
        return cls(build_examples(raw, split), split.is_training(F.col("bucket")))

    @classmethod
    def for_tuning(cls, raw: Sources, split: Split = DEFAULT_SPLIT) -> Self:
        """Exclude the test set and make a train/validation split with the same proportions."""
        inner_split = replace(split, train_share=split.train_share**2)
        return cls(
            cls.by_hash(raw, split).history, inner_split.is_training(F.col("bucket"))
        )

    @classmethod
    def by_time(cls, df: DataFrame, cutoff: date) -> Self:
        """Use the examples observed before `cutoff` for training and hold out the rest."""
        return cls(df, F.col(OBSERVED_AT) < wall_time(cutoff))

    @cached_property
    def history_rows(self) -> int:
        """The number of training rows."""
        return self.history.count()

    @cached_property
    def profile(self) -> DataFrame:
        """The occupancy profile of the training set."""
        return materialize(occupancy_profile(self.history), "profile")

    @cached_property
    def encoded_history(self) -> DataFrame:
        """The training set with all features. Each row's ratio includes its own label."""
        return encode(self.history, self.profile)

    @cached_property
    def fit_rows(self) -> DataFrame:
        """The encoded training set, materialized for reuse across passes and fits."""
        return materialize(self.encoded_history, "encoded")

    @cached_property
    def encoded_held_out(self) -> DataFrame:
        """The held-out set with all features."""
        return encode(ensure_min_partitions(self.held_out), self.profile)

    def expect_several_fits(self) -> None:
        """Make all fits reuse `fit_rows`, including those that read their input only once."""
        self._has_several_fits = True

    def fit(self, settings: ForestSettings = DEFAULT_FOREST) -> Forecaster:
        """Fit a new forest on the training set, skipping materialization if it is read once."""
        with self._preparing:
            row_count = self.history_rows
            is_single_pass = (
                uses_histogram_training(row_count, settings)
                and not self._has_several_fits
            )
            train_df = self.encoded_history if is_single_pass else self.fit_rows
        return Forecaster(
            self.profile, fit_forest(train_df, row_count, settings), utc_now()
        )
