"""Training and scoring for the random forest that predicts the probability of being full."""

import math
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.errors import NoTrainingRowsError
from kerbsight.frames import (
    build_replication_chunks,
    create_literal_df,
    explode_replication_chunks,
    with_columns_evaluated_once,
)
from kerbsight.operators.features import feature_array
from kerbsight.operators.tree_growth import MAX_DEPTH, fit_histogram_forest
from kerbsight.operators.tree_votes import (
    Tree,
    predict_probability,
    read_trees,
    predict_with_replacements,
)
from kerbsight.schemas import FEATURES, LABEL, PROBABILITY
from kerbsight.sources.scratch import new_folder, scope
from kerbsight.workers import ship_package

# MLlib caches over 1 KB per row for 100 trees, so it is used for training sets up to this size.
_MAX_CACHED_ROWS = 250_000

# Each training task shuffles one histogram per active node, regardless of its row count. Keep
# partitions large, and split small inputs only while the row work outweighs that overhead.
_ROWS_PER_TASK = 100_000
_MIN_ROWS_PER_TASK = 4_000
_SMALL_FIT_TASKS = 8

# Declaring both classes saves a pass over the labels, and ensures the model outputs a probability
# for "full" even if no training row has that label.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_FEATURE_VECTOR_COL = "_feature_vector"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, seed and ordered feature columns.

    Training uses all rows by default. Set `max_training_rows` to train on a hash-based sample of
    about that size. The profile that supplies the ratios is still computed from all rows.
    """

    num_trees: int = 100
    max_depth: int = 10
    seed: int = 42
    features: tuple[str, ...] = FEATURES
    max_training_rows: int | None = None


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class Forest:
    """A fitted classifier, its ordered features, and its trees in array form for scoring."""

    model: RandomForestClassificationModel
    features: tuple[str, ...]
    trees: tuple[Tree, ...] = field(compare=False, repr=False)

    @classmethod
    def load(
        cls, spark: SparkSession, model_path: str, features: tuple[str, ...]
    ) -> Self:
        """Load a saved forest from `model_path`."""
        model = RandomForestClassificationModel.load(model_path)
        return cls(model, features, read_trees(spark, model_path))

    def score(
        self, df: DataFrame, output_col: str = PROBABILITY, missing: float | None = None
    ) -> DataFrame:
        """Add the unrounded probability of being full.

        Null features are imputed with `missing` if it is set, and cause an error otherwise.
        """
        input_cols = self.features
        if missing is not None:
            input_cols = [F.coalesce(name, F.lit(missing)) for name in input_cols]
        ship_package(df.sparkSession)
        return df.withColumn(
            output_col, predict_probability(self.trees, feature_array(input_cols))
        )

    def score_up_to(self, df: DataFrame, threshold: Column) -> DataFrame:
        """Score rows and return only those whose probability is at most their `threshold`."""
        ship_package(df.sparkSession)
        probability = predict_probability(
            self.trees, feature_array(self.features), threshold
        )
        return with_columns_evaluated_once(df, {PROBABILITY: probability}).filter(
            F.col(PROBABILITY) <= threshold
        )

    def score_swaps(self, df: DataFrame, replacements: Column) -> DataFrame:
        """Score each row unchanged (`at` = 0) and with feature n from `replacements` (`at` = n)."""
        ship_package(df.sparkSession)
        probabilities = predict_with_replacements(
            self.trees, feature_array(self.features), replacements
        )
        return df.select("*", F.posexplode(probabilities).alias("at", PROBABILITY))

    def ranked_importances(self) -> dict[str, float]:
        """Return impurity-based feature importances, largest first, breaking ties by position."""
        importances = dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )
        return {
            name: importances[name]
            for name in sorted(importances, key=lambda name: -importances[name])
        }

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return `ranked_importances` as a DataFrame."""
        rows = [
            (name, self.features.index(name) + 1, importance, rank)
            for rank, (name, importance) in enumerate(
                self.ranked_importances().items(), start=1
            )
        ]
        schema = "feature string, feature_position int, importance double, rank_no int"
        return create_literal_df(spark, rows, schema)


def fit_forest(
    encoded_df: DataFrame, row_count: int, settings: ForestSettings = DEFAULT_FOREST
) -> Forest:
    """Fit a random forest on `encoded_df`, which has `row_count` rows.

    Training is deterministic across runs, clusters and executor failures. Small training sets and
    very deep trees use MLlib; the rest use histogram-based training.
    """
    if row_count == 0:
        raise NoTrainingRowsError("there are no training rows to fit a forest to")
    if settings.max_training_rows and settings.max_training_rows < row_count:
        bucket = F.pmod(
            F.xxhash64(F.lit(settings.seed), *encoded_df.columns), F.lit(row_count)
        )
        encoded_df = encoded_df.filter(bucket < settings.max_training_rows)
        row_count = settings.max_training_rows
    spark = encoded_df.sparkSession
    features = settings.features
    with scope(spark):
        model_path = f"{new_folder(spark, 'forest')}/model"
        if uses_histogram_training(row_count, settings):
            forest_size = (settings.num_trees, settings.max_depth)
            fit_histogram_forest(
                encoded_df, row_count, features, *forest_size, settings.seed, model_path
            )
            return Forest.load(spark, model_path, features)
        model = _fit_with_mllib(encoded_df, row_count, settings)
        model.save(model_path)
        return Forest(model, features, read_trees(spark, model_path))


def uses_histogram_training(row_count: int, settings: ForestSettings) -> bool:
    """Return whether the fit uses histogram-based training, which reads its input only once."""
    sample_size = min(row_count, settings.max_training_rows or row_count)
    return sample_size > _MAX_CACHED_ROWS and 0 < settings.max_depth <= MAX_DEPTH


def _fit_with_mllib(
    encoded_df: DataFrame, row_count: int, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Fit with MLlib after partitioning and sorting the rows by value.

    This makes the bootstrap samples deterministic. Adjacent rows also follow the same branches,
    which together with node ID caching halves the training time.
    """
    training_cols = [*settings.features, LABEL]
    chunks = build_replication_chunks(
        encoded_df.groupBy(*training_cols).count(), F.col("count")
    )
    partitioned_df = chunks.repartition(
        _task_count(row_count), *training_cols, "first_copy"
    )
    train_df = explode_replication_chunks(
        partitioned_df.sortWithinPartitions(*training_cols)
    ).select(
        F.col(LABEL).cast("double").alias(LABEL, metadata=_BINARY_LABEL_METADATA),
        array_to_vector(feature_array(settings.features)).alias(_FEATURE_VECTOR_COL),
    )
    classifier = RandomForestClassifier(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        cacheNodeIds=True,
        labelCol=LABEL,
        featuresCol=_FEATURE_VECTOR_COL,
    )
    # Copying drops the training summary, which would prevent cleanup of the input's shuffle files.
    return classifier.fit(train_df).copy()


def _task_count(row_count: int) -> int:
    min_tasks = min(_SMALL_FIT_TASKS, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    return max(min_tasks, math.ceil(row_count / _ROWS_PER_TASK))
