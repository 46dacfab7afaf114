"""Random forest experiments: feature importance, tuning, overfitting and model staleness."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.concurrency import map_concurrently
from kerbsight.frames import (
    build_replication_chunks,
    create_literal_df,
    explode_replication_chunks,
    ensure_min_partitions,
    union_all,
)
from kerbsight.operators.context import with_default_context
from kerbsight.operators.features import feature_array
from kerbsight.operators.forecaster import Fold, Forecaster
from kerbsight.operators.forest import DEFAULT_FOREST, Forest, ForestSettings
from kerbsight.operators.metrics import (
    to_label_counts,
    exact_auc,
    compute_score_metrics,
)
from kerbsight.operators.profiles import encode
from kerbsight.schemas import LABEL, PROBABILITY, RATIO
from kerbsight.sources.scratch import materialize, scope

PERMUTATION_SEED = 42
ROWS_PER_RING = 2_000
RINGS_PER_TASK = 50

# Fit models concurrently up to this row count, as one fit leaves cores idle and uses little disk.
MAX_ROWS_SIDE_BY_SIDE = 500_000


def compare_forest_to_baseline(fold: Fold, forecaster: Forecaster) -> DataFrame:
    """Compute AUC and Brier score for the forest and the ratio baseline on `train` and `test`."""
    splits = {"train": fold.history, "test": fold.held_out}
    combined_df = union_all(
        split_df.withColumn("split_name", F.lit(name))
        for name, split_df in splits.items()
    )
    scores_df = forecaster.forecast(combined_df).unpivot(
        ["split_name", LABEL], [RATIO, PROBABILITY], "scorer", "score"
    )
    group_columns = ["split_name", "scorer"]
    metrics_df = compute_score_metrics(
        to_label_counts(scores_df, "score", *group_columns), group_columns
    )
    metric_columns = [
        F.max(F.when(F.col("scorer") == scorer, F.col(metric))).alias(
            f"{name}_{metric}"
        )
        for name, scorer in (("ratio", RATIO), ("forest", PROBABILITY))
        for metric in ("auc", "brier")
    ]
    zero_counts_df = create_literal_df(
        combined_df.sparkSession,
        [(name, 0, 0) for name in splits],
        "split_name string, row_count bigint, full_rows bigint",
    )
    count_columns = [F.max(name).alias(name) for name in ("row_count", "full_rows")]
    return (
        union_all([metrics_df, zero_counts_df])
        .groupBy("split_name")
        .agg(*count_columns, *metric_columns)
    )


def compare_real_to_default_context(encoded_df: DataFrame, forest: Forest) -> DataFrame:
    """Score each row with its actual weather and road features, and with the serving defaults."""
    scored_df = forest.score(encoded_df, "probability_real")
    return forest.score(with_default_context(scored_df), "probability_default")


def evaluate_by_model_age(
    df: DataFrame, cutoffs: Sequence[date], settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train on the rows before each cutoff, and test all models on the rows after the latest one.

    Large datasets are processed sequentially, so only one model's scratch tables are on disk.
    """
    test_df = Fold.by_time(df, max(cutoffs)).held_out

    @scope(df.sparkSession)
    def evaluate_cutoff(cutoff: date) -> tuple:
        fold = Fold.by_time(df, cutoff)
        encoded_df = ensure_min_partitions(
            materialize(encode(test_df, fold.profile), "recent")
        )
        label_counts_df = to_label_counts(
            encoded_df, RATIO, F.col("is_fallback").cast("bigint")
        )
        baseline = compute_score_metrics(label_counts_df).first()
        aucs = (None, None)
        if fold.history_rows and baseline.auc is not None:
            aucs = (baseline.auc, _forest_auc(fold.fit(settings).forest, encoded_df))
        return (
            cutoff,
            fold.history_rows,
            baseline.row_count,
            baseline.is_fallback or 0,
            *aucs,
        )

    if df.count() > MAX_ROWS_SIDE_BY_SIDE:
        results = map(evaluate_cutoff, cutoffs)
    else:
        results = map_concurrently(df.sparkSession, evaluate_cutoff, cutoffs)
    return create_literal_df(
        df.sparkSession,
        results,
        "trained_until date, history_rows bigint, test_rows bigint, fallback_rows bigint, "
        "ratio_auc double, forest_auc double",
    )


def compare_forests(fold: Fold, candidates: Sequence[ForestSettings]) -> DataFrame:
    """Fit each candidate on the training set and flag the one with the best validation AUC.

    Ties are broken by fewest trees, then by lowest maximum depth.
    """
    spark = fold.history.sparkSession
    fold.expect_several_fits()
    validation_df = ensure_min_partitions(
        materialize(fold.encoded_held_out, "validation")
    )
    baseline = compute_score_metrics(to_label_counts(validation_df, RATIO)).first()
    shared_stats = (fold.history_rows, baseline.row_count, baseline.auc)

    def evaluate_candidate(settings: ForestSettings) -> float | None:
        return _forest_auc(fold.fit(settings).forest, validation_df)

    aucs = dict(
        zip(candidates, map_concurrently(spark, evaluate_candidate, candidates))
    )
    best_params = min(
        aucs,
        key=lambda params: (-(aucs[params] or 0), params.num_trees, params.max_depth),
    )
    return create_literal_df(
        spark,
        [
            (
                params.num_trees,
                params.max_depth,
                *shared_stats,
                aucs[params],
                params == best_params,
            )
            for params in aucs
        ],
        "num_trees int, max_depth int, fit_rows bigint, validation_rows bigint, "
        "ratio_auc double, forest_auc double, is_best boolean",
    )


def eliminate_features(
    fold: Fold, step: int = 5, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Run recursive feature elimination, dropping the `step` least important until none remain.

    Importances come from the training set only; the held-out set is used only for evaluation.
    """
    fold.expect_several_fits()
    test_df = ensure_min_partitions(materialize(fold.encoded_held_out, "held-out"))
    test_row_count = fold.held_out.count()
    features, results = settings.features, []
    while features:
        forest = fold.fit(replace(settings, features=features)).forest
        auc = _forest_auc(forest, test_df)
        results.append(
            (len(results) + 1, len(features), ",".join(features), test_row_count, auc)
        )
        least_important = list(forest.ranked_importances())[-step:]
        features = tuple(name for name in features if name not in least_important)
    schema = "round_no int, feature_count int, features string, test_rows bigint, test_auc double"
    return create_literal_df(fold.history.sparkSession, results, schema)


def compute_permutation_importance(
    encoded_df: DataFrame, forest: Forest, seed: int = PERMUTATION_SEED
) -> DataFrame:
    """Compute the drop in AUC when each feature's values are randomly permuted across rows.

    All variants are scored in one pass. A row is not rescored if its permuted value is unchanged,
    which is common because many features have low cardinality.
    """
    features = forest.features
    row_count = encoded_df.count()
    scored_df = forest.score_swaps(
        with_permuted_features(encoded_df, features, row_count, seed), F.col("donor")
    )
    metrics_df = compute_score_metrics(
        to_label_counts(scored_df, PROBABILITY, "at"), ["at"]
    )

    aucs = dict(metrics_df.select("at", "auc").collect())
    importance_df = create_literal_df(
        encoded_df.sparkSession,
        [
            (name, position, row_count, aucs.get(0), aucs.get(position))
            for position, name in enumerate(features, 1)
        ],
        "feature string, feature_position int, test_rows bigint, "
        "baseline_auc double, shuffled_auc double",
    )
    return importance_df.withColumn(
        "auc_drop", F.col("baseline_auc") - F.col("shuffled_auc")
    )


def with_permuted_features(
    df: DataFrame, features: Sequence[str], row_count: int, seed: int = PERMUTATION_SEED
) -> DataFrame:
    """Add each row's feature array as `own`, and those arrays permuted across rows as `donor`.

    Rows are hashed into small, randomly ordered buckets (rings), and each takes the next row's
    features, wrapping around at the end. Any row can therefore receive any other's values without a
    global sort or join. Duplicate rows are numbered first so that each gets its own hash.
    """
    num_buckets = max(1, math.ceil(row_count / ROWS_PER_RING))
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, num_buckets // RINGS_PER_TASK
    )
    chunks_df = build_replication_chunks(
        df.groupBy(*df.columns).count(), F.col("count")
    ).drop("count")
    row_hash = F.xxhash64(F.lit(seed), *df.columns, "copy")
    hashed_df = explode_replication_chunks(
        chunks_df.repartition(num_partitions)
    ).withColumns(
        {
            "draw": row_hash,
            "ring": F.pmod(row_hash, F.lit(num_buckets)),
            "own": feature_array(features),
        }
    )
    partitioned_df = hashed_df.repartition(num_partitions, "ring")
    bucket_window = Window.partitionBy("ring").orderBy("draw")
    next_features = F.coalesce(
        F.lead("own").over(bucket_window), F.first("own").over(bucket_window)
    )
    return partitioned_df.withColumn("donor", next_features)


def _forest_auc(forest: Forest, encoded_df: DataFrame) -> float | None:
    return exact_auc(forest.score(encoded_df), PROBABILITY)
