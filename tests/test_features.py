import hashlib
import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from kerbsight.functions.splits import DEFAULT_SPLIT, Split
from kerbsight.operators.cleaning import training_table
from kerbsight.operators.features import PERCENTILES
from kerbsight.operators.forecaster import Fold
from kerbsight.operators.profiles import (
    encode,
    with_calendar_and_label,
    occupancy_profile,
)
from kerbsight.plans import features
from kerbsight.schemas import FEATURES, LABEL, RATIO
from tests.builders import FRIDAY, SourceRows, count, sources
from tests.comparison import assert_same_rows


def labelled_counts(spark, observations):
    return with_calendar_and_label(
        sources(spark, SourceRows(observations)).observations
    )


def test_label_is_full_at_zero_availability_and_weeks_start_on_sunday(spark):
    sunday = datetime(2025, 3, 9, 2, 30)
    observations = [
        count(1, FRIDAY, 5, 5, 1),
        count(2, FRIDAY, 5, 0, 0),
        count(3, sunday, 0, 0, 0),
    ]
    labelled_df = labelled_counts(spark, observations).select(
        LABEL, "hour", "day_of_week", "month"
    )
    assert_same_rows(labelled_df, [(0, 8, 6, 7), (1, 8, 6, 7), (1, 2, 1, 3)])


def test_missing_profile_key_gets_default_ratio_and_fallback_flag(spark):
    free_spaces = {1: [0, 1, 0, 0], 2: [0, 1]}
    history = [
        count(segment, available=n)
        for segment in free_spaces
        for n in free_spaces[segment]
    ]
    profile_df = occupancy_profile(labelled_counts(spark, history))
    new_observations = [
        count(1, FRIDAY + timedelta(7)),
        count(1, FRIDAY + timedelta(1)),
        count(2),
        count(3),
    ]
    encoded_df = encode(labelled_counts(spark, new_observations), profile_df).select(
        "row_no", RATIO, "is_fallback"
    )
    assert_same_rows(
        encoded_df, [(0, 0.75, False), (1, 0.5, True), (2, 0.5, False), (3, 0.5, True)]
    )


def test_split_bucket_uses_md5_of_seed_segment_and_epoch_micros(spark):
    epoch = datetime(1970, 1, 1)
    keys = [(-5, -1), (0, 0), (2**40, 1741487400123456)]
    observations = [
        count(segment, epoch + timedelta(microseconds=micros))
        for segment, micros in keys
    ]
    buckets_df = sources(spark, SourceRows(observations)).observations.select(
        Split(seed=9).moment_bucket()
    )
    digests = (
        hashlib.md5(f"9|{segment}|{micros}".encode()).hexdigest()
        for segment, micros in keys
    )
    assert_same_rows(
        buckets_df, [(int(digest[:8], 16) % 10_000,) for digest in digests]
    )


def test_holdout_labels_do_not_leak_into_features(town, fold):
    masked_available = F.when(
        DEFAULT_SPLIT.is_training(), F.col("available")
    ).otherwise(0)
    modified_sources = town._replace(
        observations=town.observations.withColumn("available", masked_available)
    )
    encoded_df = Fold.by_hash(modified_sources).encoded_held_out
    assert_same_rows(encoded_df.drop(LABEL), fold.encoded_held_out.drop(LABEL))


def test_random_split_is_unbiased_complete_and_deterministic(
    spark, town, town_dir, configure
):
    split_df = features.split_random(spark, town_dir)
    rows = split_df.collect()
    assert_same_rows(split_df.drop("split_name"), training_table(town))
    monthly_groups = [
        [row for row in rows if row.observed_at.month == month] for month in range(1, 7)
    ]
    for group in (rows, [row for row in rows if row.available == 0], *monthly_groups):
        train_count = sum(row.split_name == "train" for row in group)
        assert abs(train_count - 0.8 * len(group)) <= 2 * math.sqrt(len(group))

    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.enabled", "false")
    assert_same_rows(features.split_random(spark, town_dir), rows)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    columns = features.encode_train(spark, data_dir).toArrow().to_pydict()
    sorted_values = {name: sorted(columns[name]) for name in FEATURES}
    quantiles = features.feature_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in quantiles} == set(product(FEATURES, PERCENTILES))
    for name, pct, value in quantiles:
        values = sorted_values[name]
        target_rank = len(values) * pct / 100
        tolerance = len(values) / 1000 + 1
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert (
            lower_rank < upper_rank
            and lower_rank <= target_rank + tolerance
            and upper_rank >= target_rank - tolerance
        )
