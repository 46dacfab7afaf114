"""Joins that handle skewed keys.

Adaptive query execution splits a skewed join only if no upstream aggregate or downstream operator
relies on the join's partitioning. The joins here nearly always have one or the other, so they are
salted explicitly.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.frames import get_shuffle_partitions

KEY_SAMPLE_FRACTION = 0.001

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_ROWS_PER_SALT = 20_000

# Target hash table size per task when a lookup is too large to broadcast.
LOOKUP_BYTES_PER_TASK = 16 << 20

# Maximum Bloom filter size in 64-bit words, which take about 80 MB as a hash table.
FILTER_WORDS = 1 << 21
_MIN_FILTER_WORDS = 1 << 14
_KEYS_PER_FILTER_WORD = 4
_FILTER_BITS_PER_KEY = 4

# Maps the hash of each hot key to its number of salt buckets.
type HotKeys = Mapping[int, int]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_bytes: int | None = None,
    sized_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner or left join a large, possibly skewed table to a lookup with few rows per key.

    The lookup is broadcast if its estimated size is small enough. Otherwise, hot keys are salted
    and their lookup rows are replicated for each salt. Each task then holds only its partition of
    the lookup in memory and streams `rows` without sorting, regardless of their number.

    `row_bytes` gives the size of a lookup row with nested columns. `sized_like` is a cheaper table
    to estimate the size from, and must be no smaller than `lookup`. Pass precomputed hot keys as
    `hot` to skip the scan of `rows` that detects them.
    """
    lookup_bytes = _estimate_size_bytes(
        lookup if sized_like is None else sized_like, row_bytes
    )
    if lookup_bytes <= _broadcast_threshold_bytes(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot = find_hot_keys(rows, keys)[0] if hot is None else hot
    rows, lookup, salt_cols = _with_salts(rows, lookup, keys, hot)
    return _shuffle_join(rows, lookup, [*keys, *salt_cols], how, lookup_bytes).drop(
        *salt_cols
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join after salting each side's hot keys and replicating the other side's matching rows.

    `right_hot_keys` is only valid for inner joins.
    """
    left, right, salt_cols = _with_salts(
        left, right, keys, left_hot_keys, right_hot_keys
    )
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def _shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, lookup_bytes: float
) -> DataFrame:
    """Use a shuffle hash join if its hash tables can be kept small.

    Hash tables cannot spill to disk, so fall back to Spark's sort-merge join otherwise.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_partitions = lookup_bytes / LOOKUP_BYTES_PER_TASK
    if min_partitions > min(cores, get_shuffle_partitions(spark)):
        # Spark cannot reuse the partitioning if it has to cast or normalize the join keys.
        key_types = rows.select(keys).dtypes
        has_floats = any(dtype in ("float", "double") for _, dtype in key_types)
        if (
            math.isinf(min_partitions)
            or has_floats
            or key_types != lookup.select(keys).dtypes
        ):
            return rows.join(lookup, keys, how)
        num_partitions = cores * math.ceil(min_partitions / cores)
        rows = rows.repartition(num_partitions, *keys)
        lookup = lookup.repartition(num_partitions, *keys)
    return rows.join(lookup.hint("shuffle_hash"), keys, how)


def _with_salts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    key_hash = _key_hash(keys, typed_like=left)

    def add_salt(
        df: DataFrame, hot: HotKeys, salt_col: str, is_skewed_side: bool
    ) -> DataFrame:
        entries = F.explode(F.from_json(F.lit(json.dumps(hot)), "map<string, int>"))
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        hot_keys_df = single_row_df.select(entries.alias("_key", "_salts"))
        joined_df = df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_key").cast("long"), "left"
        )
        num_salts = F.coalesce("_salts", F.lit(1))
        # A retried task sees the same rows under the same partition ID, so unlike `rand` this salt
        # is safe under executor loss, and unlike a row hash it also spreads exact duplicates.
        salt = F.spark_partition_id() % num_salts
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        return joined_df.select(
            *df.columns, (salt if is_skewed_side else all_salts).alias(salt_col)
        )

    salt_cols = []
    for salt_col, hot, is_left_skewed in (
        ("_salt", left_hot_keys, True),
        ("_right_salt", right_hot_keys, False),
    ):
        if hot:
            left = add_salt(left, hot, salt_col, is_left_skewed)
            right = add_salt(right, hot, salt_col, not is_left_skewed)
            salt_cols.append(salt_col)
    return left, right, salt_cols


def find_hot_keys(rows: DataFrame, *key_lists: Sequence[str]) -> list[HotKeys]:
    """For each list of key columns, find the keys with more rows than half an average partition.

    This bounds the result to two keys per partition. All keys are detected from a single sample,
    which affects only the partitioning of a join and never its result.
    """
    return estimate_count_and_hot_keys(rows, *key_lists)[1]


def estimate_count_and_hot_keys(
    rows: DataFrame, *key_lists: Sequence[str]
) -> tuple[int, list[HotKeys]]:
    """Estimate the row count (0 for small inputs) and the `find_hot_keys` result in one pass."""
    max_salts = 2 * get_shuffle_partitions(rows.sparkSession)
    min_sample_count = MIN_ROWS_PER_SALT * KEY_SAMPLE_FRACTION
    # Add a constant key to every row so the same aggregation also yields the total count.
    hashes = F.array(*(F.xxhash64(*keys) for keys in key_lists), F.lit(0))
    counts = rows.sample(KEY_SAMPLE_FRACTION, seed=0).select(F.posexplode(hashes))
    counts = (
        counts.groupBy("pos", "col").count().filter(F.col("count") > min_sample_count)
    )
    top_counts = (
        counts.orderBy(F.desc("count")).limit(max_salts * len(key_lists) + 1).collect()
    )
    hot_keys = [{} for _ in key_lists]
    for index, key_hash, count in top_counts:
        num_salts = math.ceil(
            count / max(top_counts[0]["count"] / max_salts, min_sample_count)
        )
        if index < len(hot_keys) and num_salts > 1:
            hot_keys[index][key_hash] = num_salts
    return (
        round(top_counts[0]["count"] / KEY_SAMPLE_FRACTION) if top_counts else 0
    ), hot_keys


def filter_by_keys(
    stored_df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join `stored_df` to `wanted`, prefiltering so that few unmatched rows are shuffled.

    `wanted` should be materialized, since it is read several times. Its size is estimated before
    broadcasting because it can be many times larger in memory than on disk.
    """
    candidates = possible_matches(stored_df, wanted, keys)
    wanted = wanted.select(*keys)
    strategy = "broadcast" if fits_broadcast(wanted) else "merge"
    return candidates.join(wanted.hint(strategy), list(keys), "left_semi")


def possible_matches(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in `wanted`, plus false positives, without shuffling `rows`.

    Uses a blocked Bloom filter with 16 bits per key, capped at `FILTER_WORDS` words. The false
    positive rate is under 1% for up to 10 million keys and rises beyond that.
    """
    key_hash = _key_hash(keys, typed_like=rows)
    num_words = min(
        FILTER_WORDS, max(_MIN_FILTER_WORDS, wanted.count() // _KEYS_PER_FILTER_WORD)
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _FILTER_BITS_PER_KEY) % num_words
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63)
        for n in range(_FILTER_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    masks = (
        F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    return rows.join(F.broadcast(bloom_filter), might_match, "left_semi")


def fits_broadcast(df: DataFrame, row_bytes: int | None = None) -> bool:
    """Measure `table`, and tell whether it is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = _broadcast_threshold_bytes(df.sparkSession)
    return threshold > 0 and _estimate_size_bytes(df, row_bytes) <= threshold


def _estimate_size_bytes(df: DataFrame, row_bytes: int | None) -> float:
    """Estimate the size in bytes, or return infinity for nested columns without `row_bytes`."""
    if not row_bytes and any("<" in dtype for _, dtype in df.dtypes):
        return math.inf
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    size = F.lit(row_bytes or 8 * (len(df.columns) + 1)).cast("long")
    size = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols),
        size,
    )
    return df.agg(F.sum(size)).first()[0] or 0


def _key_hash(keys: Sequence[str], typed_like: DataFrame) -> Column:
    return F.xxhash64(
        *(F.col(key).cast(typed_like.schema[key].dataType) for key in keys)
    )


def _broadcast_threshold_bytes(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
