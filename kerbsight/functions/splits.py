"""Deterministic train/test splits based on hashes of row values.

`rand` and `randomSplit` depend on partitioning and row order, so a task retry or a different
cluster can assign a row to the other split. Hash-based assignment is stable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbsight.functions.clock import epoch_micros
from kerbsight.schemas import OBSERVED_AT, SEGMENT

NUM_BUCKETS = 10_000


@dataclass(frozen=True)
class Split:
    """Hashes rows into 10,000 buckets and assigns the first `train_share` of them to training."""

    train_share: float = 0.8
    seed: int = 42

    def moment_bucket(self) -> Column:
        """Bucket by segment and timestamp, so all variants of an observation share a split.

        Uses the MD5 of `seed|segment|microseconds`, which any engine can reproduce.
        """
        hash_key = F.concat_ws(
            "|", F.lit(self.seed), SEGMENT, epoch_micros(F.col(OBSERVED_AT))
        )
        leading_bits = F.conv(F.substring(F.md5(hash_key), 1, 8), 16, 10).cast("bigint")
        return (leading_bits % NUM_BUCKETS).cast("int")

    def row_bucket(self, columns: Sequence[str]) -> Column:
        """Bucket each distinct row independently by hashing `columns`."""
        return F.pmod(F.xxhash64(F.lit(self.seed), *columns), F.lit(NUM_BUCKETS)).cast(
            "int"
        )

    def is_training(self, bucket: Column | None = None) -> Column:
        """Check whether `bucket` (default: `moment_bucket()`) belongs to the training set."""
        bucket = self.moment_bucket() if bucket is None else bucket
        return bucket < round(self.train_share * NUM_BUCKETS)


DEFAULT_SPLIT = Split()


def split_name(is_training: Column) -> Column:
    """Return `train` for training rows and `test` otherwise."""
    return F.when(is_training, "train").otherwise("test")
