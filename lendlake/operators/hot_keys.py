"""Detection and salting of hot keys: values too frequent for one shuffle partition."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.sizing import estimate_partitions, split, estimate_tasks

SALT = "_salt"
SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 4
# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 16


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample rows for partitioning decisions only; the sample never affects results."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def estimate_key_counts(df: DataFrame, *key: Column | str) -> DataFrame:
    """Estimate each key's row count (``size``) from a sample; rare keys may be missing."""
    sample_df = sample_rows(df.select(*key))
    return sample_df.groupBy(sample_df.columns).agg(
        (F.count("*") / SAMPLE_FRACTION).alias("size")
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a key's hot values, grouped by salt count. Falsy if there are none.

    A value is hot if it would fill over half a partition, and its salt count is proportional to its
    row count. The numbers of hashes and salts are therefore both bounded by the partition count.
    """

    key_types: dict[str, str]
    hashes_by_salts: dict[int, list[int]]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "HotKeys":
        """Detect hot values by sampling the key columns."""
        return cls.in_sample(sample_rows(df.select(*key)), key)[0]

    @classmethod
    def in_sample(cls, sample_df: DataFrame, *keys: Sequence[str]) -> list["HotKeys"]:
        """Detect the hot values of several keys in one pass over the output of ``sample_rows``."""
        hashes = F.posexplode(F.array(*(F.xxhash64(*key) for key in keys))).alias(
            "key", "hash"
        )
        num_tasks = round(estimate_tasks(sample_df) * SAMPLE_FRACTION * len(keys))
        counts_df = (
            split(sample_df.select(hashes), num_tasks, "key", "hash")
            .groupBy("key", "hash")
            .count()
        )
        num_partitions = estimate_partitions(sample_df)
        partition_size = counts_df.agg(F.sum("count")).scalar() / (
            len(keys) * num_partitions
        )
        hot_df = counts_df.filter(
            F.col("count") > F.greatest(partition_size / 2, F.lit(_MIN_SAMPLE_COUNT))
        )
        hot_hashes = [defaultdict(list) for _ in keys]
        for key, key_hash, fill_ratio in hot_df.withColumn(
            "count", F.col("count") / partition_size
        ).collect():
            hot_hashes[key][
                1 << int(fill_ratio * _SALTS_PER_PARTITION).bit_length()
            ].append(key_hash)
        return [
            cls(dict(sample_df.select(*key).dtypes), dict(by_salts))
            for key, by_salts in zip(keys, hot_hashes)
        ]

    def __bool__(self) -> bool:
        return bool(self.hashes_by_salts)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        return self._salts() > 1

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column to distribute hot keys. It is deterministic, so task retries are safe."""
        salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), self._salts())
        return df.withColumn(SALT, F.when(self.is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), self._salts() - 1)))

    def _salts(self) -> Column:
        key_cols = (
            F.col(name).try_cast(dtype) for name, dtype in self.key_types.items()
        )
        key_hash = F.xxhash64(*key_cols)
        num_salts = F.lit(1)
        for count, hashes in self.hashes_by_salts.items():
            num_salts = F.when(key_hash.isin(hashes), count).otherwise(num_salts)
        return num_salts
