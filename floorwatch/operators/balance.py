"""Repartitioning, broadcast and key salting helpers that balance work across tasks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.sources.scratch import materialize

SHARD = "_shard"
ROWS_PER_SHARD = 200_000
SMALLEST_SHARD = 10_000
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    A streaming DataFrame has no partition count, so pass a comparable batch scan as `like`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(parallelism) if num_partitions < parallelism else df


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count that uses every core and averages at most `ROWS_PER_TASK` rows each."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a narrow lookup table is small enough to broadcast. Triggers a count."""
    return lookup_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small; otherwise joins shuffle and AQE handles skew."""
    return F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


class Shards:
    """Salts skewed keys so that each (key, `SHARD`) has at most about `ROWS_PER_SHARD` rows.

    The shard count is chosen per key; non-skewed keys get one shard and need no replication. The
    shard size is reduced when necessary to use every core.
    """

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.columns = [key, SHARD]
        key_counts = df.groupBy(key).count()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        target_size = key_counts.agg(F.sum("count") / (2 * parallelism)).scalar()
        shard_size = F.least(
            F.greatest(target_size, F.lit(SMALLEST_SHARD)), F.lit(ROWS_PER_SHARD)
        )
        shard_counts = key_counts.select(
            key, F.ceil(F.col("count") / shard_size).alias("_shards")
        )
        self._busy = broadcast_if_small(
            materialize(shard_counts.filter("_shards > 1"), "shards")
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's shards by hashing all of its columns."""
        shard = F.pmod(F.xxhash64(*df.columns), F.coalesce("_shards", F.lit(1)))
        return df.join(self._busy, self.key, "left").select(
            *df.columns, shard.alias(SHARD)
        )

    def replicate(self, facts: DataFrame) -> DataFrame:
        """Replicate each row of the lookup table `facts` across all shards of its key."""
        shard = F.explode(F.sequence(F.lit(0), F.coalesce("_shards", F.lit(1)) - 1))
        return facts.join(self._busy, self.key, "left").select(
            *facts.columns, shard.alias(SHARD)
        )

    def join(self, df: DataFrame, facts: DataFrame) -> DataFrame:
        """Inner join `df` to the lookup table `facts` on the salted key, keeping `SHARD`."""
        return self.assign(df).join(self.replicate(facts), self.columns)
