"""Detect hot keys that are too large for one task. Detection only affects partitioning, never results."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.sizing import get_shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01


class HotKeys(NamedTuple):
    """Each hot key's share of all rows, keyed by its ``xxhash64``, and the hot keys' estimated total row count."""

    shares: dict[int, float]
    estimated_rows: float


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the values of ``key``, including null, that would each fill more than half a shuffle partition.

    The result is bounded: the number of hot keys is at most twice the number of partitions.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    sample_df = df.select(F.xxhash64(key).alias("hash")).sample(
        fraction=HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    top_counts = dict(
        sample_df.rollup("hash").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    sample_size = top_counts.pop(None, 0)
    hot_counts = {
        key_hash: count
        for key_hash, count in top_counts.items()
        if count * max_hot_keys > sample_size
    }
    return HotKeys(
        {key_hash: count / sample_size for key_hash, count in hot_counts.items()},
        sum(hot_counts.values()) / HOT_KEY_SAMPLE_FRACTION,
    )


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salts to use for a key that accounts for all rows.

    Salts are hashed to partitions, so many salts per partition are needed to balance the load.
    """
    return 64 * get_shuffle_partitions(spark)
