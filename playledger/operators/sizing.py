"""Size estimates for choosing between physical execution strategies. They never affect results."""

import math

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.folders import materialize

# Target minimum and maximum compressed input size per task.
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 32 << 20
# Maximum compressed input size per task for the build side of a hash join, which cannot spill.
LARGEST_HASHED_BYTES = 4 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. It is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for cases that AQE cannot adjust: cached DataFrames and streaming state."""
    input_bytes = get_input_bytes(df)
    spark = df.sparkSession
    parallelism = min(
        math.ceil(input_bytes / MIN_TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    return min(
        max(1, parallelism, math.ceil(input_bytes / MAX_TASK_BYTES)),
        get_shuffle_partitions(spark),
    )


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Return whether ``df`` is within the broadcast threshold when each row is replicated ``copies`` times."""
    return estimate_size_bytes(df) * copies <= get_broadcast_threshold(df.sparkSession)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each partition of ``df`` fits in a task's hash table, assuming evenly distributed keys."""
    return estimate_size_bytes(df) <= LARGEST_HASHED_BYTES * get_shuffle_partitions(
        df.sparkSession
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is within the broadcast threshold, so not worth splitting or materializing."""
    return get_input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that is reused or needs accurate size statistics, unless its input is small."""
    return df if is_small_input(df) else materialize(df, label)
