"""Assign sequential IDs to the rows of a large table without a single-partition sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.sizing import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 8


def with_sequential_ids(df: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Add a gapless ``number`` column starting at ``after + 1``. ``key`` must be unique.

    Rows are numbered within hash buckets of their key, and only the bucket counts are summed in a single
    partition. The result does not depend on input order, so a retried task assigns the same IDs.
    """
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn("_lane", F.pmod(F.xxhash64(key), F.lit(num_buckets)))
    preceding_count = F.sum("count").over(Window.orderBy("_lane")) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("_lane")
        .count()
        .select("_lane", (after + preceding_count).alias("_offset"))
    )
    sequential_id = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_lane").orderBy(key)
    )
    return bucketed_df.join(offsets_df, "_lane").select(
        *df.columns, sequential_id.alias("number")
    )
