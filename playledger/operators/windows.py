"""Per-key window operations that avoid sending all rows of a hot key to one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName
from playledger.functions.numbers import zero_if_null
from playledger.operators.blocks import sample_boundaries, with_value_block
from playledger.operators.joins import join_null_safe
from playledger.operators.sizing import is_small_input, get_shuffle_partitions
from playledger.operators.skew import find_hot_keys

_HEATS_MERGED = 256


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by ``order``.

    Spark applies the window group limit both before and after the shuffle, so a key shuffles at most
    one row per input partition, however many duplicates it has.
    """
    # Sort by a hash first, because IDs tend to share the leading bytes that Spark uses as its sort prefix.
    row_number = F.row_number().over(
        Window.partitionBy("_key_hash", *keys).orderBy(*order)
    )
    numbered_df = df.withColumn("_key_hash", F.hash(*keys)).withColumn(
        "_position", row_number
    )
    return numbered_df.filter("_position = 1").drop("_key_hash", "_position")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank``. ``order`` must be unique within each key.

    Spark only pushes small limits below a shuffle, so this uses a tree reduction: it takes the top rows in each
    hash bucket of a key, then reduces the bucket count by a factor of ``_HEATS_MERGED`` until one bucket is left.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    row_hash = F.xxhash64(*df.columns)
    while num_buckets > 1:
        bucket_rank = F.row_number().over(
            Window.partitionBy(*keys, F.pmod(row_hash, F.lit(num_buckets))).orderBy(
                *order
            )
        )
        df = df.withColumn("rank", bucket_rank).filter(F.col("rank") <= limit)
        num_buckets = math.ceil(num_buckets / _HEATS_MERGED)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def period_delta(value_col: str, keys: Sequence[str], period_col: str) -> Column:
    """Return the change in ``value_col`` since the key's previous period; null for the first period."""
    return F.col(value_col) - F.lag(value_col).over(
        Window.partitionBy(*keys).orderBy(period_col)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add running sums (0 if none) and maxima (null if none) over the preceding rows with the same key.

    ``order`` must be unique within each key. All rows contribute to the aggregates, but only those
    that satisfy ``keep`` are returned.

    Non-skewed keys use a plain window. Where the first key column is hot, rows are range-partitioned
    into blocks by ``order`` and each block is sorted independently. The totals of preceding blocks are
    then joined in, so the only window over an entire hot key processes one row per block.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregations = {name: (F.sum, value) for name, value in sums.items()}
    aggregations |= {name: (F.max, value) for name, value in maxima.items()}

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = _preceding_rows_window(partition_cols, order)
        input_df = input_df.withColumns(
            {
                name: agg_fn(value).over(window)
                for name, (agg_fn, value) in aggregations.items()
            }
        )
        return (input_df if keep is None else input_df.filter(keep)).withColumns(
            {name: zero_if_null(name) for name in sums}
        )

    if is_small_input(df) or not (hot_keys := find_hot_keys(df, keys[0])).shares:
        return apply_window(df, keys)

    is_hot = F.xxhash64(keys[0]).isin(*hot_keys.shares)
    sort_key = F.when(is_hot, F.struct(*order))
    boundaries = sample_boundaries(
        df.withColumn("_position", sort_key), "_position", hot_keys.estimated_rows
    )
    blocked_df = with_value_block(
        df.withColumn("_position", sort_key), "_position", boundaries
    ).drop("_position")
    block_keys = [*keys, "value_block"]
    preceding_blocks = _preceding_rows_window(keys, ["value_block"])
    preceding_totals_df = (
        blocked_df.filter(is_hot)
        .groupBy(*block_keys)
        .agg(
            *(
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in aggregations.items()
            )
        )
        .select(
            *block_keys,
            *(
                agg_fn(name).over(preceding_blocks).alias(f"_in_{name}")
                for name, (agg_fn, _) in aggregations.items()
            ),
        )
    )
    combined_exprs = {name: F.col(name) + zero_if_null(f"_in_{name}") for name in sums}
    combined_exprs |= {name: F.greatest(name, f"_in_{name}") for name in maxima}
    return (
        join_null_safe(
            apply_window(blocked_df, block_keys),
            preceding_totals_df,
            block_keys,
            "left",
        )
        .withColumns(combined_exprs)
        .drop("value_block", *(f"_in_{name}" for name in aggregations))
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
