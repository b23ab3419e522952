"""Exact ranks and percentiles without sorting a whole group in one task.

A plain ``rank()`` window sends each group to a single task, and a global one sends the whole table.
Here the values are range-partitioned at sampled boundaries into blocks of similar size. A row's position
is the number of rows in lower blocks, taken from a small aggregate, plus its position within its block.
Each boundary value has its own block, and any very frequent value will be a boundary. All rows in such
a block are tied and need no sorting, so they are salted across all tasks. Sampling only affects load
balancing: every row is ranked, and the result is the same for any boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.numbers import zero_if_null, rounded_ratio
from playledger.operators.blocks import sample_boundaries, with_value_block
from playledger.operators.joins import join_null_safe
from playledger.operators.sizing import get_broadcast_threshold
from playledger.operators.skew import get_salt_count

BYTES_PER_BLOCK_COUNT = 64


def with_rank_counts(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    overall: bool = False,
    values_from: DataFrame | None = None,
) -> DataFrame:
    """Add counts that rank each row by ``value_col`` within its group. Nulls tie for lowest; null groups are included.

    Adds ``rows_below`` and ``rows_above``, both excluding ties, and ``group_rows``. With ``overall``,
    also adds ``all_rows_below`` and ``all_rows``, computed across groups. ``values_from`` is an optional
    cheaper DataFrame with the same groups and similar values, used to sample boundaries.
    """
    spark = df.sparkSession
    source_df = df if values_from is None else values_from
    row_count, group_count = (
        source_df.groupBy(*group_cols)
        .count()
        .agg(zero_if_null(F.sum("count")), F.count("*"))
        .first()
    )
    boundaries = sample_boundaries(source_df, value_col, row_count)
    blocked_df = with_value_block(df, value_col, boundaries)

    counts_df = blocked_df.groupBy(*group_cols, "value_block").agg(
        F.count("*").alias("_block_rows")
    )
    offsets_df = _with_block_offsets(counts_df, group_cols, "rows_below", "group_rows")
    if overall:
        overall_df = counts_df.groupBy("value_block").agg(
            F.sum("_block_rows").alias("_block_rows")
        )
        overall_df = _with_block_offsets(
            overall_df, [], "all_rows_below", "all_rows"
        ).drop("_block_rows")
        offsets_df = offsets_df.join(overall_df, "value_block", "left")
    if min(
        row_count, group_count * (2 * len(boundaries) + 4)
    ) * BYTES_PER_BLOCK_COUNT <= get_broadcast_threshold(spark):
        offsets_df = F.broadcast(offsets_df)

    is_tie = F.col("value_block") % 2 != 0
    salt = F.when(
        is_tie, F.pmod(F.xxhash64(*df.columns), F.lit(get_salt_count(spark)))
    ).otherwise(0)
    block_window = Window.partitionBy("value_block", "_lane").orderBy(value_col)
    group_window = Window.partitionBy("value_block", "_lane", *group_cols).orderBy(
        value_col
    )
    ranked_df = blocked_df.withColumn("_lane", salt)
    if overall:
        ranked_df = ranked_df.withColumn("_all_below", F.rank().over(block_window) - 1)
    ranked_df = ranked_df.withColumns(
        {
            "_below": F.rank().over(group_window) - 1,
            "_not_above": F.count("*").over(group_window),
        }
    )

    rows_at_or_below = F.when(is_tie, F.col("_block_rows")).otherwise(
        F.col("_not_above")
    )
    rank_counts = {
        "rows_below": F.col("rows_below") + F.col("_below"),
        "rows_above": F.col("group_rows") - F.col("rows_below") - rows_at_or_below,
    }
    if overall:
        rank_counts["all_rows_below"] = F.col("all_rows_below") + F.col("_all_below")
    return (
        join_null_safe(ranked_df, offsets_df, [*group_cols, "value_block"], "left")
        .withColumns(rank_counts)
        .drop(
            "value_block", "_lane", "_block_rows", "_below", "_not_above", "_all_below"
        )
    )


def _with_block_offsets(
    counts_df: DataFrame, group_cols: Sequence[str], offset_col: str, total_col: str
) -> DataFrame:
    """Add the row counts of all lower blocks and of the whole group. The windows only process one row per block."""
    group_window = Window.partitionBy(*group_cols)
    running_total = F.sum("_block_rows").over(group_window.orderBy("value_block"))
    return counts_df.withColumns(
        {
            offset_col: running_total - F.col("_block_rows"),
            total_col: F.sum("_block_rows").over(group_window),
        }
    )


def percent_rank(rows_below_col: str, total_col: str) -> Column:
    """Return the fraction of other rows with a lower value, rounded to four decimals; 0 for a single-row group."""
    return rounded_ratio(
        rows_below_col, F.greatest(F.col(total_col) - 1, F.lit(1)), scale=4, precision=6
    )


def filter_top_ranks(
    df: DataFrame, group_col: str, value_col: str, max_rank: int
) -> DataFrame:
    """Return the rows whose ``rank`` by descending ``value_col`` is at most ``max_rank``, including ties.

    Only a group's top few distinct values are shuffled to one task, however many rows share them.
    Rows with a null group or value are not ranked.
    """
    desc_window = Window.partitionBy(group_col).orderBy(F.desc(value_col))
    ranks_df = (
        df.groupBy(group_col, value_col)
        .count()
        .withColumn("place", F.row_number().over(desc_window))
        .filter(F.col("place") <= max_rank)
        .select(
            group_col,
            value_col,
            (F.sum("count").over(desc_window) - F.col("count") + 1).alias("rank"),
        )
    )
    return df.join(ranks_df.filter(F.col("rank") <= max_rank), [group_col, value_col])
