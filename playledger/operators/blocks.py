"""Range-partition a column into blocks of similar size, so that one large group can be sorted in parallel.

The boundaries are sampled once and then fixed, which keeps every row in the same block when a task
is retried. They only affect load balancing: results are the same for any boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.sizing import get_shuffle_partitions

BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 20_000

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def sample_boundaries(
    df: DataFrame, value_col: str, row_count: float, sample_size: int | None = None
) -> list[str]:
    """Uniformly sample about ``sample_size`` of a column's ``row_count`` values and return the distinct ones as JSON."""
    sample_size = sample_size or min(
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_BOUNDARIES,
    )
    fraction = min(1.0, sample_size / max(row_count, 1))
    sample_df = (
        df.select(F.col(value_col).alias("cut"))
        .dropna()
        .sample(fraction=fraction, seed=0)
    )
    return sorted(
        {
            text
            for (text,) in sample_df.select(
                F.to_json(F.struct("cut"), _LOSSLESS_JSON_OPTIONS)
            ).collect()
        }
    )


def with_value_block(
    df: DataFrame, value_col: str, boundaries: Sequence[str]
) -> DataFrame:
    """Add ``value_block``, a block index that is non-decreasing in ``value_col``.

    Even blocks hold the range between two boundaries. Odd blocks hold a single value: a boundary, or null in block -1.
    """
    parsed = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"),
        f"array<struct<cut:{dict(df.dtypes)[value_col]}>>",
        _LOSSLESS_JSON_OPTIONS,
    )
    # Explode a one-element array so that the boundaries appear in the plan only once. As a plain column
    # they would be inlined into every projection below, making query planning very slow.
    df = df.select(
        "*",
        F.explode(F.array(F.sort_array(parsed["cut"]))).alias("_cuts"),
        F.lit(0).alias("_passed"),
    )
    # Binary search for the number of boundaries below the value. One projection per step keeps it in
    # whole-stage codegen, which a higher-order function over the array would not.
    for power in reversed(range(len(boundaries).bit_length())):
        exceeds_boundary = f"get(_cuts, _passed + {2**power - 1}) < `{value_col}`"
        df = df.withColumn(
            "_passed", F.expr(f"_passed + if({exceeds_boundary}, {2**power}, 0)")
        )
    block_index = F.expr(
        f"if(`{value_col}` is null, -1, 2 * _passed + int(get(_cuts, _passed) <=> `{value_col}`))"
    )
    return df.withColumn("value_block", block_index).drop("_cuts", "_passed")
