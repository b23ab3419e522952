"""Aggregates with subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_subtotals(
    df: DataFrame, levels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by every prefix of ``levels``. ``depth`` is the prefix length, and the remaining levels are null.

    Unlike ``rollup``, this returns a grand total even for empty input. It does so by adding one
    all-null placeholder row at depth 0, so count a specific column rather than ``*``.
    """
    depth = F.col("depth")
    exploded_df = df.withColumn(
        "depth", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(len(levels))))
    )
    masked_df = exploded_df.withColumns(
        {
            level: F.when(depth > index, F.col(level))
            for index, level in enumerate(levels)
        }
    )
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).toDF("depth")
    return (
        masked_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("depth", *levels)
        .agg(*aggregates)
    )
