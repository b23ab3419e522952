"""Column statistics for reconciling one copy of a table with another."""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.numbers import zero_if_null
from playledger.operators.joins import union_all
from playledger.operators.sizing import is_small_input
from playledger.operators.skew import find_hot_keys

# Target number of distinct values per task.
VALUES_PER_TASK = 500_000


def profile_columns(
    tables: Mapping[str, DataFrame],
    table_column: str,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute each column's row, null and exact distinct counts and, for strings, total length in code points.

    Each table is unpivoted into cells, and identical cells are counted. A cell has one slot column per data type, which
    avoids casting every value to string. A zero-weight placeholder per column keeps empty tables in the result.

    Cells from low-cardinality columns and hot cells are pre-aggregated before the shuffle. The rest are first
    repartitioned according to their estimated cardinality, so that task memory does not grow with table or file size.
    """
    columns = [
        (table, name, data_type)
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]
    slot_types = dict.fromkeys(["string", *(data_type for *_, data_type in columns)])
    slot_cols = [f"slot_{index}" for index in range(len(slot_types))]
    cell_cols = ["position", *slot_cols]

    def unpivot_columns(
        selected_columns: Collection[tuple[str, str]],
    ) -> list[DataFrame]:
        stack_args = defaultdict(list)
        for position, (table, name, data_type) in enumerate(columns):
            if (table, name) in selected_columns:
                slot_exprs = (
                    (
                        f"`{name}`"
                        if slot_type == data_type
                        else f"cast(null as {slot_type})"
                    )
                    for slot_type in slot_types
                )
                stack_args[table].append(f"{position}, {', '.join(slot_exprs)}")
        return [
            tables[table].selectExpr(
                f"stack({len(args)}, {', '.join(args)}) as ({', '.join(cell_cols)})",
                "1 as weight",
            )
            for table, args in stack_args.items()
        ]

    def count_cells(cells_df: DataFrame) -> DataFrame:
        return cells_df.groupBy(*cell_cols).agg(F.sum("weight").alias("copies"))

    spark = next(iter(tables.values())).sparkSession
    high_cardinality = _find_high_cardinality_columns(tables, values_per_task)
    preagg_dfs = unpivot_columns(
        {(table, name) for table, name, _ in columns} - high_cardinality.keys()
    )
    placeholders_df = spark.range(0, len(columns), 1, 1).selectExpr(
        "cast(id as int) as position", "0 as weight"
    )
    repartitioned_counts = []
    if high_cardinality:
        high_cardinality_df = union_all(unpivot_columns(high_cardinality))
        if hot_cells := find_hot_keys(
            high_cardinality_df.select(F.struct(*cell_cols).alias("cell")), "cell"
        ).shares:
            is_hot = F.xxhash64(F.struct(*cell_cols)).isin(*hot_cells)
            preagg_dfs = [*preagg_dfs, high_cardinality_df.filter(is_hot)]
            high_cardinality_df = high_cardinality_df.filter(~is_hot)
        num_partitions = max(
            math.ceil(sum(high_cardinality.values()) / values_per_task),
            spark.sparkContext.defaultParallelism,
        )
        repartitioned_counts.append(
            count_cells(high_cardinality_df.repartition(num_partitions, *cell_cols))
        )
    padded_df = placeholders_df.withColumns(
        {
            slot: F.lit(None).cast(slot_type)
            for slot, slot_type in zip(slot_cols, slot_types)
        }
    )
    value_counts_df = union_all(
        [count_cells(union_all([padded_df, *preagg_dfs])), *repartitioned_counts]
    )

    is_null = F.expr(" and ".join(f"{slot} is null" for slot in slot_cols))
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(is_null, F.col("copies"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        zero_if_null(F.sum(F.length(slot_cols[0]) * F.col("copies"))).alias(
            "text_length"
        ),
    )
    table, name, data_type = (
        F.lit(list(field_values))[F.col("position")] for field_values in zip(*columns)
    )
    return stats_df.select(
        table.alias(table_column),
        name.alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        F.when(data_type == "string", F.col("text_length")).alias("text_length"),
    )


def _find_high_cardinality_columns(
    tables: Mapping[str, DataFrame], values_per_task: int
) -> dict[tuple[str, str], int]:
    """Return approximate distinct counts for the columns that exceed their share of ``values_per_task``.

    The estimates only affect partitioning, never results.
    """
    estimate_dfs = [
        df.select(
            F.lit(table),
            F.array(
                *(F.approx_count_distinct(f"`{name}`", 0.2) for name in df.columns)
            ),
        )
        for table, df in tables.items()
        if not is_small_input(df)
    ]
    estimates = (
        union_all(
            estimate_df.toDF("table", "counts") for estimate_df in estimate_dfs
        ).collect()
        if estimate_dfs
        else []
    )
    return {
        (table, name): count
        for table, counts in estimates
        for name, count in zip(tables[table].columns, counts)
        if count * len(counts) > values_per_task
    }
