"""Compute named metrics for a single query or for all time grains at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import GRAINS, period_start
from playledger.metrics.definitions import (
    DATE_COLUMNS,
    DistinctPlayers,
    Sum,
    aggregate,
    final_value,
    get_base_measures,
)
from playledger.operators.joins import join_aggregates


def compute_metrics(
    facts: Mapping[str, DataFrame],
    metrics: Sequence[str],
    grain: str | None = None,
    by: Sequence[str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Return one column per metric, grouped by ``period_start`` at ``grain`` and the columns in ``by``.

    ``facts`` maps names to fact tables. Only the tables the metrics need are read, and each is
    filtered by ``where`` and aggregated separately. A group is included if any of them has rows for
    it, and a metric is null if a fact table it depends on has no rows for that group.
    """
    measures = get_base_measures(metrics)
    keys = ["period_start", *by] if grain else list(by)
    aggregated_dfs = []
    for fact in dict.fromkeys(measure.fact for measure in measures.values()):
        fact_df = facts[fact]
        if missing_columns := [name for name in by if name not in fact_df.columns]:
            raise ValueError(
                f"{fact} cannot be grouped by {', '.join(missing_columns)}"
            )
        if where is not None:
            fact_df = fact_df.filter(where)
        if grain:
            fact_df = fact_df.withColumn(
                "period_start", period_start(DATE_COLUMNS[fact], grain)
            )
        agg_exprs = (
            aggregate(measure).alias(name)
            for name, measure in measures.items()
            if measure.fact == fact
        )
        aggregated_dfs.append(fact_df.groupBy(*keys).agg(*agg_exprs))
    combined_df = (
        aggregated_dfs[0]
        if len(aggregated_dfs) == 1
        else join_aggregates(keys, *aggregated_dfs)
    )
    return combined_df.select(*keys, *map(final_value, metrics))


def compute_metrics_at_all_grains(
    fact_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compute one fact table's metrics by day, week, month, quarter and year, per title and in total.

    Totals across all titles have a null ``title_id``. Exact distinct counts over these ten grouping
    sets would normally expand every row ten times. Instead, each of a player's active days counts as
    their first in a period if their previous active day falls before the period's start. A player
    has exactly one first day per active period, so these counts are additive and all ten grouping
    sets can be rolled up from a table with one row per title and day.
    """
    measures = get_base_measures(metrics)
    facts = {measure.fact for measure in measures.values()}
    if len(facts) > 1:
        raise ValueError("metrics at every grain must all come from one fact table")
    sum_measures = {
        name: measure for name, measure in measures.items() if isinstance(measure, Sum)
    }
    conditions = list(
        dict.fromkeys(
            m.condition for m in measures.values() if isinstance(m, DistinctPlayers)
        )
    )

    player_days_df = fact_df.groupBy(
        "player_id", "title_id", F.col(DATE_COLUMNS[facts.pop()]).alias("day")
    ).agg(
        *(aggregate(measure).alias(name) for name, measure in sum_measures.items()),
        *(
            F.expr(f"max({condition}) as met_{index}")
            for index, condition in enumerate(conditions)
        ),
    )
    for scope, keys in (
        ("studio", ["player_id"]),
        ("title", ["player_id", "title_id"]),
    ):
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("day", "title_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        player_days_df = player_days_df.withColumns(
            {
                f"previous_{scope}_{index}": F.expr(
                    f"max(if(met_{index}, day, null))"
                ).over(preceding_window)
                for index in range(len(conditions))
            }
        )

    grouping_sets = [
        (grain, scope) for grain in GRAINS for scope in ("title", "studio")
    ]
    first_activity_counts = [
        F.expr(
            f"count_if(met_{index} and coalesce(previous_{scope}_{index} < {grain}_start, true))"
            f" as opened_{grain}_{scope}_{index}"
        )
        for grain, scope in grouping_sets
        for index in range(len(conditions))
    ]
    period_starts = {f"{grain}_start": period_start("day", grain) for grain in GRAINS}
    sum_exprs = [
        F.sum(name).cast(measure.data_type).alias(name)
        for name, measure in sum_measures.items()
    ]
    title_days_df = (
        player_days_df.withColumns(period_starts)
        .groupBy("title_id", *period_starts)
        .agg(*sum_exprs, *first_activity_counts)
    )

    condition_indices = {
        name: conditions.index(m.condition)
        for name, m in measures.items()
        if isinstance(m, DistinctPlayers)
    }
    stack_args = []
    for grain, scope in grouping_sets:
        stack_args += [
            f"'{grain}'",
            f"{grain}_start",
            "title_id" if scope == "title" else "null",
        ]
        stack_args += [
            f"opened_{grain}_{scope}_{index}" for index in condition_indices.values()
        ]
    keys = ["grain", "period_start", "title_id"]
    return (
        title_days_df.selectExpr(
            *sum_measures,
            f"stack({len(grouping_sets)}, {', '.join(stack_args)}) as ({', '.join([*keys, *condition_indices])})",
        )
        .groupBy(*keys)
        .agg(*sum_exprs, *(F.sum(name).alias(name) for name in condition_indices))
        .select(*keys, *map(final_value, metrics))
    )
