"""Pre-build schema validation and profiling of feed deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.joins import union_all
from playledger.operators.profile import profile_columns
from playledger.sources.feeds import conform, build_cast_expressions, get_declared_types

_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")
_VERDICT_SCHEMA = "id string, feed string, delivery string, column_name string, problem string, accepted boolean"


def inspect_deliveries(
    spark: SparkSession, deliveries: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Validate ``deliveries``, keyed by feed and delivery name, and return one row per declared column of each.

    ``problem`` is ``missing``, ``unconvertible`` or null. A delivery with no problems is ``accepted``. The conformed
    data type and the row, null and distinct counts are reported only for accepted deliveries.
    """
    unconvertible_columns = _find_unconvertible_columns(deliveries)
    results, conformed_dfs = [], {}
    for index, ((feed, delivery), df) in enumerate(deliveries.items()):
        problems = {
            name: "missing"
            for name, sql in build_cast_expressions(df, feed).items()
            if sql is None
        }
        problems |= dict.fromkeys(unconvertible_columns[index], "unconvertible")
        if not problems:
            conformed_dfs[str(index)] = conform(df, feed)
        types = {} if problems else dict(conformed_dfs[str(index)].dtypes)
        for name in get_declared_types(feed):
            results.append(
                (
                    str(index),
                    feed,
                    delivery,
                    name,
                    problems.get(name),
                    not problems,
                    types.get(name),
                )
            )
    report_df = spark.createDataFrame(results, f"{_VERDICT_SCHEMA}, data_type string")
    if not conformed_dfs:
        return report_df.selectExpr(
            "* except (id)", *(f"bigint(null) as {name}" for name in _COUNT_COLUMNS)
        )
    profile_df = profile_columns(conformed_dfs, "id").select(
        "id", "column_name", *_COUNT_COLUMNS
    )
    return report_df.join(profile_df, ["id", "column_name"], "left").select(
        *report_df.columns[1:], *_COUNT_COLUMNS
    )


def _find_unconvertible_columns(
    deliveries: Mapping[tuple[str, str], DataFrame],
) -> dict[int, list[str]]:
    """Map each delivery's index to its columns with values that cannot be cast. All are scanned in a single job."""
    result_dfs = []
    for index, ((feed, _), df) in enumerate(deliveries.items()):
        cast_checks = (
            f"if(any({name} is not null and {sql} is null), '{name}', null)"
            for name, sql in build_cast_expressions(df, feed).items()
            if sql not in (None, name)
        )
        failed_columns_sql = f"array_compact(array({', '.join(['string(null)', *cast_checks])})) as failed"
        result_dfs.append(
            df.groupBy().agg(F.lit(index).alias("number"), F.expr(failed_columns_sql))
        )
    return dict(union_all(result_dfs).collect())
