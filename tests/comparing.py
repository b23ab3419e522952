"""Helpers for comparing query results with reference SQL and inspecting physical plans."""

import math
import re

import duckdb

from playledger.sources.feeds import SCHEMAS

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir, tables=SCHEMAS):
    """Open an in-process DuckDB connection with views over ``tables`` (the feeds by default) in ``data_dir``."""
    # Pushing a join filter below DISTINCT ON would change which row is selected.
    connection = duckdb.connect(config={"disabled_optimizers": "join_filter_pushdown"})
    for table in tables:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(df, sql, data_dir, tables=SCHEMAS):
    """Assert that ``df`` has the same schema and rows as the SQL result. Only doubles use a tolerance."""
    with connect_duckdb(data_dir, tables) as connection:
        actual, expected = connection.from_arrow(df.toArrow()), connection.sql(sql)
        schemas = [
            list(zip(relation.columns, map(str, relation.types)))
            for relation in (actual, expected)
        ]
        assert schemas[0] == schemas[1], f"columns {schemas[0]} should be {schemas[1]}"
        sort_columns = ", ".join(
            f'"{name}"' for name, data_type in schemas[0] if data_type != "DOUBLE"
        )
        actual, expected = (
            relation.order(sort_columns).fetchall() for relation in (actual, expected)
        )
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
