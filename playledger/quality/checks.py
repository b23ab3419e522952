"""Column check definitions, and a runner that batches them into one scan per table and one shuffle."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.text import sql_literal
from playledger.operators.joins import union_all
from playledger.operators.repeats import find_duplicate_candidates
from playledger.operators.sizing import is_small_input

Tables = Mapping[str, DataFrame]

# These kinds count failing rows. The others count distinct failing values.
_ROW_COUNTED_CHECK_KINDS = ("not_null", "relationship")


@dataclass(frozen=True)
class Check:
    """A data quality check on a table. Nulls pass, except in ``not_null`` checks and composite keys.

    ``where`` is a SQL predicate that filters the checked table. It does not apply to the parent table.
    """

    kind: str
    table: str
    columns: tuple[str, ...]
    allowed: tuple = ()
    parent: tuple[str, str] | None = None
    where: str = "true"

    @property
    def tables(self) -> set[str]:
        """The names of the tables that this check reads."""
        return {self.table, self.parent[0]} if self.parent else {self.table}

    def only_where(self, condition: str) -> "Check":
        return replace(self, where=condition)

    def offending_rows(self, tables: Tables) -> DataFrame:
        """Return the rows that fail this check or, for a key check, the duplicate keys and their counts."""
        df = tables[self.table].filter(self.where)
        column = F.col(self.columns[0])
        if self.kind == "not_null":
            return df.filter(column.isNull())
        if self.kind == "accepted_values":
            return df.filter(~column.isin(*self.allowed))
        if self.kind == "relationship":
            parent_table, parent_key = self.parent
            parent_df = tables[parent_table].select(
                F.col(parent_key).alias("_parent_key")
            )
            return df.filter(column.isNotNull()).join(
                parent_df, column == F.col("_parent_key"), "left_anti"
            )
        keyed_df = df.filter(column.isNotNull()) if len(self.columns) == 1 else df
        return (
            keyed_df.groupBy(*self.columns)
            .agg(F.count("*").alias("n_records"))
            .filter("n_records > 1")
        )


def not_null(table: str, *columns: str) -> list[Check]:
    return [Check("not_null", table, (column,)) for column in columns]


def unique(table: str, *columns: str) -> Check:
    return Check("unique", table, columns)


def grain(table: str, *columns: str) -> Check:
    """Declare that a report has one row per combination of ``columns``."""
    return Check("grain", table, columns)


def accepted_values(table: str, column: str, allowed: tuple) -> Check:
    return Check("accepted_values", table, (column,), allowed=allowed)


def relationship(table: str, column: str, parent: str, key: str | None = None) -> Check:
    """Declare that every value of ``column`` exists in the parent table's ``key``, which need not be unique."""
    return Check("relationship", table, (column,), parent=(parent, key or column))


def failure_candidate_condition(check: Check) -> str:
    """Return a SQL predicate that matches the rows that could fail ``check``."""
    column = f"`{check.columns[0]}`"
    if check.kind == "not_null":
        return f"{column} is null"
    if check.kind == "accepted_values":
        return f"{column} not in ({', '.join(map(sql_literal, check.allowed))})"
    return f"{column} is not null" if len(check.columns) == 1 else "true"


def _faults(tables: Tables, checks: Sequence[Check], stored: bool = False) -> DataFrame:
    """Return the failing values per ``check_number``, as strings in ``value_1``, ``value_2``, ..., with ``n_records``.

    Each row is unpivoted into one entry per check it could fail, and each parent row into one entry per
    check that references it. Grouping by check and value then finds both duplicates and orphans. Partial
    aggregation runs before the shuffle, so a heavily skewed value costs no more than any other.
    If ``stored`` is set, key checks on large tables only emit keys with a duplicate hash, to keep the aggregate small.
    """
    value_columns = [
        f"value_{index + 1}"
        for index in range(max(len(check.columns) for check in checks))
    ]
    key_check_indices = [
        index for index, check in enumerate(checks) if check.kind in ("unique", "grain")
    ]
    sources: dict[str | int, DataFrame] = dict(tables)
    stack_entries = defaultdict(list)

    def add_entry(
        source: str | int,
        condition: str,
        index: int,
        is_parent: bool,
        columns: Sequence[str],
    ) -> None:
        value_exprs = [f"cast(`{column}` as string)" for column in columns]
        value_exprs += ["cast(null as string)"] * (
            len(value_columns) - len(value_exprs)
        )
        stack_entries[source].append(
            f"{condition}, {index}, {is_parent}, {', '.join(value_exprs)}"
        )

    for index, check in enumerate(checks):
        predicate = f"({check.where}) and {failure_candidate_condition(check)}"
        if (
            stored
            and index in key_check_indices
            and not is_small_input(tables[check.table])
        ):
            sources[index] = find_duplicate_candidates(
                tables[check.table].filter(predicate), check.columns
            )
        add_entry(
            index if index in sources else check.table,
            predicate,
            index,
            False,
            check.columns,
        )
        if check.parent:
            add_entry(check.parent[0], "true", index, True, check.parent[1:])

    fields = ", ".join(["applies", "check_number", "is_parent", *value_columns])
    stacked_df = union_all(
        sources[source].selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) as ({fields})"
        )
        for source, entries in stack_entries.items()
    )
    return (
        stacked_df.filter("applies")
        .groupBy("check_number", *value_columns)
        .agg(F.count("*").alias("n_records"), F.max("is_parent").alias("has_parent"))
        .filter(
            ~F.col("has_parent")
            & (
                (F.col("n_records") > 1)
                | ~F.col("check_number").isin(key_check_indices)
            )
        )
        .drop("has_parent")
    )


def _with_check_metadata(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the ``kind``, ``subject`` and first ``column_name`` of the check identified by ``check_number``."""
    labels = {
        "kind": [check.kind for check in checks],
        "subject": [check.table for check in checks],
        "column_name": [check.columns[0] for check in checks],
    }
    return df.withColumns(
        {
            name: F.expr(f"array({', '.join(map(sql_literal, values))})[check_number]")
            for name, values in labels.items()
        }
    )


def find_violations(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and failing value, with the number of records that have that value."""
    return _with_check_metadata(_faults(tables, checks), checks).drop("check_number")


def run_checks(
    tables: Tables, checks: Sequence[Check], stored: bool = False
) -> DataFrame:
    """Return one row per check with its failure count and status. Set ``stored`` to allow rescanning the tables."""
    violations = _faults(tables, checks, stored)
    is_row_counted = F.col("check_number").isin(
        [
            index
            for index, check in enumerate(checks)
            if check.kind in _ROW_COUNTED_CHECK_KINDS
        ]
    )
    failures = violations.select(
        "check_number",
        F.when(is_row_counted, F.col("n_records")).otherwise(1).alias("failures"),
    )
    zero_counts = violations.sparkSession.range(0, len(checks), 1, 1).selectExpr(
        "cast(id as int)", "0"
    )
    totals = (
        failures.union(zero_counts)
        .groupBy("check_number")
        .agg(F.sum("failures").alias("failures"))
    )
    return _with_check_metadata(totals, checks).selectExpr(
        "kind", "subject", "column_name", "failures", "failures = 0 as passed"
    )


def count_nulls(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return the row count and null count for each checked column, in one pass per table."""
    exprs_by_table = defaultdict(list)
    for check in checks:
        is_null = f"({check.where}) and `{check.columns[0]}` is null"
        count_exprs = (
            f"count_if({check.where}) as rows_checked, count_if({is_null}) as null_rows"
        )
        exprs_by_table[check.table].append(
            f"struct({sql_literal(check.columns[0])} as column_name, {count_exprs})"
        )
    counts = (
        tables[table].selectExpr(
            f"{sql_literal(table)} as subject", f"array({', '.join(exprs)}) as counts"
        )
        for table, exprs in exprs_by_table.items()
    )
    return union_all(counts).selectExpr("subject", "inline(counts)")
