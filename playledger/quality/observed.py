"""Row-level checks evaluated as observed metrics during a table write, which avoids an extra scan.

Each check becomes an aggregate that ``Table`` observes in the write tasks. Spark counts each task's
metrics once, from the successful attempt, and the metrics are stored with the table version.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from playledger.quality.checks import (
    Check,
    Tables,
    run_checks,
    failure_candidate_condition,
)
from playledger.sources.folders import create_local_table
from playledger.warehouse.layouts import QUALITY_RESULTS

# A theta sketch holds 4,096 values before it starts to estimate, so counts below this limit are exact.
MAX_OBSERVED_VALUES = 3000

# Metrics observed at write time, keyed by table name.
ObservedMetrics = Mapping[str, Mapping[str, int]]


def failure_count(check: Check) -> str | None:
    """Return a bounded-memory SQL aggregate that counts the check's failures, or None if the check compares rows."""
    predicate = f"({check.where}) and {failure_candidate_condition(check)}"
    if check.kind == "not_null":
        return f"count_if({predicate})"
    if check.kind == "accepted_values":
        return f"theta_sketch_estimate(theta_sketch_agg(if({predicate}, xxhash64(`{check.columns[0]}`), null)))"
    return None


def observation_expressions(table: str, checks: Sequence[Check]) -> list[str]:
    """Return the SQL aggregates to observe while ``table`` is written."""
    return [
        sql
        for check in checks
        if check.table == table and (sql := failure_count(check))
    ]


def get_observed_failures(
    checks: Sequence[Check], metrics: ObservedMetrics
) -> dict[Check, int]:
    """Return the failure count of each check that has an exact observed metric."""
    counts = {
        check: metrics.get(check.table, {}).get(failure_count(check))
        for check in checks
    }
    return {
        check: count
        for check, count in counts.items()
        if count is not None
        and (check.kind == "not_null" or count < MAX_OBSERVED_VALUES)
    }


def run_remaining_checks(
    tables: Tables, checks: Sequence[Check], metrics: ObservedMetrics
) -> DataFrame:
    """Return the same results as ``run_checks``, scanning tables only for checks without an exact observed metric."""
    observed = get_observed_failures(checks, metrics)
    results = [
        (check.kind, check.table, check.columns[0], count, not count)
        for check, count in observed.items()
    ]
    report = create_local_table(
        tables[checks[0].table].sparkSession, results, QUALITY_RESULTS.columns
    )
    remaining = [check for check in checks if check not in observed]
    return (
        run_checks(tables, remaining, stored=True).union(report)
        if remaining
        else report
    )
