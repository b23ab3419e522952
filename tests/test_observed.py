"""Tests for row-level quality checks computed from metrics observed during the write."""

import subprocess
import sys
from pathlib import Path

import pytest

from playledger.operators.observing import Observer
from playledger.quality.checks import accepted_values, not_null, run_checks, unique
from playledger.quality.observed import (
    get_observed_failures,
    observation_expressions,
    run_remaining_checks,
)
from playledger.sources.tables import Contract, Table
from tests.builders import values

CHECKS = [
    *not_null("t", "kind"),
    accepted_values("t", "kind", ("0", "1")),
    accepted_values("t", "id", (1, 2)).only_where("id < 10"),
    unique("t", "kind"),
]


@pytest.mark.parametrize(
    ("rows", "kind", "settled"),
    [
        (10_000, "elt(int(id % 5) + 1, '0', '', 'x', 'X', null)", 3),
        (10_000, "string(id)", 2),
        (0, "'x'", 3),
    ],
    ids=["few values", "too many values to observe", "no rows"],
)
def test_observed_failure_counts_match_table_scan(spark, tmp_path, rows, kind, settled):
    contract = Contract("id bigint, kind string", key="id")
    table = Table(
        spark, str(tmp_path), contract, measures=observation_expressions("t", CHECKS)
    )
    tables = {
        "t": table.replace(
            spark.range(rows).selectExpr("id", f"{kind} as kind").distinct()
        )
    }
    observed_metrics = {"t": table.measured()}
    assert len(get_observed_failures(CHECKS, observed_metrics)) == settled
    assert values(run_remaining_checks(tables, CHECKS, observed_metrics)) == values(
        run_checks(tables, CHECKS)
    )


def test_check_declared_after_the_write_falls_back_to_table_scan(spark, tmp_path):
    table = Table(spark, str(tmp_path), Contract("kind string"))
    tables = {"t": table.replace(spark.range(4).selectExpr("string(null) as kind"))}
    assert values(
        run_remaining_checks(tables, CHECKS[:1], {"t": table.measured()}), "failures"
    ) == [4]


def test_observer_returns_metrics_without_reading_stored_rows(spark):
    observer = Observer(spark.range(100), ["count_if(id > 89)"])
    observer.rows.write.format("noop").mode("append").save()
    assert observer.results(stored=None) == {"count_if(id > 89)": 10}


RETRIED_WRITE_SCRIPT = """
import sys
from pyspark import TaskContext
from playledger.operators.observing import Observer
from playledger.session import build_session

def fail_once(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("a made-up failure")

spark = build_session("local[2,2]", {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
observer = Observer(spark.range(0, 50_000, 1, 2).mapInArrow(fail_once, "id long"), ["count_if(id % 2 = 0)"])
observer.rows.write.parquet(sys.argv[1])
print(*observer.results(None).values())
"""


def test_retried_task_is_not_double_counted(tmp_path):
    command = [sys.executable, "-c", RETRIED_WRITE_SCRIPT, str(tmp_path / "rows")]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "a made-up failure" in result.stderr and result.stdout.split() == ["25000"]
