"""Audit log of the business rule results and publish status of every warehouse run."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playledger.quality.suites import RULES
from playledger.sources.folders import Versions, create_local_table


class Audit(NamedTuple):
    # Failure count for each rule that the run evaluated.
    failures: Mapping[str, int]
    published: bool
    # Maps each table to the folder of the version that this audit approves for publishing.
    cleared: Mapping[str, str]


class AuditLog:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._runs = Versions(spark, folder)

    def record(self, audit: Audit, run_id: str) -> None:
        with self._runs.publishing(run_id, note=audit._asdict()):
            pass

    def latest(self) -> Audit | None:
        run = self._runs.latest()
        return run and Audit(**self._runs.note(run))

    def latest_run_id(self) -> str | None:
        run = self._runs.latest()
        return run and run.label

    def read(self) -> DataFrame:
        """Return one row per ``run_number`` and ``rule_name``, with ``evaluated`` and ``published`` flags.

        ``failures`` is the rule's latest failure count as of that run, whether or not the run was published.
        It is null until the rule is first evaluated.
        """
        rows, latest_failures = [], {}
        for run_number, run in enumerate(self._runs.published(), start=1):
            audit = Audit(**self._runs.note(run))
            latest_failures |= audit.failures
            rows += [
                (
                    run_number,
                    rule,
                    rule in audit.failures,
                    latest_failures.get(rule),
                    audit.published,
                )
                for rule in RULES
            ]
        schema = "run_number bigint, rule_name string, evaluated boolean, failures bigint, published boolean"
        return create_local_table(self._runs.spark, rows, schema)
