"""Write-audit-publish (WAP) table refresh: readers only ever see data that passes the blocking rules."""

import logging
import posixpath
from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame

from playledger.plans.audits import Audit
from playledger.plans.build import CONTROL_COLUMNS, recheck, write_in_layers
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse
from playledger.quality.suites import RULES, count_rule_failures
from playledger.sources.folders import Version

log = logging.getLogger(__name__)


def refresh(
    studio: Studio,
    warehouse: Warehouse,
    table_names: Collection[str],
    blocking_rules: Collection[str] = (),
) -> Audit:
    """Stage new versions of the given dimensions, facts or reports, and publish all of them or none.

    Staged versions are hidden from readers and validated by every business rule that reads them. If any of the
    ``blocking_rules`` fails, they are discarded. Either way the results are recorded in ``warehouse.audits``.
    The audit is recorded before any table is published, so if the run is interrupted while publishing, the next
    refresh publishes the remaining tables and stores their check results.
    """
    if unknown_names := ({*table_names} - CONTROL_COLUMNS.keys()) | (
        {*blocking_rules} - RULES.keys()
    ):
        raise ValueError(
            f"neither a table to refresh nor a rule: {', '.join(sorted(unknown_names))}"
        )
    publish_approved_tables(warehouse)
    run_id = uuid4().hex[:12]
    target_tables = {name: warehouse.table(name) for name in table_names}
    staged_versions: dict[str, Version] = {}

    def stage_table(source: Studio, name: str) -> DataFrame:
        staged_versions[name], staged_df = target_tables[name].stage(
            getattr(source, name), run_id
        )
        return staged_df

    is_approved = False
    try:
        candidate_tables = write_in_layers(
            studio, warehouse, set(table_names), stage_table
        )
        rule_failures = count_rule_failures(
            studio.reading(candidate_tables), table_names
        )
        if failed_rules := [rule for rule in blocking_rules if rule_failures.get(rule)]:
            log.warning("run %s is blocked by %s", run_id, ", ".join(failed_rules))
        is_approved = not failed_rules
    finally:
        if not is_approved:
            for name, version in staged_versions.items():
                target_tables[name].versions.discard(version)

    approved_folders = {
        name: posixpath.basename(version.path)
        for name, version in staged_versions.items()
        if is_approved
    }
    warehouse.audits.record(
        audit := Audit(rule_failures, is_approved, approved_folders), run_id
    )
    if is_approved:
        publish_approved_tables(warehouse)
    return audit


def publish_approved_tables(warehouse: Warehouse) -> None:
    """Idempotently publish the versions approved by the latest audit, with their catalog entries and check results."""
    if (audit := warehouse.audits.latest()) is None or not audit.cleared:
        return
    for name, folder in audit.cleared.items():
        versions = warehouse.table(name).versions
        staged_version = versions.named(folder)
        latest_version = versions.latest()
        if latest_version is None or latest_version.number < staged_version.number:
            versions.publish(staged_version)
    for name in audit.cleared:
        warehouse.update_names(name)
    run_id = warehouse.audits.latest_run_id()
    result_versions = warehouse.table("quality_results").versions
    if all(version.label != run_id for version in result_versions.published()):
        recheck(warehouse, warehouse.stored(), audit.cleared, audit.failures, run_id)
