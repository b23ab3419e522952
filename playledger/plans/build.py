"""Full warehouse build: raw feeds to persisted dimensions, facts, reports, history tables and quality results."""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.concurrency import run_concurrently
from playledger.functions.dates import timestamp_ntz_literal
from playledger.operators.joins import union_all
from playledger.plans.audits import Audit
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse
from playledger.quality.declared import TABLE_CHECKS
from playledger.quality.observed import run_remaining_checks
from playledger.quality.suites import (
    build_feed_report,
    log_results,
    count_rule_failures,
    build_table_report,
)
from playledger.sources.folders import create_local_table, materialize
from playledger.warehouse.histories import ACCOUNT_STATUS_HISTORY, TITLE_HISTORY

log = logging.getLogger(__name__)

# Build order: each table depends only on the feeds and on tables in earlier layers.
LAYERS = (
    (
        "session_facts",
        "transaction_facts",
        "score_facts",
        "leaderboard_standings",
        "calendar_dimension",
        "platform_dimension",
        "sku_dimension",
        "title_history",
        "account_status_history",
    ),
    (
        "title_dimension",
        "player_dimension",
        "release_facts",
        "monetization",
        "cohort_retention",
    ),
    ("title_performance", "studio_kpis", "release_health"),
)
TABLE_NAMES = tuple(name for layer in LAYERS for name in layer)

# Downstream tables of each session rollup. A rollup is computed once per version of the session facts.
ROLLUP_CONSUMERS = {
    "monthly_play": {
        "title_dimension",
        "monetization",
        "title_performance",
        "studio_kpis",
    },
    "player_activity": {"player_dimension"},
}

# The column of each table whose sum is used to reconcile one build with another.
CONTROL_COLUMNS = {
    "calendar_dimension": "day_of_month",
    "platform_dimension": "storefront_fee_rate",
    "sku_dimension": "price_usd",
    "title_dimension": "lifetime_players",
    "player_dimension": "lifetime_net_revenue_usd",
    "session_facts": "session_duration_minutes",
    "transaction_facts": "net_amount_usd",
    "score_facts": "leaderboard_rank",
    "release_facts": "sessions_10d_after",
    "title_performance": "monthly_active_players",
    "studio_kpis": "net_revenue_usd",
    "monetization": "net_revenue_usd",
    "release_health": "net_revenue_10d_after",
    "cohort_retention": "retained_players",
    "leaderboard_standings": "rank_in_leaderboard",
}


def build(
    studio: Studio,
    warehouse: Warehouse,
    only: Collection[str] = (),
    run_id: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Build the warehouse, or ``only`` the given tables, and return control totals for the persisted data.

    A full build finishes by running every declared check and business rule; a partial build runs only the
    affected ones. Failures are logged and written to ``quality_results``, but do not fail the build or drop
    rows. To block publishing on rule failures, see ``plans.refresh``.
    """
    table_names = only or TABLE_NAMES
    stored_tables = build_tables(studio, warehouse, table_names, run_id, run_at)
    if only:
        rule_failures = count_rule_failures(studio.reading(stored_tables), only)
        recheck(warehouse, stored_tables, only, rule_failures)
    else:
        validation_studio = studio.reading(stored_tables).using(
            "sessions", studio.sessions_in_place
        )
        results_df = build_feed_report(validation_studio).unionByName(
            build_table_report(stored_tables, warehouse.measured())
        )
        log_results(
            results_df := warehouse.table("quality_results").replace(results_df)
        )
        rule_failures = dict(
            results_df.filter("kind = 'rule'").select("subject", "failures").collect()
        )
    warehouse.audits.record(
        Audit(rule_failures, published=True, cleared={}), run_id or "build"
    )
    return compute_control_totals({name: stored_tables[name] for name in table_names})


def recheck(
    warehouse: Warehouse,
    stored_tables: Mapping[str, DataFrame],
    rebuilt_names: Collection[str],
    rule_failures: Mapping[str, int],
    label: str = "run",
) -> None:
    """Rerun checks on the rebuilt tables and tables referencing them, and upsert the results and ``rule_failures``.

    All other stored results are preserved. A check is skipped until its table and any parent table have been built.
    """
    checks = [
        check
        for check in TABLE_CHECKS
        if check.tables <= stored_tables.keys()
        and not check.tables.isdisjoint(rebuilt_names)
    ]
    if not checks:
        return
    results_table = warehouse.table("quality_results")
    rule_rows = [
        ("rule", rule, None, failures, not failures)
        for rule, failures in rule_failures.items()
    ]
    results_df = run_remaining_checks(stored_tables, checks, warehouse.measured())
    results_df = results_df.union(
        create_local_table(warehouse.spark, rule_rows, results_table.contract.columns)
    )
    if results_table.exists():
        rerun_keys = [
            f"{check.kind} {check.table} {check.columns[0]}" for check in checks
        ]
        rerun_keys += [f"rule {rule}" for rule in rule_failures]
        results_df = results_df.union(
            results_table.read().filter(
                ~F.concat_ws(" ", "kind", "subject", "column_name").isin(rerun_keys)
            )
        )
    log_results(results_table.replace(results_df, label))


def build_tables(
    studio: Studio,
    warehouse: Warehouse,
    table_names: Collection[str],
    run_id: str | None = None,
    run_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the given tables and return all tables now in the warehouse.

    Each table is built from the stored versions of its upstream tables, where they exist. To resume an
    interrupted run, pass the same ``run_id``: tables it already published are skipped. History tables
    timestamp their changes with ``run_at``, which defaults to now.
    """
    if unknown_tables := set(table_names).difference(TABLE_NAMES):
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
    run_id = run_id or uuid4().hex[:12]
    observed_at = timestamp_ntz_literal(
        run_at or datetime.now(UTC).replace(tzinfo=None)
    )
    log.info("run %s is building %s", run_id, warehouse.folder)

    def needs_build(name: str) -> bool:
        latest_version = warehouse.table(name).versions.latest()
        return latest_version is None or latest_version.label != run_id

    def write_table(source: Studio, name: str) -> DataFrame:
        log.info("writing %s", name)
        if name == "title_history":
            return TITLE_HISTORY.merge(
                warehouse.table(name), source.titles, observed_at, run_id
            )
        if name == "account_status_history":
            return ACCOUNT_STATUS_HISTORY.merge(
                warehouse.table(name), source.players, observed_at, run_id
            )
        return warehouse.table(name).replace(getattr(source, name), run_id)

    return write_in_layers(
        studio, warehouse, set(filter(needs_build, table_names)), write_table
    )


def write_in_layers(
    studio: Studio,
    warehouse: Warehouse,
    pending_names: set[str],
    write_table: Callable[[Studio, str], DataFrame],
) -> dict[str, DataFrame]:
    """Write the pending tables in dependency order and return them along with all other stored tables.

    ``write_table`` receives a ``Studio`` that reads upstream tables from storage.
    """
    stored_tables = {
        name: df for name, df in warehouse.stored().items() if name not in pending_names
    }
    shared_rollups = {}

    def write_from_source(source: Studio, name: str) -> DataFrame:
        return write_table(
            (
                source.using("sessions", studio.sessions_in_place)
                if name == "session_facts"
                else source
            ),
            name,
        )

    for layer in LAYERS:
        writer = partial(
            write_from_source, studio.reading(stored_tables | shared_rollups)
        )
        stored_tables |= run_concurrently(
            studio.spark, writer, [name for name in layer if name in pending_names]
        )
        if layer is LAYERS[0]:
            shared_rollups = _prepare_play_rollups(
                studio, warehouse, stored_tables, pending_names
            )
    return stored_tables


def _prepare_play_rollups(
    studio: Studio,
    warehouse: Warehouse,
    stored_tables: Mapping[str, DataFrame],
    pending_names: set[str],
) -> dict[str, DataFrame]:
    """Materialize the rollups the pending tables need. Rollups of stored session facts are cached for later runs."""
    source = studio.reading(stored_tables)
    rollups = (
        warehouse.rollups_of(stored_tables["session_facts"], studio.settings)
        if "session_facts" in stored_tables
        else {}
    )
    missing_rollups = [
        name
        for name, consumers in ROLLUP_CONSUMERS.items()
        if pending_names & consumers and name not in rollups
    ]
    rollups |= run_concurrently(
        studio.spark,
        lambda name: materialize(getattr(source, name), name),
        missing_rollups,
    )
    return rollups


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and control column sum. The sum is null for history tables, which have none."""
    summary_dfs = []
    for name, df in tables.items():
        column = CONTROL_COLUMNS.get(name)
        total_expr = (
            f"coalesce(sum(cast({column} as decimal(28,3))), 0)"
            if column
            else "cast(null as decimal(38,3))"
        )
        summary_dfs.append(
            df.selectExpr(
                f"'{name}' as table_name",
                "count(*) as row_count",
                f"{total_expr} as control_total",
            )
        )
    return union_all(summary_dfs)
