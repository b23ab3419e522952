"""Test physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest

from playledger.catalog import QUERIES
from playledger.operators.joins import join_band, prefilter_lookup
from playledger.operators.sizing import estimate_size_bytes
from playledger.plans.build import CONTROL_COLUMNS
from playledger.plans.studio import Studio
from playledger.quality.checks import run_checks
from playledger.quality.declared import FEED_CHECKS
from playledger.quality.suites import prepare_feeds_for_checks
from playledger.sources.feeds import FEEDS
from playledger.streaming.job import cached
from playledger.warehouse.queries import transaction_facts
from tests.comparing import UNSCALABLE_OPERATOR_PATTERN, get_physical_plan


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [{column.partition("#")[0] for column in scan.split(",")} for scan in scans]


@pytest.fixture
def planned(spark, awkward_dir):
    return Studio.from_parquet(spark, awkward_dir)


def test_stored_tables_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark_at_scale, awkward_dir
):
    studio = Studio.from_parquet(spark_at_scale, awkward_dir)
    for name in CONTROL_COLUMNS:
        plan = get_physical_plan(getattr(studio, name))
        assert (
            not UNSCALABLE_OPERATOR_PATTERN.search(plan) and "Broadcast" not in plan
        ), name


def test_session_facts_shuffle_sessions_once_when_players_are_broadcast(planned):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(.*?(\w+_id)#",
        get_physical_plan(planned.session_facts),
    )
    assert shuffle_keys == ["session_id", "title_id"]


def test_sessions_are_partially_deduplicated_before_shuffle(planned):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        get_physical_plan(planned.sessions),
    )


def test_transaction_facts_need_no_shuffle(planned):
    assert "Exchange" not in get_physical_plan(planned.transaction_facts)


def test_retention_prunes_session_scan_to_four_columns(planned):
    assert {
        "session_id",
        "player_id",
        "session_start_at",
        "_loaded_at",
    } in get_scanned_columns(planned.cohort_retention)


def test_all_feed_checks_scan_each_feed_once(planned):
    assert len(
        get_scanned_columns(run_checks(prepare_feeds_for_checks(planned), FEED_CHECKS))
    ) == len(FEEDS)


def test_stored_facts_use_partition_pruning_by_month(spark, awkward_dir):
    january_facts = transaction_facts(spark, awkward_dir).filter(
        "transaction_month = date '2026-01-01'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2026-01-01", get_physical_plan(january_facts)
    )


@pytest.mark.parametrize("rollup", ["monthly_play", "player_activity"])
def test_rollups_aggregate_before_joining_players(spark_at_scale, awkward_dir, rollup):
    plan = get_physical_plan(
        getattr(Studio.from_parquet(spark_at_scale, awkward_dir), rollup)
    )
    assert plan.count("Join") == 1 and "_lane" not in plan
    assert plan.index("SortMergeJoin") < plan.index("Aggregate")


def test_studio_kpis_scan_transactions_once(planned):
    assert (
        sum(
            "gross_amount_usd" in scan
            for scan in get_scanned_columns(planned.studio_kpis)
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["query_metrics", "attribute_purchases_to_sessions", "sunset_shortlist"]
)
def test_reused_sessions_are_materialized_once(spark_at_scale, awkward_dir, name):
    files = QUERIES[name](spark_at_scale, awkward_dir).inputFiles()
    assert not any("raw_play_sessions" in file for file in files)
    assert (
        len({file.rpartition("/")[0] for file in files if "enriched_sessions" in file})
        == 1
    )


@pytest.mark.parametrize(
    ("days", "strategy", "pairs"),
    [(10, "BroadcastHashJoin", 20), (150, "SortMergeJoin", 300)],
)
def test_band_join_size_estimate_accounts_for_weeks_spanned(
    spark, days, strategy, pairs
):
    spark = spark.newSession()
    day_expr = "timestampadd(day, {}, timestamp_ntz '2026-01-01 00:00:00') as {}"
    anchors = spark.range(100).selectExpr("id as key", day_expr.format(180, "released"))
    events = spark.range(365).selectExpr(
        "id div 365 as key", day_expr.format("int(id)", "at")
    )
    spark.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", 10 * estimate_size_bytes(anchors)
    )
    joined = join_band(
        events,
        anchors,
        "key",
        "at",
        "released",
        days,
        (date(2026, 1, 1), date(2026, 12, 31)),
    )
    assert strategy in get_physical_plan(joined) and joined.count() == pairs


@pytest.mark.parametrize(("batch_rows", "lookup_rows"), [(30, 15), (5000, 10_000)])
def test_large_lookup_is_prefiltered_only_when_keys_are_broadcastable(
    spark, batch_rows, lookup_rows
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 10_000)
    with cached(
        spark.range(10**5).filter(f"id < {batch_rows}").selectExpr("id div 2 as id")
    ) as batch:
        filtered = prefilter_lookup(spark.range(10_000), batch, "id")
        assert (
            "hashpartitioning" not in get_physical_plan(filtered)
            and filtered.count() == lookup_rows
        )


def test_standings_rescan_scores_only_for_flagged_submissions(
    spark_at_scale, awkward_dir
):
    scans = get_scanned_columns(
        Studio.from_parquet(spark_at_scale, awkward_dir).leaderboard_standings
    )
    assert sum("flagged_for_cheating" in scan for scan in scans) == 1
