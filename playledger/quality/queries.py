"""Entry points for running data quality checks on the Parquet feeds in ``data_dir``."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playledger.plans.build import build_tables
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse
from playledger.quality import declared, latency, rules
from playledger.quality.checks import Tables, find_violations, count_nulls
from playledger.quality.observed import failure_count, run_remaining_checks
from playledger.quality.suites import (
    build_feed_report,
    prepare_feeds_for_checks,
    log_results,
    build_table_report,
)
from playledger.quality.validation import feed_problems, is_publishable
from playledger.sources.feeds import FEEDS, read_feed
from playledger.sources.folders import materialize

log = logging.getLogger(__name__)


def quality_report(
    spark: SparkSession, data_dir: str, on_verdict: Callable[[bool], object] = bool
) -> DataFrame:
    """Run every declared feed check and business rule, and return the results.

    ``on_verdict`` is called with True if they all passed, and False otherwise.
    """
    report = materialize(
        build_feed_report(Studio.from_parquet(spark, data_dir)), "quality-report"
    )
    on_verdict(log_results(report))
    return report


def check_built_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the checks declared on the dimensions, facts and reports, building any missing tables first."""
    warehouse = Warehouse(spark, target)
    return build_table_report(
        _load_or_build_tables(warehouse, data_dir), warehouse.measured()
    )


def check_rows_on_write(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the not-null and accepted-values results observed at write time, building any missing tables first."""
    warehouse = Warehouse(spark, target)
    checks = list(filter(failure_count, declared.TABLE_CHECKS))
    return run_remaining_checks(
        _load_or_build_tables(warehouse, data_dir), checks, warehouse.measured()
    )


def _load_or_build_tables(warehouse: Warehouse, data_dir: str) -> Tables:
    missing = {
        check.table for check in declared.TABLE_CHECKS
    } - warehouse.stored().keys()
    return build_tables(
        Studio.from_parquet(warehouse.spark, data_dir), warehouse, missing
    )


def validate_feeds(
    spark: SparkSession, data_dir: str, on_verdict: Callable[[bool], object] = bool
) -> DataFrame:
    """Return every raw record with a missing parent record or an invalid event time.

    ``on_verdict`` is called with True if the feeds are publishable, and False otherwise.
    """
    problems = materialize(
        feed_problems(Studio.from_parquet(spark, data_dir).raw), "feed-problems"
    )
    if not (is_valid := is_publishable(problems)):
        log.warning("the feeds in %s are unfit to publish", data_dir)
    on_verdict(is_valid)
    return problems


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw feeds, before any cleaning."""
    duplicates = find_violations(
        {feed: read_feed(spark, data_dir, feed) for feed in FEEDS},
        declared.FEED_KEY_CHECKS,
    )
    return duplicates.selectExpr(
        "subject as feed", "value_1 as key_1", "value_2 as key_2", "n_records"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of every required feed column."""
    counts = count_nulls(
        prepare_feeds_for_checks(Studio.from_parquet(spark, data_dir)),
        declared.FEED_NOT_NULL_CHECKS,
    )
    return counts.selectExpr(
        "subject as feed", "column_name", "rows_checked", "null_rows"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical values that are not among their column's accepted values."""
    violations = find_violations(
        prepare_feeds_for_checks(Studio.from_parquet(spark, data_dir)),
        declared.FEED_ACCEPTED_VALUES_CHECKS,
    )
    return violations.selectExpr(
        "subject as feed", "column_name", "value_1 as bad_value", "n_records"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values with no match in the parent feed."""
    orphans = find_violations(
        prepare_feeds_for_checks(Studio.from_parquet(spark, data_dir)),
        declared.FEED_RELATIONSHIP_CHECKS,
    )
    return orphans.selectExpr(
        "subject as feed", "column_name", "value_1 as missing_value", "n_records"
    )


def check_session_after_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that start before their player registered."""
    studio = Studio.from_parquet(spark, data_dir)
    return rules.sessions_before_registration(studio.enriched_sessions, studio.players)


def check_session_after_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of known players dated before the title launched on that storefront."""
    studio = Studio.from_parquet(spark, data_dir)
    return rules.sessions_before_launch(
        studio.enriched_sessions, studio.title_platforms
    )


def check_platform_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions on a storefront where the title was never released."""
    studio = Studio.from_parquet(spark, data_dir)
    return rules.sessions_on_unshipped_platforms(
        studio.sessions, studio.title_platforms
    )


def check_refunds_within_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles whose refunds and chargebacks exceed their lifetime gross sales."""
    return rules.titles_with_refunds_exceeding_sales(
        Studio.from_parquet(spark, data_dir).transaction_facts
    )


def check_monthly_net_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months in which the studio's net revenue is negative."""
    return rules.months_with_negative_net_revenue(
        Studio.from_parquet(spark, data_dir).transaction_facts
    )


def check_utc_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize local-to-UTC shifts by month, and list any violations in the temp view ``unconverted_transactions``."""
    transactions = Studio.from_parquet(spark, data_dir).transaction_facts
    rules.unconverted_transactions(transactions).createOrReplaceTempView(
        "unconverted_transactions"
    )
    return rules.summarize_utc_shifts(transactions)


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's late-arriving rows, and how many of those restate a closed month."""
    return latency.compute_feed_latency(
        Studio.from_parquet(spark, data_dir).cleaned_feeds
    )
