"""Run suites of data quality checks and report their results."""

import logging
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from playledger.operators.joins import union_all
from playledger.operators.observing import Observer
from playledger.operators.sizing import is_small_input
from playledger.plans.studio import Studio
from playledger.quality import rules
from playledger.quality.checks import Tables
from playledger.quality.declared import FEED_CHECKS, TABLE_CHECKS
from playledger.quality.observed import (
    ObservedMetrics,
    observation_expressions,
    run_remaining_checks,
)
from playledger.sources.folders import materialize

log = logging.getLogger(__name__)


class Rule(NamedTuple):
    """A business rule: the built table that it reads, and a function that returns its violations."""

    table: str
    violations: Callable[[Studio], DataFrame]


RULES = {
    "check_session_after_registration": Rule(
        "session_facts",
        lambda studio: rules.sessions_before_registration(
            studio.enriched_sessions, studio.players
        ),
    ),
    "check_session_after_launch": Rule(
        "session_facts",
        lambda studio: rules.sessions_before_launch(
            studio.enriched_sessions, studio.title_platforms
        ),
    ),
    "check_refunds_within_sales": Rule(
        "transaction_facts",
        lambda studio: rules.titles_with_refunds_exceeding_sales(
            studio.transaction_facts
        ),
    ),
    "check_monthly_net_nonnegative": Rule(
        "transaction_facts",
        lambda studio: rules.months_with_negative_net_revenue(studio.transaction_facts),
    ),
    "check_utc_conversion": Rule(
        "transaction_facts",
        lambda studio: rules.unconverted_transactions(studio.transaction_facts),
    ),
}


def prepare_feeds_for_checks(studio: Studio) -> Tables:
    """Return the cleaned feeds with ``platform_id`` renamed to ``platform``, the source name that feed owners use."""
    return {
        feed: df.withColumnRenamed("platform_id", "platform")
        for feed, df in studio.cleaned_feeds.items()
    }


def _evaluate_rules(studio: Studio, rule_names: Iterable[str]) -> list[DataFrame]:
    agg_exprs = ("count(*) as failures", "count(*) = 0 as passed")
    violations = {name: RULES[name].violations(studio) for name in rule_names}
    return [
        df.selectExpr("'rule' as kind", f"'{name}' as subject", *agg_exprs)
        for name, df in violations.items()
    ]


def count_rule_failures(studio: Studio, tables: Collection[str]) -> dict[str, int]:
    """Run the business rules that read any of the ``tables``, and return the failure count per rule."""
    results = _evaluate_rules(
        studio, (name for name, rule in RULES.items() if rule.table in tables)
    )
    return (
        dict(union_all(results).select("subject", "failures").collect())
        if results
        else {}
    )


def build_feed_report(studio: Studio) -> DataFrame:
    """Return the result of every declared feed check and business rule. A failing check does not stop the others.

    Cleaning sessions is expensive, so a large session feed is materialized once, and its row-level checks
    are observed during that write.
    """
    checked_columns = (
        "session_id",
        "player_id",
        "title_id",
        "platform",
        "session_start_at",
        "network_type",
    )
    feed, metrics = "raw_play_sessions", {}
    if not is_small_input(
        sessions := prepare_feeds_for_checks(studio)[feed].select(
            *checked_columns, "duration_seconds"
        )
    ):
        observer = Observer(sessions, observation_expressions(feed, FEED_CHECKS))
        sessions = materialize(observer.rows, "sessions")
        metrics[feed] = observer.results(sessions)
        studio = studio.using(
            "sessions", sessions.withColumnRenamed("platform", "platform_id")
        )
    check_results = run_remaining_checks(
        prepare_feeds_for_checks(studio), FEED_CHECKS, metrics
    )
    return union_all([check_results, *_evaluate_rules(studio, RULES)])


def build_table_report(tables: Tables, metrics: ObservedMetrics) -> DataFrame:
    """Return the result of every check declared on the built dimensions, facts and reports."""
    return run_remaining_checks(tables, TABLE_CHECKS, metrics)


def log_results(report: DataFrame) -> bool:
    """Log the result of each check in a report, and return whether they all passed."""
    results = report.collect()
    for kind, subject, column, failures, passed in results:
        check_name = " ".join(filter(None, (kind, subject, column)))
        log.log(
            logging.DEBUG if passed else logging.INFO,
            "%s: %d failures",
            check_name,
            failures,
        )
    failed_count = sum(not result.passed for result in results)
    log.log(
        logging.WARNING if failed_count else logging.INFO,
        "%d of %d checks failed",
        failed_count,
        len(results),
    )
    return not failed_count
