"""Test that data quality checks fail on invalid data and pass on valid data."""

from collections import Counter

from pyspark.sql import functions as F

from playledger.quality import declared, rules
from playledger.quality.checks import (
    accepted_values,
    find_violations,
    not_null,
    count_nulls,
    relationship,
    run_checks,
    unique,
)
from playledger.quality.suites import build_feed_report, log_results
from playledger.quality.validation import feed_problems, is_publishable
from tests.builders import at, make_df, values

VALID_FEEDS = {
    "platforms": [
        {"platform": "pc_store", "platform_family": "pc", "storefront_fee_rate": "0.3"}
    ],
    "titles": [{"is_live_service": True}],
    "title_platforms": [{"platform_launch_date": "2026-01-10"}],
    "players": [{"registered_at": "2026-01-10 12:00"}],
    "play_sessions": [{}],
    "transactions": [{}, {"transaction_type": "refund"}],
}


def test_declared_suites_are_complete():
    expected_counts = {
        "unique": 11,
        "not_null": 38,
        "accepted_values": 11,
        "relationship": 16,
    }
    assert Counter(check.kind for check in set(declared.FEED_CHECKS)) == expected_counts
    expected_counts = {
        "unique": 11,
        "grain": 6,
        "not_null": 32,
        "accepted_values": 11,
        "relationship": 17,
    }
    assert (
        Counter(check.kind for check in set(declared.TABLE_CHECKS)) == expected_counts
    )


def test_each_check_type_counts_violations_and_handles_nulls(spark):
    rows = [
        ("a", 1),
        ("a", 2),
        ("it's", 2),
        ("x", 9),
        ("x", 8),
        (None, None),
        (None, None),
    ]
    tables = {
        "child": make_df(spark, "name string, size bigint", rows),
        "parent": make_df(
            spark, "id string", [("a",), ("a",), ("it's",), ("childless",), (None,)]
        ),
    }
    expected = {
        unique("child", "name"): 2,
        unique("child", "size", "name"): 1,
        not_null("child", "name")[0]: 2,
        accepted_values("child", "name", ("a", "it's")): 1,
        accepted_values("child", "size", (1, 2, 8, 9)): 0,
        relationship("child", "name", "parent", "id"): 2,
    }
    results = values(run_checks(tables, list(expected)))
    assert results == sorted(
        (c.kind, "child", c.columns[0], count, count == 0)
        for c, count in expected.items()
    )
    assert values(
        find_violations(tables, list(expected)[-1:]), "value_1", "n_records"
    ) == [("x", 2)]
    assert [check.offending_rows(tables).count() for check in expected] == [
        2,
        1,
        2,
        2,
        0,
        2,
    ]


def test_checks_support_row_filters(spark):
    tables = {
        "items": make_df(
            spark,
            "name string, size bigint",
            [("a", 1), ("a", 2), (None, 2), (None, None)],
        )
    }
    checks = [
        check.only_where("size = 2")
        for check in (*not_null("items", "name"), unique("items", "name"))
    ]
    assert values(run_checks(tables, checks), "kind", "failures") == [
        ("not_null", 1),
        ("unique", 0),
    ]
    assert [check.offending_rows(tables).count() for check in checks] == [1, 0]
    assert values(count_nulls(tables, checks[:1]), "rows_checked", "null_rows") == [
        (2, 1)
    ]


def test_valid_feeds_pass_all_checks(studio):
    valid_studio = studio(**VALID_FEEDS)
    assert log_results(build_feed_report(valid_studio))
    assert is_publishable(feed_problems(valid_studio.raw))


def test_all_rule_violations_are_reported(studio):
    invalid_feeds = {
        "play_sessions": [{"session_start_at": "2026-01-09 23:59"}],
        "transactions": [{"transaction_type": "refund"}],
    }
    invalid_studio = studio(**VALID_FEEDS | invalid_feeds)
    report = build_feed_report(invalid_studio)
    assert not log_results(report)
    assert values(report.filter("not passed"), "subject") == [
        "check_monthly_net_nonnegative",
        "check_refunds_within_sales",
        "check_session_after_launch",
        "check_session_after_registration",
    ]
    problems = feed_problems(invalid_studio.raw)
    assert values(problems, "problem") == [
        "before_platform_launch",
        "before_registration",
    ]
    assert not is_publishable(problems)


def test_missing_utc_conversion_is_reported_with_both_timestamps(studio):
    facts = studio(transactions=[{}, {}]).transaction_facts
    facts = facts.withColumn(
        "transaction_at",
        F.expr("if(transaction_id = 'T1', transaction_at_local, transaction_at)"),
    )
    assert values(rules.unconverted_transactions(facts)) == [
        ("T1", at("2026-01-10 12:00"), at("2026-01-10 12:00"))
    ]
    assert values(rules.summarize_utc_shifts(facts), "shift_minutes", "violations") == [
        (0, 1),
        (300, 0),
    ]
