"""Tests for running and validating metric requests."""

import pytest

from playledger.metrics.definitions import METRICS
from playledger.metrics.queries import MetricRequest, run_metric_request
from tests.builders import on, values


@pytest.fixture
def small(studio):
    return studio(
        players=[{}, {}],
        releases=[{"released_at": "2026-01-20"}],
        play_sessions=[
            {},
            {"session_start_at": "2026-01-29"},
            {"player_id": "P2", "duration_seconds": 60_000},
        ],
        transactions=[
            {"gross_amount_usd": 30, "platform_fee_usd": 9},
            {
                "transaction_type": "refund",
                "platform_fee_usd": 3,
                "transaction_at": "2026-02-10",
            },
        ],
    )


def test_computes_all_metrics_without_a_time_grain(small):
    assert run_metric_request(small, MetricRequest(list(METRICS))).first().asDict() == {
        "monthly_active_players": 2,
        "cohort_players": 2,
        "week4_returned_players": 1,
        "session_count": 3,
        "valid_session_count": 2,
        "play_minutes": 1_020,
        "week_4_retention": 0.5,
        "net_revenue": 20,
        "studio_net_revenue": 14,
        "gross_revenue": 40,
        "paying_players": 1,
        "arppu": 20,
        "payer_conversion_rate": 0.5,
    }


def test_metric_is_null_where_its_fact_table_has_no_rows(small):
    request = MetricRequest(
        ["net_revenue", "monthly_active_players", "payer_conversion_rate"],
        "month",
        ["title_id"],
    )
    assert values(run_metric_request(small, request)) == [
        (on("2026-01-01"), "T1", 30, 2, 0.5),
        (on("2026-02-01"), "T1", -10, None, None),
    ]


def test_applies_filter_and_groups_by_release(small):
    request = MetricRequest(
        ["session_count"], by=["release_id_in_effect"], where="is_valid_session"
    )
    assert values(run_metric_request(small, request)) == [(None, 1), ("R1", 1)]


def test_counts_are_zero_when_no_rows_match(small):
    request = MetricRequest(
        ["session_count", "valid_session_count", "play_minutes"],
        where="title_id = 'unlisted'",
    )
    assert values(run_metric_request(small, request)) == [(0, 0, None)]


@pytest.mark.parametrize(
    ("bad_request", "complaint"),
    [
        (MetricRequest(["daily_fun"]), "unknown metric"),
        (MetricRequest([]), "at least one"),
        (MetricRequest(["arppu"], "decade"), "unknown grain"),
        (
            MetricRequest(["payer_conversion_rate"], by=["network_type"]),
            "transaction_facts cannot be grouped by network_type",
        ),
    ],
)
def test_invalid_requests_are_rejected(small, bad_request, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_metric_request(small, bad_request)
