"""Test the analyses against hand-computed results."""

from decimal import Decimal

import pytest

from playledger.analyses import (
    accounts,
    engagement,
    fair_play,
    finance,
    live_ops,
    purchases,
)
from tests.builders import at, on, values


def test_list_prices_round_half_away_from_zero(studio):
    dataset = studio(
        platforms=[{"platform": "pc_store", "storefront_fee_rate": "0.3"}],
        players=[{"country_code": " br"}],
        transactions=[
            {"gross_amount_usd": "0.15", "platform_fee_usd": "0.04"},
            {"player_id": "erased", "platform": "web"},
        ],
    )
    assert values(
        finance.price_transactions(
            dataset.transactions, dataset.platforms, dataset.players
        )
    ) == [
        ("T1", Decimal("0.05"), Decimal("-0.01"), "BRL", Decimal("0.77")),
        ("T2", None, None, "USD", 10),
    ]


def test_second_reversal_of_same_sale_is_flagged_as_repeat(studio):
    timeline = [
        ("refund", 1),
        ("iap", 2),
        ("refund", 2),
        ("chargeback", 3),
        ("iap", 4),
        ("refund", 5),
    ]
    dataset = studio(
        transactions=[
            {"transaction_type": txn_type, "transaction_at": f"2026-01-0{day}"}
            for txn_type, day in timeline
        ]
    )
    assert values(
        purchases.match_reversals_to_sales(dataset.transactions).drop("sale_month")
    ) == [
        ("T1", None, None, False),
        ("T3", "T2", 0, False),
        ("T4", "T2", 86_400, True),
        ("T6", "T5", 86_400, False),
    ]


def test_peak_concurrency_handles_adjacent_and_cross_midnight_sessions(studio):
    start_times = [
        "2026-01-10 23:40",
        "2026-01-10 23:50",
        "2026-01-11 23:55",
        "2026-01-11 23:56",
    ]
    dataset = studio(
        players=[{}],
        play_sessions=[{"session_start_at": start} for start in start_times],
    )
    assert values(engagement.peak_concurrent_sessions(dataset.enriched_sessions)) == [
        ("T1", on("2026-01-10"), 1, at("2026-01-10 23:40")),
        ("T1", on("2026-01-11"), 2, at("2026-01-11 23:56")),
        ("T1", on("2026-01-12"), 2, at("2026-01-12 00:00")),
    ]


def test_backfilled_app_version_applies_from_start_of_release_day(studio):
    releases = [
        {"released_at": f"2026-01-{day} 18:00", "app_version": f"v{day}"}
        for day in (10, 20)
    ]
    sessions = [
        {"session_start_at": "2026-01-02"},
        {"session_start_at": "2026-01-20 01:00", "app_version": " "},
    ]
    dataset = studio(
        releases=releases,
        play_sessions=[*sessions, {"title_id": "T2"}, {"app_version": "own"}],
    )
    backfilled_df = live_ops.backfill_app_version(dataset.sessions, dataset.releases)
    assert values(backfilled_df, "session_id", "app_version") == [
        ("S1", "v10"),
        ("S2", "v20"),
        ("S3", "1.0.0"),
        ("S4", "own"),
    ]


def test_status_forecast_applies_transition_rates_at_each_step(studio):
    status_history = {
        "P1": ("active", "active"),
        "P2": ("active", "banned"),
        "P3": ("dormant", None),
    }
    extracts = [
        {"player_id": player_id, "account_status": status, "_loaded_at": day}
        for player_id, statuses in status_history.items()
        for status, day in zip(statuses, ("2026-01-05", "2026-02-05"))
    ]
    forecast_df = accounts.status_forecast(
        studio(player_extracts=extracts).raw("raw_player_extracts"), steps=2
    )
    final_counts = dict(
        values(
            forecast_df.filter("step_number = 2"), "account_status", "expected_accounts"
        )
    )
    assert final_counts == {"active": 0.25, "dormant": 0, "churned": 0, "banned": 1.75}


def test_skill_is_invariant_to_leaderboard_scale(studio):
    def compute_ratings(scale):
        score_rows = [
            ("P1", "a", 10),
            ("P2", "a", 40),
            ("P2", "b", 7 * scale),
            ("P3", "b", 21 * scale),
        ]
        scores = [
            dict(zip(("player_id", "leaderboard_id", "score_value"), row))
            for row in score_rows
        ]
        return dict(
            values(
                fair_play.cross_leaderboard_skill(
                    studio(high_scores=scores).scores, passes=3
                ).drop("boards")
            )
        )

    ratings = compute_ratings(1)
    assert ratings["P1"] < ratings["P2"] < ratings["P3"]
    assert compute_ratings(10**30) == pytest.approx(ratings)


def test_links_accounts_by_email_and_flagged_score_but_not_via_deleted_accounts(studio):
    # These email addresses are synthetic.
    emails = ["twin@mail.example", " TWIN@mail.example", "other@mail.example", "", ""]
    players = [
        {"email": email, "account_status": "banned" if "other" in email else None}
        for email in emails
    ]
    shared_scores = [
        ("P2", 1),
        ("P3", 1),
        ("P3", 2),
        ("erased", 2),
        ("erased", 3),
        ("P4", 3),
    ]
    flagged_fields = {"flagged_for_cheating": True, "submitted_at": "2026-01-01"}
    dataset = studio(
        players=players,
        high_scores=[
            flagged_fields | {"player_id": player_id, "score_value": score}
            for player_id, score in shared_scores
        ],
    )
    assert values(fair_play.linked_account_groups(dataset.players, dataset.scores)) == [
        (player_id, "P1", 3, 1) for player_id in ("P1", "P2", "P3")
    ]
