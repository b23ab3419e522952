"""Test report edge cases against hand-calculated results."""

from decimal import Decimal

from tests.builders import on, values


def test_empty_month_is_reported_and_included_in_month_over_month_deltas(studio):
    tables = studio(
        titles=[{"launch_date": "2026-06-30"}],
        players=[{}],
        play_sessions=[
            {"session_start_at": day}
            for day in ("2026-05-31", "2026-06-01", "2026-08-31")
        ],
        transactions=[{"transaction_at": "2026-06-15"}],
    )
    columns = (
        "activity_month",
        "monthly_active_players",
        "arpu_usd",
        "map_mom_delta",
        "net_revenue_mom_delta",
    )
    assert values(tables.title_performance, *columns) == [
        (on("2026-06-01"), 1, 10, None, None),
        (on("2026-07-01"), 0, None, -1, -10),
        (on("2026-08-01"), 1, 0, 1, 0),
    ]


def test_unplayed_title_reviews_are_counted_in_report_but_not_dimension(studio):
    tables = studio(titles=[{}], reviews=[{"rating": 4, "reviewed_at": "2026-01-05"}])
    assert values(tables.title_dimension, "review_count", "avg_review_rating") == [
        (0, None)
    ]
    assert sum(values(tables.title_performance, "review_count")) == 1


def test_studio_kpis_cover_thirteen_months_and_include_payers_without_sessions(studio):
    tables = studio(
        players=[{}, {}],
        play_sessions=[{}],
        transactions=[{}, {"player_id": "erased", "gross_amount_usd": 30}],
        marketing_spend=[{"week_start_date": "2026-01-26", "spend_usd": "10.01"}],
    )
    columns = (
        "activity_month",
        "payer_conversion_rate",
        "top_player_revenue_share",
        "blended_cac_usd",
    )
    monthly_kpis = values(tables.studio_kpis, *columns)
    assert len(monthly_kpis) == 13
    assert monthly_kpis[5:7] == [
        (on("2026-01-01"), 2, Decimal("0.75"), Decimal("5.01")),
        (on("2026-02-01"), None, None, None),
    ]


def test_legacy_sku_ids_map_to_other_and_refunds_use_their_transaction_month(studio):
    refund = {
        "sku_id": "SKU1",
        "transaction_type": "refund",
        "transaction_at": "2026-01-31 20:00",
    }
    tables = studio(
        skus=[{"sku_id": "SKU1", "sku_category": "cosmetic"}],
        transactions=[
            {"sku_id": " SKU1"},
            {"sku_id": "SK-1"},
            refund,
        ],
    )
    assert values(
        tables.monetization,
        "activity_month",
        "purchase_category",
        "net_revenue_usd",
        "refund_rate",
    ) == [
        (on("2026-01-01"), "cosmetic", 10, 0),
        (on("2026-01-01"), "other", 10, 0),
        (on("2026-02-01"), "cosmetic", -10, None),
    ]


def test_regression_flag_is_null_with_insufficient_data(studio):
    on_time = {
        "released_at": "2026-01-10",
        "dev_days_estimated": 10,
        "dev_days_actual": 13,
    }
    releases = [
        on_time,
        on_time | {"title_id": "unplayed"},
        on_time | {"title_id": "unplayed", "dev_days_actual": 14},
    ]
    health = studio(releases=releases, players=[{}], play_sessions=[{}]).release_health
    assert values(health, "release_id", "regressed_release") == [
        ("R1", False),
        ("R2", None),
        ("R3", True),
    ]


def test_overlapping_release_windows_share_sessions_and_revenue(studio):
    releases = [{"released_at": "2026-01-08"}, {"released_at": "2026-01-12"}]
    health = studio(
        releases=releases, players=[{}], play_sessions=[{}], transactions=[{}]
    ).release_health
    columns = (
        "sessions_10d_before",
        "sessions_10d_after",
        "net_revenue_10d_before",
        "net_revenue_10d_after",
    )
    assert values(health, "release_id", *columns) == [
        ("R1", 0, 1, 0, 10),
        ("R2", 1, 0, 10, 0),
    ]


def test_retention_is_null_for_future_weeks_and_zero_for_null_channel(studio):
    players = [
        {"registered_at": "2026-08-02", "acquisition_channel": channel}
        for channel in ("organic", "organic", None)
    ]
    sessions = [
        {"player_id": player, "session_start_at": day}
        for player in ("P1", "P3")
        for day in ("2026-08-02", "2026-08-09")
    ]
    retention = studio(players=players, play_sessions=sessions).cohort_retention
    columns = (
        "acquisition_channel",
        "week_offset",
        "cohort_size",
        "retained_players",
        "retention_rate",
    )
    assert values(retention.filter("week_offset < 2"), *columns) == [
        (None, 0, 1, 0, 0),
        (None, 1, 1, 0, None),
        ("organic", 0, 2, 1, Decimal("0.5")),
        ("organic", 1, 2, 1, None),
    ]


def test_standings_exclude_players_with_only_flagged_scores(studio):
    flagged = {"score_value": 999, "flagged_for_cheating": True}
    scores = [
        {"score_value": 5},
        {"score_value": 7},
        flagged | {"title_id": "T2"},
        flagged | {"player_id": "P2"},
    ]
    standings = studio(high_scores=scores).leaderboard_standings
    assert values(
        standings, "player_id", "best_score", "legit_submissions", "flagged_submissions"
    ) == [("P1", 7, 2, 1)]
