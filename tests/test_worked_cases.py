"""Test ties, nulls and boundary conditions in the analyses against hand-calculated results."""

from decimal import Decimal

from playledger.analyses import (
    accounts,
    acquisition,
    engagement,
    finance,
    live_ops,
    portfolio,
    purchases,
)
from playledger.learning.queries import player_clusters
from playledger.plans.build import build
from playledger.plans.warehouse import Warehouse, open_studio
from playledger.quality import latency, rules
from tests.builders import on, values, write_feeds


def played(start, player="P1", title="T1", **overrides):
    return {
        "session_start_at": start,
        "player_id": player,
        "title_id": title,
        **overrides,
    }


def paid(local_time, amount=10, player="P1", kind="iap", **overrides):
    row = {
        "transaction_at": local_time,
        "gross_amount_usd": amount,
        "player_id": player,
        "transaction_type": kind,
    }
    return row | overrides


def test_sessions_are_deduplicated_before_filtering_unknown_players(studio):
    raw_sessions = [
        played("2025-12-01", "erased", session_id="hidden", _loaded_at="2026-01-01"),
        played("2025-12-01", session_id="hidden", _loaded_at="2026-01-02"),
        played("2025-12-01", session_id="early"),
    ]
    data = studio(players=[{}], play_sessions=raw_sessions)
    assert values(
        rules.sessions_before_registration(data.enriched_sessions, data.players),
        "session_id",
    ) == ["early"]
    assert values(data.player_activity, "player_id", "lifetime_sessions") == [("P1", 1)]


def test_player_spend_above_ten_billion_does_not_overflow(spark, tmp_path):
    max_amount = "9999999999.99"
    total = Decimal("19999999999.98")
    sessions = [played("2026-01-10"), played("2026-01-10", "P2")]
    sales = [paid("2026-01-10", max_amount)] * 2
    feeds_dir = write_feeds(
        tmp_path / "feeds", players=[{}, {}], play_sessions=sessions, transactions=sales
    )
    warehouse = Warehouse(spark, str(tmp_path / "built"))
    assert values(
        build(open_studio(spark, feeds_dir), warehouse, ["player_dimension"]),
        "control_total",
    ) == [total]
    data = open_studio(spark, feeds_dir, warehouse.folder)
    assert total in values(
        finance.revenue_concentration(data.transaction_facts, data.players_with_spend),
        "net_usd",
    )
    assert values(
        accounts.churn_by_segment(data.player_dimension), "churned_live_service_usd"
    ) == [0, total]
    assert values(
        player_clusters(spark, feeds_dir, warehouse=warehouse.folder), "cluster_id"
    ) == [0, 1]


def test_purchase_attribution_breaks_start_time_ties_by_highest_session_id(studio):
    start = "2026-01-10 17:00"
    sessions = [
        played(start, session_end_at="2026-01-10 19:00"),
        played(start, session_end_at="2026-01-10 18:00"),
    ]
    sales = [
        paid("2026-01-10 11:59:59"),
        paid("2026-01-10 12:00"),
        paid("2026-01-10 13:00"),
    ]
    data = studio(players=[{}], play_sessions=sessions, transactions=sales)
    attributed_df = purchases.attribute_purchases_to_sessions(
        data.transactions, data.enriched_sessions
    )
    assert values(attributed_df.drop("player_id", "title_id")) == [
        ("T1", None, None, 0, False),
        ("T2", "S2", 0, 2, True),
        ("T3", "S2", 3600, 2, False),
    ]


def test_rolling_active_windows_span_exactly_seven_and_thirty_days(studio):
    sessions = [played("2026-01-10"), played("2026-01-10 23:59"), played("2026-01-12")]
    data = studio(
        players=[{}], titles=[{"launch_date": "2026-01-10"}], play_sessions=sessions
    )
    rows = values(
        engagement.rolling_active_players(data.enriched_sessions, data.titles).drop(
            "title_id"
        )
    )
    assert rows[0] == (on("2026-01-10"), 1, 1, 1, 1.0) and rows[32] == (
        on("2026-02-11"),
        0,
        0,
        0,
        None,
    )
    assert [sum(row[column] for row in rows) for column in (1, 2, 3)] == [
        2,
        2 + 7,
        2 + 30,
    ]


def test_player_flows_use_activity_before_window_and_count_returns_after_gap(studio):
    sessions = [
        played("2025-07-31 23:59"),
        played("2025-08-01"),
        played("2025-10-01"),
        played("2025-10-01", "P2"),
    ]
    flows_df = engagement.monthly_player_flows(
        studio(players=[{}, {}], play_sessions=sessions).enriched_sessions
    )
    august_to_november = [row[2:] for row in values(flows_df)[:4]]
    assert august_to_november == [
        (1, 0, 1, 0, 0),
        (0, 0, 0, 0, 1),
        (2, 1, 0, 1, 0),
        (0, 0, 0, 0, 2),
    ]


def test_audience_overlap_counts_neither_title_as_first_on_tie(studio):
    sessions = [
        played("2026-01-10"),
        played("2026-01-10", title="T2"),
        played("2026-01-10", "P3"),
    ]
    sessions += [
        played("2026-01-11", "P2"),
        played("2026-01-10", "P2", "T2"),
        played("2026-01-12", "P2", "T2"),
    ]
    overlap_df = engagement.title_audience_overlap(
        studio(players=[{}] * 3, play_sessions=sessions).enriched_sessions
    )
    assert values(overlap_df) == [("T1", "T2", 3, 2, 2, 2 / 3, 0, 1)]


def test_rollback_recovery_excludes_return_ten_days_later(studio):
    releases = [
        ("2026-02-01", True),
        ("2026-02-05", False),
        ("2026-02-10", False),
        ("2026-02-10", True),
    ]
    crashes = [
        played("2026-02-05", player, crashed_flag=True) for player in ("P1", "P2")
    ]
    data = studio(
        players=[{}, {}],
        releases=[
            {"released_at": day, "is_rollback": is_rollback}
            for day, is_rollback in releases
        ],
        play_sessions=[
            *crashes,
            played("2026-02-06"),
            played("2026-02-10"),
            played("2026-02-20", "P2"),
        ],
    )
    recovery_df = live_ops.rollback_recovery(data.releases, data.enriched_sessions)
    assert values(recovery_df) == [
        ("R1", "T1", None, 0, 0, 0, 0),
        ("R4", "T1", "R2", 3, 2, 2, 1),
    ]


def test_revenue_before_registration_counts_in_first_cohort_month(studio):
    sales = [
        paid("2026-05-01"),
        paid("2026-07-20", 4),
        paid("2026-08-31 19:59", 6, kind="refund"),
    ]
    data = studio(
        players=[{"registered_at": "2026-07-15"}] * 2,
        transactions=[*sales, paid("2026-08-31 20:00")],
    )
    ltv_df = acquisition.cohort_lifetime_value(data.players, data.transaction_facts)
    assert [row[1:] for row in values(ltv_df)] == [
        (None, 0, 2, 14, 14, 7.0, 1),
        (None, 1, 2, -6, 8, 4.0, 1),
    ]


def test_campaign_without_spend_or_players_has_null_rates(studio):
    data = studio(
        marketing_spend=[{"campaign_id": "A", "spend_usd": 10}] * 2
        + [{"campaign_id": "B"}],
        players=[
            {"acquisition_campaign_id": " A "},
            {"acquisition_campaign_id": "A"},
            {},
        ],
        play_sessions=[played("2026-01-29"), played("2026-01-28 23:59", "P2")],
        transactions=[
            paid("2026-02-01", 30),
            paid("2026-02-02", 25, kind="refund"),
            paid("2026-02-01", 9, "P3"),
        ],
    )
    roi_df = acquisition.campaign_roi(
        data.marketing, data.players, data.enriched_sessions, data.transaction_facts
    )
    assert values(roi_df) == [
        ("A", 20, 2, 1, 1, 5, 10.0, 0.25),
        ("B", 0, 0, 0, 0, 0, None, None),
    ]


def test_revenue_rollup_sums_amounts_and_counts_distinct_payers(studio):
    sales = [paid("2026-01-31 18:59", platform_fee_usd=3), paid("2026-01-31 19:00", 20)]
    data = studio(
        transactions=[
            *sales,
            paid("2026-02-02", 5, kind="chargeback", platform_fee_usd=1),
        ]
    )
    rollup_df = finance.monthly_revenue_rollup(data.transaction_facts).filter(
        "depth <= 1"
    )
    metrics = (
        "gross_sales_usd",
        "chargeback_usd",
        "net_revenue_usd",
        "studio_net_revenue_usd",
        "rows_without_fee",
    )
    assert values(rollup_df, "transaction_month", *metrics, "paying_players") == [
        (None, 30, 5, 25, 3, 1, 1),
        (on("2026-01-01"), 10, 0, 10, 7, 0, 1),
        (on("2026-02-01"), 20, 5, 15, -4, 1, 1),
    ]


def test_daily_activity_zero_fills_days_without_sessions_or_sales(studio):
    data = studio(
        players=[{}],
        play_sessions=[{}, {}, played("2026-08-06")],
        transactions=[paid("2026-01-10 19:00")],
    )
    daily_df = engagement.daily_activity(
        data.calendar_dimension, data.enriched_sessions, data.transaction_facts
    )
    rows = values(
        daily_df,
        "date_day",
        "active_players",
        "session_count",
        "paying_players",
        "net_revenue",
    )
    assert len(rows) == 370
    assert [row for row in rows if any(row[1:])] == [
        (on("2026-01-10"), 1, 2, 0, 0),
        (on("2026-01-11"), 0, 0, 1, 10),
    ]


def test_refunded_sku_has_same_rank_as_unsold_sku(studio):
    sales = [{"sku_id": "S1"}] * 2 + [
        {"sku_id": "S2"},
        {"sku_id": "S2", "transaction_type": "refund"},
    ]
    data = studio(skus=[{}] * 3, transactions=sales)
    rows = values(finance.sku_performance(data.transaction_facts, data.skus))
    assert [row[4:] for row in rows] == [
        (2, 1, 1, 0, 20, 0.0, 1),
        (1, 1, 0, 1, 0, 1.0, 2),
        (0, 0, 0, 0, 0, None, 2),
    ]


def test_payer_without_sessions_is_excluded_from_later_funnel_stages(studio):
    sales = [
        paid("2026-01-03"),
        paid("2026-01-09"),
        paid("2026-01-03", 0, "P2"),
        paid("2026-01-03", player="P3"),
    ]
    data = studio(
        players=[{}] * 3, play_sessions=[{}, {"player_id": "P2"}], transactions=sales
    )
    funnel_df = acquisition.purchase_funnel(
        data.players, data.sessions, data.transaction_facts
    )
    assert values(funnel_df) == [(on("2026-01-01"), None, 3, 2, 1, 1, 2.0)]


def test_review_at_release_time_counts_as_post_release(studio):
    ratings = {
        "2026-01-31": 1,
        "2026-02-01": 2,
        "2026-02-11": 5,
        "2026-02-12": 10,
        "2026-02-21": 1,
    }
    reviews = [
        {"reviewed_at": day, "rating": rating} for day, rating in ratings.items()
    ]
    data = studio(
        releases=[{"released_at": "2026-02-11"}, {"released_at": "2026-06-01"}],
        reviews=reviews,
    )
    rows = values(live_ops.rating_change_by_release(data.releases, data.reviews))
    assert [row[3:] for row in rows] == [
        (1, 1, 2.0, 5.0, 3.0),
        (0, 0, None, None, None),
    ]


def test_next_day_load_is_not_late_across_month_boundary(studio):
    times = [
        ("2026-01-31", "2026-02-01 23:00"),
        ("2026-01-31 23:00", "2026-02-02"),
        ("2026-02-01", "2026-02-06"),
    ]
    scores = [
        {"submitted_at": event_ts, "_loaded_at": load_ts}
        for event_ts, load_ts in [*times, (None, "2026-02-01")]
    ]
    latency_df = latency.compute_feed_latency(studio(high_scores=scores).cleaned_feeds)
    assert values(latency_df) == [("raw_high_scores", on("2026-02-01"), 4, 2, 1, 5)]


def test_sunset_shortlist_flags_decline_only_when_players_and_revenue_both_drop(studio):
    player_days = [
        ("2026-02-06", "P1"),
        ("2026-05-06", "P2"),
        ("2026-08-04", "P1"),
        ("2026-08-05", "P2"),
    ]
    sessions = [
        played(day, player, title)
        for day, player in player_days
        for title in ("T1", "T2")
    ]
    sales = [
        paid("2026-05-06 19:59"),
        paid("2026-05-06 20:00", 4),
        paid("2026-03-01", kind="refund", title_id="T3"),
    ]
    data = studio(
        titles=[{}] * 3, players=[{}, {}], play_sessions=sessions, transactions=sales
    )
    shortlist_df = portfolio.sunset_shortlist(
        data.title_dimension, data.enriched_sessions, data.transaction_facts
    )
    assert values(shortlist_df.drop("title_name", "sunset_date")) == [
        ("T1", "declining", 0, 2, 1, 10, 4, -0.5, -0.6, True, False),
        ("T3", "sunset_candidate", None, 0, 0, -10, 0, None, None, False, False),
    ]


def test_weekend_lift_includes_inactive_days_since_launch(studio):
    saturday, monday = "2026-08-01", "2026-08-03"
    sessions = [
        played(saturday),
        played(saturday),
        played(monday, duration_seconds=0),
        played("2026-07-31"),
    ]
    titles = [{"launch_date": saturday}, {"launch_date": "2027-01-01"}]
    data = studio(titles=titles, players=[{}], play_sessions=sessions)
    assert values(portfolio.weekend_lift(data.titles, data.enriched_sessions)) == [
        ("T1", "active_players", 2, 3, 0.5, 1 / 3, 1.5),
        ("T1", "sessions", 2, 3, 1.0, 1 / 3, 3.0),
        ("T1", "valid_minutes", 2, 3, 10.0, 0.0, None),
        *(
            ("T2", metric, 0, 0, None, None, None)
            for metric in ("active_players", "sessions", "valid_minutes")
        ),
    ]
