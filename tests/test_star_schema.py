"""Test data cleaning, fact tables and dimension tables against hand-calculated results."""

from dataclasses import replace
from decimal import Decimal

from playledger.settings import DEFAULTS, Settings
from playledger.warehouse import queries
from tests.builders import at, on, values, write_feeds


def test_player_text_is_normalized(studio):
    # The email addresses are synthetic test data.
    columns = (
        "country_code",
        "acquisition_channel",
        "acquisition_campaign_id",
        "email",
    )
    raw = [
        (" fr ", " Cross Promo", " Ad7 ", " Kim@Mail.Example "),
        ("  ", "", " ", " "),
        ("\tna", None, None, None),
    ]
    players = studio(players=[dict(zip(columns, row)) for row in raw]).players
    assert values(players, "player_id", *columns[:3], "email_address") == [
        ("P1", "FR", "cross_promo", "Ad7", "kim@mail.example"),
        ("P2", None, "", None, ""),
        ("P3", "\tNA", None, None, None),
    ]


def test_session_deduplication_keeps_earliest_loaded_row_unchanged(studio):
    first = {
        "session_id": "S",
        "_loaded_at": "2026-01-11",
        "session_start_at": "2026-01-10 12:00",
    }
    same_load = first | {
        "session_start_at": "2026-01-10 13:00",
        "device_model": "same load",
    }
    correction = first | {
        "_loaded_at": "2026-01-12",
        "session_start_at": "2026-01-09",
        "device_model": "correction",
    }
    sessions = studio(play_sessions=[correction, first, same_load, first]).sessions
    assert values(sessions, "session_start_at", "device_model") == [
        (at("2026-01-10 12:00"), None)
    ]


def test_facts_drop_sessions_but_keep_transactions_for_unknown_players(studio):
    orphan = {"session_id": "S", "player_id": "erased", "_loaded_at": "2026-01-11"}
    tables = studio(
        players=[{}],
        play_sessions=[orphan, {"session_id": "S"}, {"player_id": None}],
        transactions=[orphan],
    )
    assert (tables.session_facts.count(), tables.transaction_facts.count()) == (0, 1)


def test_session_validity_depends_only_on_duration(studio):
    sessions = [
        {"duration_seconds": seconds, "crashed_flag": True}
        for seconds in (None, 0, 1, 21_600, 21_601)
    ]
    facts = studio(players=[{}], play_sessions=sessions).session_facts
    assert [valid for _, valid in values(facts, "session_id", "is_valid_session")] == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_transaction_type_determines_amount_sign_and_revenue_stream(studio):
    expected = {
        "Refund": (40, 28, None, False),
        "chargeback": (-40, -28, "reversal", True),
        "dlc": (40, 28, "catalog", False),
        "iap": (40, 28, "live_service", True),
        "premium_purchase": (40, 28, "catalog", False),
        "refund": (-40, -28, "reversal", True),
        "season_pass": (40, 28, "live_service", True),
    }
    tables = studio(
        transactions=[
            {"transaction_type": kind, "gross_amount_usd": 40, "platform_fee_usd": 12}
            for kind in expected
        ]
    )
    columns = (
        "net_amount_usd",
        "studio_net_revenue_usd",
        "revenue_stream_group",
        "is_live_service_revenue",
    )
    assert {
        row[0]: row[1:]
        for row in values(tables.transaction_facts, "transaction_type", *columns)
    } == expected
    assert set(values(tables.transactions, "gross_amount_usd_signed")) == {-40}


def test_payer_tier_lower_bounds_are_inclusive(studio):
    tiers = {
        "0": "non_payer",
        "0.01": "minnow",
        "49.99": "minnow",
        "50": "dolphin",
        "299.99": "dolphin",
        "300": "whale",
    }
    spend = studio(
        transactions=[
            {"player_id": amount, "gross_amount_usd": amount} for amount in tiers
        ]
    ).player_spend
    assert dict(values(spend, "player_id", "payer_segment")) == tiers


def test_premium_purchase_does_not_raise_payer_tier_but_its_refund_lowers_it(studio):
    premium = {"transaction_type": "premium_purchase", "gross_amount_usd": 500}
    iap = {"gross_amount_usd": 510}
    refund = premium | {"transaction_type": "refund"}
    spend = studio(
        transactions=[premium, iap, refund, premium | {"player_id": "P2"}]
    ).player_spend
    assert values(
        spend,
        "player_id",
        "live_service_net_usd",
        "lifetime_net_revenue_usd",
        "payer_segment",
    ) == [
        ("P1", 10, 510, "minnow"),
        ("P2", 0, 500, "non_payer"),
    ]


def test_scores_with_true_or_null_cheating_flag_are_unranked(studio):
    scores = [
        {"score_value": 900, "flagged_for_cheating": flag} for flag in (True, None)
    ]
    scores += [{"score_value": score} for score in (70, 70, 60, None)] + [
        {"score_value": 1, "leaderboard_id": None}
    ]
    assert values(
        studio(high_scores=scores).score_facts,
        "score_id",
        "leaderboard_rank",
        "score_percentile",
    ) == [
        ("S1", None, None),
        ("S2", None, None),
        ("S3", 1, Decimal("0.6667")),
        ("S4", 1, Decimal("0.6667")),
        ("S5", 3, Decimal("0.3333")),
        ("S6", 4, 0),
        ("S7", 1, 0),
    ]


def test_release_is_flagged_when_crash_rate_rises_over_five_points_or_sessions_drop(
    studio,
):
    def make_sessions(title, day, session_count, crash_count):
        return [
            {
                "title_id": title,
                "session_start_at": day,
                "crashed_flag": n < crash_count,
            }
            for n in range(session_count)
        ]

    post_release = {
        "exactly_five": (20, 3),
        "just_over": (33, 5),
        "fewer_sessions": (19, 0),
    }
    sessions = [
        s
        for title in post_release
        for s in make_sessions(title, "2026-01-10", 20, 2)
        + make_sessions(title, "2026-01-20", *post_release[title])
    ]
    releases = [
        {"title_id": title, "released_at": "2026-01-20"}
        for title in [*post_release, "unplayed"]
    ]
    facts = studio(
        players=[{}], play_sessions=sessions, releases=releases
    ).release_facts
    assert dict(values(facts, "title_id", "made_engagement_worse")) == {
        "exactly_five": False,
        "just_over": True,
        "fewer_sessions": True,
        "unplayed": False,
    }


def test_favorites_include_invalid_sessions_and_break_ties_by_lowest_id(studio):
    rows = [("T2", "b", 0), ("T2", "c", 0), ("T1", "c", 90), ("T3", "b", 30)]
    sessions = [
        dict(zip(("title_id", "platform", "duration_seconds"), row)) for row in rows
    ]
    activity = studio(players=[{}], play_sessions=sessions).player_activity
    columns = (
        "favorite_title_id",
        "primary_platform_id",
        "lifetime_play_minutes",
        "distinct_titles_played",
    )
    assert values(activity, *columns) == [("T2", "b", 2, 3)]


def test_lifecycle_stage_boundaries(studio):
    # Keys are (days since launch, days since last session, recent player count).
    stages = {
        (90, 0, 0): "launch_window",
        (91, 0, 0): "growth",
        (365, 99, 1): "growth",
        (366, 61, 5): "sunset_candidate",
        (366, 0, 0): "sunset_candidate",
        (366, 60, 5): "mature",
        (366, 60, 4): "declining",
    }
    titles = [
        {"title_id": str(case), "launch_date": DEFAULTS.days_back(case[0])}
        for case in stages
    ]
    sessions = [
        {
            "title_id": str(case),
            "player_id": f"P{player + 1}",
            "session_start_at": DEFAULTS.days_back(case[1]),
        }
        for case in stages
        for player in range(case[2])
    ]
    dimension = studio(
        titles=titles, players=[{}] * 5, play_sessions=sessions
    ).title_dimension
    assert dict(values(dimension, "title_id", "lifecycle_stage")) == {
        str(case): stage for case, stage in stages.items()
    }


def test_churn_uses_last_session_including_future_dated_sessions(studio):
    idle_days = {"P1": 30, "P2": 31, "P3": -2}
    sessions = [
        {"player_id": player, "session_start_at": DEFAULTS.days_back(days)}
        for player, days in idle_days.items()
    ]
    dimension = studio(
        players=[{"account_status": "active"}] * 4, play_sessions=sessions
    ).player_dimension
    assert values(dimension, "days_since_last_session", "is_churned") == [
        (None, True),
        (-2, False),
        (30, False),
        (31, True),
    ]
    assert "email_address" not in dimension.columns


def test_calendar_dimension_range_and_attributes(studio):
    days = values(studio().calendar_dimension)
    assert (len(days), sum(day[-1] for day in days), days[-1][0]) == (
        459,
        370,
        on("2026-11-02"),
    )
    period_starts = (on("2025-07-28"), on("2025-08-01"), on("2025-07-01"))
    assert days[2] == (
        on("2025-08-03"),
        2025,
        3,
        8,
        "Aug",
        3,
        7,
        "Sun",
        True,
        *period_starts,
        True,
    )


def test_revision_override_changes_additional_fee(studio):
    assert values(studio(platforms=[{}]).platform_dimension, "additional_fee") == [3]
    overridden = studio(replace(DEFAULTS, revision_override=4), platforms=[{}])
    assert values(overridden.platform_dimension, "additional_fee") == [4]


def test_calendar_reports_activity_outside_its_date_range(spark, tmp_path):
    start_times = [
        "2025-12-31 23:59:59",
        "2026-01-01",
        "2026-01-09 23:59:59",
        "2026-01-10",
        "2026-01-10",
    ]
    sessions = [
        {"session_id": "again", "session_start_at": start} for start in start_times
    ]
    sales = [
        {"transaction_at": local_time}
        for local_time in ("2025-12-31 19:00", "2026-01-09 18:59", "2026-01-09 19:00")
    ]
    data_dir = write_feeds(tmp_path, play_sessions=sessions, transactions=sales)
    uncovered_counts = []
    settings = Settings(on("2026-01-01"), on("2026-01-05"), on("2026-01-10"))
    days = queries.calendar_dimension(
        spark, data_dir, settings=settings, on_uncovered=uncovered_counts.append
    )
    assert values(days, "is_within_history_window") == [False] * 4 + [True] * 5
    assert uncovered_counts == [{"raw_play_sessions": 3, "raw_transactions": 1}]
