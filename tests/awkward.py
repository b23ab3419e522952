"""Small, randomly generated test feeds that exercise the boundary conditions of every rule.

Values are drawn from short lists, so ties, duplicates and boundary values are common. Nullable columns
are often null, a third of the rows are skewed to one player, and timestamps include fractional seconds.
"""

import random
from datetime import datetime, timedelta

DAYS = (
    "2025-07-03 2025-07-31 2025-08-01 2025-10-23 2025-11-02 2025-11-12 2025-12-31 2026-01-01 2026-01-08 2026-01-29 "
    "2026-02-04 2026-02-05 2026-03-08 2026-04-01 2026-05-06 2026-05-07 2026-06-05 2026-06-06 2026-07-05 2026-07-06 "
    "2026-08-05 2026-08-06 2026-09-01"
).split()
TIMES = "00:00 00:00 00:40 01:30 02:30 05:59:59.999999 06:00 06:00:00.5 18:00 19:00 20:00 23:50 23:59:59.25".split()
PLAYERS = [f"P{number:02d}" for number in range(40)] + ["p00", "Pé", "P00 "]
TITLES = ["T1", "T2", "T3", "T10", "t1", "Tü"]
PLATFORMS = ["pc_store", "console_store", "phone_store"]
CHANNELS = [
    "organic",
    " Paid Social ",
    "paid_social",
    "INFLUENCER",
    "two  spaces",
    "",
    "\torganic",
]
COUNTRIES = [" de", "GB ", "jp", "BR", "KR", "NA", "", "  ", "\tus", "é"]
STATUSES = ["active", "active", "dormant", "churned", "banned", "Banned", "suspended"]
EDGE_CASE_TEXTS = [
    "plain",
    "  padded ",
    "",
    " ",
    'a "quote", too',
    "two\nlines",
    "crlf\r\nend\r",
    "back\\slash\\",
    "#1 雲雀 🎮",
]
SCORES = [
    -5,
    0,
    1,
    100,
    100,
    100,
    250,
    999,
    10**37,
    10**37 + 1,
    10**38 - 1,
    -(10**38) + 1,
]
SKUS = ["SKU1", "SKU2", "SK-2", "SKUSKU", "SK-SKU", "plain"]


def generate_edge_case_feeds(seed):
    """Generate records for every feed, keyed by feed name without the ``raw_`` prefix."""
    rng = random.Random(seed)
    choice = rng.choice

    def nullable(options):
        return None if rng.random() < 0.15 else choice(options)

    def random_timestamp():
        return datetime.fromisoformat(f"{choice(DAYS)} {choice(TIMES)}")

    def random_flag():
        return nullable([True, False, False])

    def make_event():
        return {
            "player_id": choice(
                [PLAYERS[0], choice(PLAYERS[:8]), choice([*PLAYERS[5:], "erased"])]
            ),
            "title_id": choice(["T1", choice([*TITLES[1:], "unlisted"])]),
            "platform": choice([*PLATFORMS, "web"]),
            "_loaded_at": choice(DAYS),
        }

    def make_session():
        start = random_timestamp()
        return make_event() | {
            "session_id": f"S{rng.randrange(900)}",
            "player_id": nullable([make_event()["player_id"]]),
            "session_start_at": start,
            "session_end_at": nullable([start, start + timedelta(hours=5)]),
            "duration_seconds": nullable(
                [-45, 0, 1, 59, 600, 600, 3_600, *[21_600] * 3, 21_601, 172_800]
            ),
            "device_model": nullable(EDGE_CASE_TEXTS[:3]),
            "app_version": nullable(["1.0", "1.1", "", "  ", " 1.0"]),
            "country_code": nullable(COUNTRIES),
            "levels_completed": nullable([0, 3]),
            "crashed_flag": random_flag(),
            "network_type": nullable(["wifi", "cellular", "WiFi"]),
        }

    def make_transaction():
        return make_event() | {
            "transaction_at": random_timestamp(),
            "transaction_type": choice(
                "iap iap season_pass dlc premium_purchase refund chargeback Refund gift".split()
            ),
            "sku_id": nullable(
                [*["SKU1"] * 6, *SKUS, " SKU1 ", "SK-1", "SK-SK-", "sku1", "", " "]
            ),
            "gross_amount_usd": choice(
                ["0", "0.01", "0.50", "49.99", "50", "50", "50", "299.99", "300"]
            ),
            "platform_fee_usd": nullable(["0", "0.15", "15"]),
            "currency_code": nullable(["USD", "EUR"]),
            "local_amount": nullable(["0.50", "1330"]),
            "payment_method": nullable(["card", "voucher"]),
            "is_first_purchase": random_flag(),
        }

    def make_score():
        return make_event() | {
            "leaderboard_id": nullable(["cup", "cup", "endless", "Cup", ""]),
            "score_value": nullable([choice(SCORES), rng.randrange(400)]),
            "submitted_at": nullable([random_timestamp(), DAYS[7], DAYS[-4]]),
            "is_verified": random_flag(),
            "flagged_for_cheating": nullable([True, False, False, False, False]),
        }

    def make_review():
        return make_event() | {
            "rating": nullable([0, 1, 4, 5, 10]),
            "review_text_length": nullable([0, 80]),
            "reviewed_at": nullable([random_timestamp()]),
            "is_recommended": random_flag(),
            "playtime_at_review_hours": nullable(["0", "12.5"]),
        }

    def make_player(player_id):
        return {
            "player_id": player_id,
            "registered_at": random_timestamp(),
            "country_code": nullable(COUNTRIES),
            "acquisition_channel": nullable(CHANNELS),
            "acquisition_campaign_id": nullable(["C1", " C1 ", "C2", "c2", ""]),
            "birth_year": nullable([1900, 2004]),
            "email": nullable(
                [
                    "",
                    " ",
                    *(
                        f"{prefix}{rng.randrange(12)}@mail.example"
                        for prefix in (" É", "é", "x", "y")
                    ),
                ]
            ),
            "account_status": nullable(STATUSES),
            "last_login_at": nullable([random_timestamp()]),
        }

    def make_title(title_id):
        return {
            "title_id": title_id,
            "title_name": choice(EDGE_CASE_TEXTS),
            "genre": nullable(EDGE_CASE_TEXTS),
            "monetization_model": nullable(
                ["premium", "f2p", "premium_plus_dlc", "undecided"]
            ),
            "launch_date": choice(
                [
                    "2020-12-31",
                    "2025-08-04",
                    "2025-08-05",
                    "2026-05-06",
                    "2026-05-07",
                    "2026-09-01",
                ]
            ),
            "list_price_usd": nullable(["9", "19.99"]),
            "is_live_service": choice([True, False]),
            "sunset_date": nullable(["2026-10-01"]),
        }

    def make_release():
        return {
            "title_id": choice(["T1", "T1", "T2", "T3", "unlisted"]),
            "app_version": nullable(["1.0", "1.1", "2.0", " "]),
            "released_at": choice(
                [
                    random_timestamp(),
                    choice(DAYS[3:8]),
                    choice(["2019-01-01", "2031-01-01"]),
                ]
            ),
            "release_type": nullable(["major", "hotfix", "beta"]),
            "release_notes": nullable(EDGE_CASE_TEXTS),
            "dev_days_estimated": nullable([0, 10, 800]),
            "dev_days_actual": nullable([0, 13, 14, 743, 857]),
            "is_rollback": random_flag(),
        }

    def make_campaign_week():
        return {
            "campaign_id": choice(["C1", "C2", "C3"]),
            "title_id": choice(["T1", "unlisted"]),
            "channel": nullable(CHANNELS),
            "week_start_date": choice(DAYS),
            "spend_usd": nullable(["0", "120.05"]),
            **{
                name: nullable([0, 7, 900])
                for name in ("impressions", "clicks", "installs")
            },
        }

    # Records with the same session ID, start time and load time must be exact duplicates.
    sessions_by_key = {
        (s["session_id"], s["session_start_at"], s["_loaded_at"]): s
        for s in (make_session() for _ in range(1_200))
    }
    sessions = [
        *sessions_by_key.values(),
        *rng.choices(list(sessions_by_key.values()), k=60),
    ]
    rng.shuffle(sessions)
    return {
        "platforms": [
            {
                "platform": name,
                "platform_family": choice(["pc", "arcade"]),
                "storefront_fee_rate": choice(["0.125", "0.31"]),
            }
            for name in PLATFORMS
        ],
        "titles": [make_title(title_id) for title_id in [*TITLES, "never_played"]],
        "title_platforms": [
            {
                "title_id": title_id,
                "platform": name,
                "platform_launch_date": choice(DAYS),
                "store_page_url": nullable(EDGE_CASE_TEXTS),
            }
            for title_id in [*TITLES[:4], "unlisted"]
            for name in [*PLATFORMS[1:], "closed_store"]
        ],
        "skus": [
            {
                "sku_id": sku,
                "title_id": choice(["T1", "unlisted"]),
                "sku_name": nullable(EDGE_CASE_TEXTS),
                "price_usd": "0.50",
            }
            | {
                "sku_category": nullable(
                    ["cosmetic", "expansion", "battle_pass", "bundle"]
                ),
                "is_active": random_flag(),
            }
            for sku in SKUS
        ],
        "players": [make_player(player_id) for player_id in [*PLAYERS, "never_seen"]],
        "player_extracts": [
            {
                "player_id": player_id,
                "account_status": nullable(STATUSES),
                "last_login_at": random_timestamp(),
                "_loaded_at": day,
            }
            for player_id in PLAYERS
            for day in DAYS[2::4]
            if rng.random() < 0.8
        ],
        "releases": [make_release() for _ in range(50)],
        "play_sessions": sessions,
        "transactions": [
            make_transaction() | {"transaction_id": f"X{number}"}
            for number in range(900)
        ],
        "high_scores": [
            make_score() | {"score_id": f"H{number}"} for number in range(900)
        ],
        "reviews": [make_review() for _ in range(80)]
        + [{"title_id": "never_played", "rating": 3, "reviewed_at": DAYS[-3]}],
        "marketing_spend": [make_campaign_week() for _ in range(40)],
    }
