"""Test that streaming jobs match their reference implementations despite out-of-order data and failures."""

from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from playledger.catalog import STREAMS
from playledger.plans.studio import Studio
from tests.awkward import generate_edge_case_feeds
from tests.builders import at, write_landing_files, values

STREAMED_FEEDS = ("play_sessions", "transactions", "high_scores")


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups.items()


def collect_valid_sessions(studio):
    return [
        s
        for s in studio.sessions.collect()
        if s.player_id and 1 <= (s.duration_seconds or 0) <= 21_600
    ]


def session_facts(studio):
    return values(studio.session_facts)


def crash_alerts(studio):
    windows = defaultdict(list)
    for session in studio.sessions.collect():
        start = session.session_start_at
        latest_window_start = start.replace(
            hour=start.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        for hours in (0, 6, 12, 18):
            windows[
                session.title_id, latest_window_start - timedelta(hours=hours)
            ].append(bool(session.crashed_flag))
    for window, crash_flags in windows.items():
        if len(crash_flags) >= 5 and 100 * sum(crash_flags) > 15 * len(crash_flags):
            yield *window, len(crash_flags), sum(crash_flags), sum(crash_flags) / len(
                crash_flags
            )


def play_visits(studio):
    def get_end_time(sessions):
        return max(
            s.session_start_at + timedelta(seconds=s.duration_seconds) for s in sessions
        )

    for player, sessions in group_rows(
        collect_valid_sessions(studio), lambda s: s.player_id
    ):
        visits = []
        for session in sorted(sessions, key=lambda s: s.session_start_at):
            if not visits or session.session_start_at >= get_end_time(
                visits[-1]
            ) + timedelta(minutes=30):
                visits.append([])
            visits[-1].append(session)
        for visit in visits:
            yield player, visit[0].session_start_at, get_end_time(visit), len(
                visit
            ), len({s.title_id for s in visit})


def daily_revenue(studio):
    facts = studio.transaction_facts.collect()
    for key, rows in group_rows(
        facts, lambda t: (t.transaction_date, t.title_id, t.revenue_stream_group)
    ):
        revenues = [
            t.studio_net_revenue_usd for t in rows if t.platform_fee_usd is not None
        ]
        payers = {t.player_id for t in rows if t.net_amount_usd > 0}
        yield *key, len(rows), sum(t.net_amount_usd for t in rows), (
            sum(revenues) if revenues else None
        ), len(payers)


def payer_segments(studio):
    segments = dict(values(studio.player_spend, "player_id", "payer_segment"))
    transactions = studio.transaction_facts.filter("is_live_service_revenue").collect()
    for player, rows in group_rows(transactions, lambda t: t.player_id):
        times = sorted({t.transaction_at for t in rows})
        balances = list(
            accumulate(
                sum(t.net_amount_usd for t in rows if t.transaction_at == time)
                for time in times
            )
        )
        became_whale_at = next(
            (time for time, balance in zip(times, balances) if balance >= 300), None
        )
        yield player, balances[-1], segments[player], times[-1], became_whale_at


def in_session_purchases(studio):
    sessions = collect_valid_sessions(studio)
    for t in studio.transaction_facts.filter(
        "revenue_stream_group = 'live_service'"
    ).collect():
        for s in sessions:
            seconds = (t.transaction_at - s.session_start_at).total_seconds()
            if (t.player_id, t.title_id) == (
                s.player_id,
                s.title_id,
            ) and 0 <= seconds < s.duration_seconds:
                yield t.transaction_id, s.session_id, t.player_id, t.title_id, int(
                    seconds
                ), t.gross_amount_usd


def leaderboard_top(studio):
    scores = (
        studio.scores.filter("not flagged_for_cheating")
        .dropna(subset=["leaderboard_id", "score_value"])
        .collect()
    )
    for leaderboard_id, entries in group_rows(scores, lambda s: s.leaderboard_id):
        best = {
            player: max(s.score_value for s in rows)
            for player, rows in group_rows(entries, lambda s: s.player_id)
        }
        for player, score in best.items():
            times = [
                s.submitted_at
                for s in entries
                if (s.player_id, s.score_value) == (player, score) and s.submitted_at
            ]
            if (
                rank := 1 + sum(other_score > score for other_score in best.values())
            ) <= 10:
                yield leaderboard_id, player, score, min(times, default=None), rank


REFERENCE_IMPLEMENTATIONS = {
    "session_facts": session_facts,
    "crash_alerts": crash_alerts,
    "play_visits": play_visits,
    "daily_revenue": daily_revenue,
    "payer_segments": payer_segments,
    "in_session_purchases": in_session_purchases,
    "leaderboard_top": leaderboard_top,
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_after_crash_recovery(
    spark, awkward_dir, tmp_path, side_by_side, name
):
    side_by_side(
        lambda job: assert_resumes_after_crash(
            spark.newSession(), awkward_dir, tmp_path / job, job
        )
    )


def assert_resumes_after_crash(spark, feeds_dir, tmp_path, name):
    job_cls = STREAMS[name]
    reference_impl = REFERENCE_IMPLEMENTATIONS[name]

    class CrashesBeforeSecondCommit(job_cls):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("power cut")

    feeds = generate_edge_case_feeds(seed=1)
    write_landing_files(
        tmp_path / "landing", players=feeds["players"], releases=feeds["releases"]
    )
    for file_index in range(3):
        write_landing_files(
            tmp_path / "landing",
            **{feed: feeds[feed][file_index::3] for feed in STREAMED_FEEDS},
        )
    paths = str(tmp_path / "landing"), str(tmp_path / "job")
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashesBeforeSecondCommit(spark, *paths).catch_up(
            files_per_batch=1, partitions=3
        )
    actual = values(job_cls(spark, *paths).catch_up(files_per_batch=1, partitions=3))
    expected = set(reference_impl(Studio.from_parquet(spark, feeds_dir)))
    assert (set(actual), len(actual)) == (expected, len(expected))
    assert len(expected) > 20


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a landing file per given feed, runs a new job instance and returns its result."""

    def run_stream(name, **feeds):
        write_landing_files(
            tmp_path / "landing", **dict.fromkeys(STREAMED_FEEDS) | feeds
        )
        return STREAMS[name](
            spark, str(tmp_path / "landing"), str(tmp_path / "job")
        ).catch_up(partitions=2)

    return run_stream


def test_superseding_record_with_unknown_player_deletes_fact(deliver):
    assert (
        deliver("session_facts", players=[{}], releases=[], play_sessions=[{}]).count()
        == 1
    )
    assert deliver(
        "session_facts",
        play_sessions=[{"player_id": "erased", "_loaded_at": "2026-01-11"}],
    ).isEmpty()


def test_batch_joins_players_table_above_broadcast_threshold(spark, tmp_path):
    spark = spark.newSession()
    sessions = [
        {"player_id": player} for player in ("P7", "P7", "P4000", "erased", None)
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 2000)
    write_landing_files(
        tmp_path / "landing", players=[{}] * 20_000, releases=[], play_sessions=sessions
    )
    facts_df = STREAMS["session_facts"](
        spark, str(tmp_path / "landing"), str(tmp_path / "job")
    ).catch_up(partitions=2)
    assert values(facts_df, "session_id", "player_id") == [
        ("S1", "P7"),
        ("S2", "P7"),
        ("S3", "P4000"),
    ]


def test_stream_leaves_spark_conf_unchanged(spark, deliver):
    original_conf = spark.conf.getAll
    assert values(
        deliver("daily_revenue", transactions=[{}, {}]),
        "transactions",
        "paying_players",
    ) == [(2, 1)]
    assert spark.conf.getAll == original_conf


def test_late_session_retracts_crash_alerts(deliver):
    assert (
        deliver(
            "crash_alerts", play_sessions=[{"crashed_flag": True}] * 3 + [{}] * 16
        ).count()
        == 4
    )
    assert deliver(
        "crash_alerts", play_sessions=[{"session_id": "twentieth"}]
    ).isEmpty()


def test_late_session_merges_visits_and_superseding_record_splits_them(deliver):
    sessions = [
        {"session_start_at": "2026-01-10 23:30"},
        {"session_start_at": "2026-01-11 00:10"},
    ]
    late_session = {
        "session_id": "bridge",
        "session_start_at": "2026-01-10 23:55",
        "title_id": "T2",
    }
    assert values(deliver("play_visits", play_sessions=sessions), "sessions") == [1, 1]
    assert values(
        deliver("play_visits", play_sessions=[late_session]),
        "sessions",
        "titles_played",
    ) == [(3, 2)]
    superseding_record = late_session | {
        "_loaded_at": "2026-01-11",
        "duration_seconds": None,
    }
    assert values(
        deliver("play_visits", play_sessions=[superseding_record]), "sessions"
    ) == [1, 1]


def test_late_session_rewrites_only_affected_visit(spark, deliver, tmp_path):
    starts = (
        "2026-02-28 23:40",
        "2026-03-01 09:00",
        "2026-03-02 09:00",
        "2026-03-31 23:55",
    )
    deliver(
        "play_visits",
        play_sessions=[
            {"session_start_at": start, "duration_seconds": 600} for start in starts
        ],
    )
    late_session = {
        "session_id": "late",
        "session_start_at": "2026-03-01 00:15",
        "duration_seconds": 600,
    }
    visits = values(
        deliver("play_visits", play_sessions=[late_session]),
        "visit_start_at",
        "sessions",
    )
    assert sorted(visits) == list(zip(map(at, starts), (2, 1, 1, 1)))
    (batch_dir,) = (tmp_path / "job" / "result").glob("*.batch-1.*")
    for subdir in ("rows", "deleted"):
        assert values(
            spark.read.parquet(str(batch_dir / subdir)), "visit_start_at"
        ) == [at(starts[0])]


def test_later_refund_preserves_whale_date_and_backdated_refund_clears_it(deliver):
    columns = ("payer_segment", "became_whale_at")
    refund = {"transaction_type": "refund"}
    txns = [{"gross_amount_usd": 300}, refund | {"transaction_at": "2026-02-01"}]
    assert values(deliver("payer_segments", transactions=txns), *columns) == [
        ("dolphin", at("2026-01-10 17:00"))
    ]
    backdated_refund = refund | {
        "transaction_id": "late",
        "transaction_at": "2026-01-02",
    }
    assert values(
        deliver("payer_segments", transactions=[backdated_refund]), *columns
    ) == [("dolphin", None)]


def test_purchase_joins_late_session_and_is_retracted_when_session_is_superseded(
    deliver,
):
    name = "in_session_purchases"
    session = {"session_start_at": "2026-01-10 16:55"}
    assert deliver(name, transactions=[{}]).isEmpty()
    assert values(deliver(name, play_sessions=[session]), "seconds_into_session") == [
        300
    ]
    assert deliver(
        name, play_sessions=[{"session_start_at": "2026-01-10 16:50"}]
    ).isEmpty()


@pytest.mark.parametrize("name", ["play_visits", "in_session_purchases"])
def test_batch_reads_only_affected_partitions(spark, tmp_path, parts_read, name):
    write_landing_files(
        tmp_path / "landing",
        play_sessions=[{}],
        transactions=[{"gross_amount_usd": 300}],
    )
    STREAMS[name](spark, str(tmp_path / "landing"), str(tmp_path / "job")).start(
        partitions=1
    ).awaitTermination()
    (partition,) = set().union(*parts_read.values()) - {
        STREAMS["play_visits"].across_months
    }
    assert partition == 2026 * 12 + 1


def test_payer_segments_skips_result_table_and_reads_only_affected_months(
    spark, tmp_path, parts_read
):
    def ingest_purchase(day, usd):
        """Process one purchase and return the 2026 months read and the player's became_whale_at timestamp."""
        write_landing_files(
            tmp_path / "landing",
            transactions=[{"transaction_at": f"2026-{day}", "gross_amount_usd": usd}],
        )
        job = STREAMS["payer_segments"](
            spark, str(tmp_path / "landing"), str(tmp_path / "job")
        )
        parts_read.clear()
        job.start(partitions=1).awaitTermination()
        assert "result" not in parts_read
        return (
            sorted(partition - 2026 * 12 for partition in parts_read["spend"]),
            job.result().first().became_whale_at,
        )

    assert ingest_purchase("01-10", 200) == ([], None)
    assert ingest_purchase("06-10", 100) == ([6], at("2026-06-10 04:00"))
    assert ingest_purchase("07-10", 100) == ([], at("2026-06-10 04:00"))
    assert ingest_purchase("05-10", 100) == ([5, 6, 7], at("2026-05-10 04:00"))


def test_late_duplicate_is_dropped_and_state_stores_no_payload_or_timer(
    spark, deliver, tmp_path
):
    session = {"device_model": "a device with a long name"}
    deliver("session_facts", players=[{}], releases=[], play_sessions=[session])
    assert values(
        deliver("session_facts", play_sessions=[session]), "device_model"
    ) == [session["device_model"]]
    schema = (
        spark.read.format("statestore")
        .load(str(tmp_path / "job" / "checkpoint"))
        .schema["value"]
        .simpleString()
    )
    assert (
        "string" not in schema
        and schema.count("timestamp") == schema.count("timestamp_ntz") == 2
    )
