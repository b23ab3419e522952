"""Tests for incrementally merging session batches into the stored fact table."""

import pytest

from playledger.plans.incremental import SessionStore
from playledger.plans.studio import Studio
from playledger.sources.changelog import ChangeLog
from playledger.warehouse import facts
from tests.builders import on, values, write_feeds
from tests.comparing import get_physical_plan


def test_incremental_and_replayed_batches_match_full_rebuild(
    either_spark, awkward_dir, tmp_path
):
    studio = Studio.from_parquet(either_spark, awkward_dir)
    late_filter = "_loaded_at >= date '2026-06-01'"
    for batch_filter in (
        "year(_loaded_at) = 2025",
        f"not {late_filter}",
        late_filter,
        late_filter,
    ):
        store = SessionStore(studio, str(tmp_path))
        store.merge(studio.raw("raw_play_sessions").filter(batch_filter))
    assert values(store.facts()) == values(studio.session_facts)
    totals_df = store.summary().selectExpr(
        "title_id", "session_month", "sessions_before + sessions_added"
    )
    assert values(totals_df) == values(
        studio.session_facts.groupBy("title_id", "session_month").count()
    )


def test_late_rows_merge_into_their_event_month_and_dropped_ids_stay_excluded(
    studio, tmp_path
):
    store = SessionStore(studio(players=[{}, {}]), str(tmp_path))
    first_batch = [
        {"session_id": "kept"},
        {"session_id": "dropped", "player_id": "erased"},
    ]
    second_batch = [
        {"session_id": "kept", "duration_seconds": 1},
        {"session_id": "dropped"},
        {"session_id": "same player"},
        {
            "session_id": "late",
            "player_id": "P2",
            "session_start_at": "2025-09-09",
            "duration_seconds": 0,
        },
    ]
    for batch in (first_batch, second_batch):
        store.merge(studio(play_sessions=batch).raw("raw_play_sessions"))
    assert values(store.summary()) == [
        ("T1", on("2025-09-01"), 0, 1, 1, 0),
        ("T1", on("2026-01-01"), 1, 1, 1, 20),
    ]


def test_small_batch_prefilters_players_before_the_join(spark, tmp_path, monkeypatch):
    spark = spark.newSession()
    sessions = [{"player_id": player} for player in ("P7", "P7", "erased", None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 2000)
    studio = Studio.from_parquet(
        spark,
        write_feeds(tmp_path / "feeds", players=[{}] * 20_000, play_sessions=sessions),
    )
    store = SessionStore(studio, str(tmp_path / "store"))
    original_enrich = facts.enrich_sessions
    joined_player_ids = []

    def enrich_spy(sessions, players, *args, **kwargs):
        joined_player_ids.extend(values(players, "player_id"))
        return original_enrich(sessions, players, *args, **kwargs)

    monkeypatch.setattr(facts, "enrich_sessions", enrich_spy)
    store.merge(studio.raw("raw_play_sessions"))
    assert joined_player_ids == ["P7"] and values(store.facts(), "session_id") == [
        "S1",
        "S2",
    ]


def test_failed_merge_commits_nothing_and_can_be_retried(studio, tmp_path, monkeypatch):
    source = studio(players=[{}], play_sessions=[{}, {}])
    store = SessionStore(source, str(tmp_path))
    original_write = ChangeLog.write

    def fail_on_summary_write(log, *args, **kwargs):
        if log.versions.path.endswith("summary"):
            raise OSError("stopped")
        return original_write(log, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ChangeLog, "write", fail_on_summary_write)
        store.merge(source.raw("raw_play_sessions"))
    assert store.facts().isEmpty()
    store.merge(source.raw("raw_play_sessions"))
    assert values(store.facts(), "session_id") == ["S1", "S2"]


def test_single_month_batch_reads_only_its_fact_partition(studio, tmp_path, parts_read):
    store = SessionStore(studio(players=[{}]), str(tmp_path))
    store.merge(
        studio(play_sessions=[{}, {"session_start_at": "2025-09-09"}]).raw(
            "raw_play_sessions"
        )
    )
    parts_read.clear()
    store.merge(studio(play_sessions=[{"session_id": "new"}]).raw("raw_play_sessions"))
    assert parts_read["facts"] == {2026 * 12 + 1}
    january_df = store.facts([on("2026-01-01")])
    assert values(january_df, "session_id") == [
        "S1",
        "new",
    ] and "PartitionFilters: []" not in get_physical_plan(january_df)
