"""Test incremental player dimension refreshes from bucketed rollups and deduplication by seen IDs."""

import pytest
from playledger.plans.players import PlayerStore, compute_audience_value
from playledger.sources.seen_ids import SeenIdStore
from playledger.warehouse import dimensions
from tests.builders import on, values
from tests.comparing import get_physical_plan

AS_OF = on("2026-08-05")


def load(studio, condition="true"):
    return [
        studio.raw(feed).filter(condition)
        for feed in ("raw_play_sessions", "raw_transactions")
    ]


def test_refresh_ignores_duplicates_and_backfills_late_arriving_players(
    studio, tmp_path, monkeypatch
):
    first = studio(
        players=[{}],
        play_sessions=[{}, {"player_id": None}, {"player_id": "P2"}],
        transactions=[{}],
    )
    PlayerStore(first, str(tmp_path)).refresh(*load(first), on("2026-01-20"))
    second = studio(players=[{}, {}], play_sessions=[{}] * 4, transactions=[{}] * 2)
    store = PlayerStore(second, str(tmp_path))
    columns = ("lifetime_sessions", "live_service_net_usd", "is_churned")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dimensions, "player_dimension", lambda *_: 1 / 0)
        store.refresh(*load(second), AS_OF)
    assert values(store.table(), *columns) == [(1, 10, False)]
    assert values(store.refresh(*load(second), AS_OF), *columns) == [
        (1, 0, True),
        (2, 20, True),
    ]


def test_other_session_joins_registered_tables_without_shuffle_and_sees_refreshes(
    spark, studio, tmp_path
):
    def refresh(session_count):
        feeds = studio(
            players=[{}], play_sessions=[{}] * session_count, transactions=[{}]
        )
        store = PlayerStore(feeds, str(tmp_path), buckets=3)
        store.refresh(*load(feeds), AS_OF)
        return store

    reader = spark.newSession()
    reader.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    first, *others = (f"gamers.{name}" for name in refresh(1).register("gamers"))
    plan = get_physical_plan(
        reader.sql(
            f"from {first} "
            + " ".join(f"join {name} using (player_id)" for name in others)
        )
    )
    assert plan.count("Bucketed: true") == 4 and "Exchange" not in plan
    assert (
        get_physical_plan(compute_audience_value(reader, "gamers")).count("Exchange")
        == 1
    )
    assert values(
        compute_audience_value(reader, "gamers"), "sessions", "audience_net_revenue_usd"
    ) == [(1, 10)]
    refresh(3)
    assert values(
        compute_audience_value(reader, "gamers"), "sessions", "audience_net_revenue_usd"
    ) == [(3, 10)]


def ids(spark, start, end):
    return spark.range(start, end).selectExpr("md5(string(id)) as session_id")


def test_seen_id_lookup_reads_only_candidate_files(spark_at_scale, tmp_path):
    store = SeenIdStore(spark_at_scale, str(tmp_path), "session_id", ids_per_file=2000)
    assert store.add(0, ids(spark_at_scale, 0, 30_000)).count() == 30_000
    assert store.add(1, ids(spark_at_scale, 25_000, 40_000)).count() == 10_000
    known_ids = store.known(ids(spark_at_scale, 39_998, 45_000))
    assert values(known_ids) == values(ids(spark_at_scale, 39_998, 40_000))
    assert sum("/ids/" in file for file in known_ids.inputFiles()) <= 2
    assert len(list(tmp_path.glob("*/ids/*/*.parquet"))) == 24


def test_seen_ids_stay_exact_with_saturated_bloom_filters_retries_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("playledger.sources.seen_ids._MOST_IDS_PER_BLOCK", 10_000)
    store = SeenIdStore(spark, str(tmp_path), "session_id", fold_every=2)
    attempts = [(0, 0, 500), (1, 2000, 3000), (1, 400, 900), (2, 0, 0), (2, 0, 2100)]
    assert [
        store.add(batch, ids(spark, *id_range)).count() for batch, *id_range in attempts
    ] == [500, 1000, 400, 0, 1200]
