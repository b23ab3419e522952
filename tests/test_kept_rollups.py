"""Tests that session rollups are recomputed only when the session facts or settings change."""

from dataclasses import replace

from playledger.plans.build import build_tables
from playledger.plans.refresh import refresh
from playledger.plans.warehouse import Warehouse
from playledger.settings import DEFAULTS
from playledger.warehouse import rollups
from tests.builders import values


def test_refresh_reuses_rollups_when_session_facts_are_unchanged(
    spark, studio, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    calls = []
    original_rollup = rollups.player_activity
    monkeypatch.setattr(
        rollups,
        "player_activity",
        lambda sessions: calls.append(1) or original_rollup(sessions),
    )

    def get_state():
        return len(calls), values(
            warehouse.read("player_dimension"), "lifetime_sessions", "payer_segment"
        )

    one_session, two_sessions = (
        {"players": [{}], "play_sessions": [{"player_id": "P1"}] * count}
        for count in (1, 2)
    )
    transactions = [
        {"player_id": "P1", "transaction_type": "iap", "gross_amount_usd": 500}
    ]
    build_tables(
        studio(**one_session), warehouse, ["session_facts", "player_dimension"]
    )
    refresh(
        studio(**one_session, transactions=transactions),
        warehouse,
        ["player_dimension"],
    )
    assert get_state() == (1, [(1, "whale")])
    refresh(studio(**two_sessions), warehouse, ["session_facts", "player_dimension"])
    assert get_state() == (2, [(2, "non_payer")])
    build_tables(
        studio(replace(DEFAULTS, churn_days=45), **two_sessions),
        warehouse,
        ["player_dimension"],
    )
    assert get_state() == (3, [(2, "non_payer")])
