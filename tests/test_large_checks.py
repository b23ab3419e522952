"""Tests that large-table checks and fact builds avoid aggregating unique keys and sorting sessions."""

from playledger.plans.studio import Studio
from playledger.quality.checks import grain, unique
from playledger.quality.observed import run_remaining_checks
from tests.builders import values
from tests.comparing import get_physical_plan


def test_uniqueness_checks_count_only_keys_with_duplicate_hashes(spark_at_scale):
    df = spark_at_scale.range(1010).selectExpr(
        "id", "nullif(id % 1000, 3) as key", "id % 2 as half"
    )
    checks = [unique("t", "id"), unique("t", "key"), grain("t", "half", "key")]
    checks.append(unique("u", "key").only_where("id < 1002"))
    report = run_remaining_checks({"t": df, "u": df}, checks, {})
    assert get_physical_plan(report).count("LeftSemi") == len(checks)
    expected_failures = [
        ("t", "half", 10),
        ("t", "id", 0),
        ("t", "key", 9),
        ("u", "key", 2),
    ]
    assert values(report, "subject", "column_name", "failures") == expected_failures


def test_session_enrichment_uses_hash_join_when_players_fit_size_limit(
    spark_at_scale, awkward_dir, monkeypatch
):
    def get_plan():
        return get_physical_plan(
            Studio.from_parquet(spark_at_scale, awkward_dir).enriched_sessions
        )

    assert "ShuffledHashJoin" in get_plan()
    monkeypatch.setattr("playledger.operators.sizing.LARGEST_HASHED_BYTES", 1)
    assert "SortMergeJoin" in get_plan()
