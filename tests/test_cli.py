"""Test the command-line interface."""

from decimal import Decimal

import pytest

from playledger.cli import main
from playledger.settings import Settings
from playledger.sources.feeds import read_feed
from tests.builders import write_landing_files, on, values, write_feeds


@pytest.fixture
def feeds(spark, tmp_path):
    platforms = [
        {"platform": "pc_store", "platform_family": "pc", "storefront_fee_rate": "0.3"}
    ]
    return write_feeds(
        tmp_path / "feeds",
        platforms=platforms,
        players=[{}],
        play_sessions=[{}],
        transactions=[{}, {}],
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command, asserts that it succeeds and reads its output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "rows")
        assert main([*map(str, args), "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_settings_are_parsed_to_declared_types():
    settings = Settings.parse(
        {"as_of": "2026-01-31", "whale_floor_usd": "99.5", "revision_override": "4"}
    )
    assert (settings.as_of, settings.whale_floor_usd, settings.revision) == (
        on("2026-01-31"),
        Decimal("99.5"),
        4,
    )


@pytest.mark.parametrize(
    "assignment", ["colour=red", "whale_floor_usd=much", "revision_override=1"]
)
def test_invalid_setting_exits_with_usage_error(feeds, assignment):
    with pytest.raises(SystemExit, match="2"):
        main(["metrics", feeds, "arppu", "--set", assignment])


def test_export_load_build_and_query_with_sql(feeds, run, tmp_path):
    run("query", "export_csv_feeds", feeds, "--target", tmp_path / "csv")
    assert main(["load", str(tmp_path / "csv"), str(tmp_path / "raw")]) == 0
    run(
        "build",
        tmp_path / "raw",
        tmp_path / "built",
        "--format",
        "loaded",
        "--only",
        "transaction_facts",
    )
    assert values(
        run(
            "sql",
            tmp_path / "built",
            "select sum(net_amount_usd) as net from transaction_facts",
        )
    ) == [(20,)]
    assert values(
        run(
            "metrics",
            tmp_path / "no-feeds",
            "net_revenue",
            "--warehouse",
            tmp_path / "built",
        )
    ) == [(20,)]


def test_metrics_from_catalog_tables(spark, feeds, run):
    read_feed(spark, feeds, "raw_transactions").createOrReplaceGlobalTempView(
        "raw_transactions"
    )
    result_df = run(
        "metrics",
        "global_temp",
        "arppu",
        "--format",
        "catalog",
        "--grain",
        "year",
        "--by",
        "title_id",
    )
    assert values(result_df) == [(on("2026-01-01"), "T1", 20)]


def test_setting_overrides_apply_to_named_query(feeds, run):
    assert values(
        run("query", "top_spenders", feeds, "--set", "dolphin_floor_usd=20"),
        "payer_segment",
    ) == ["dolphin"]
    assert values(run("query", "top_spenders", feeds), "payer_segment") == ["minnow"]


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert (
        "The ten accounts with the highest live-service spend."
        in capsys.readouterr().out
    )


def test_merge(feeds, run, tmp_path):
    summary_df = run(
        "merge", feeds, f"{feeds}/raw_play_sessions.parquet", tmp_path / "store"
    )
    assert values(summary_df, "sessions_before") == [1]


def test_ingest_refresh_and_compare(feeds, run, tmp_path):
    landing_dir, raw_dir, old_dir, new_dir = (
        tmp_path / name for name in ("landing", "raw", "old", "new")
    )
    write_landing_files(
        landing_dir,
        platforms=[{"platform": "pc_store"}],
        transactions=[{"transaction_type": "refund"}],
    )
    assert run("ingest", landing_dir, raw_dir).isEmpty()
    options = "--format", "ingested", "--blocking", "check_refunds_within_sales"
    assert (
        main(["refresh", str(raw_dir), str(new_dir), "transaction_facts", *options])
        == 1
    )
    run("refresh", raw_dir, new_dir, "platform_dimension", "--format", "ingested")
    run("refresh", feeds, old_dir, "platform_dimension")
    assert values(
        run("compare", old_dir, new_dir, "--only", "platform_dimension"),
        "values_changed",
    ) == [0, 1, 1]


def test_summarize_roll_up_and_advance(feeds, run, tmp_path):
    assert main(["summarize", feeds, str(tmp_path / "days"), "--load-id", "first"]) == 0
    assert values(
        run("roll-up", tmp_path / "days", "monthly_active_players", "arppu")
    ) == [(1, 20)]
    trailing_df = run("roll-up", tmp_path / "days", "session_count", "--trailing", "3")
    assert values(trailing_df, "session_count") == [1, 1, 1]
    players_df = run("advance", feeds, tmp_path / "players", "--as-of", "2026-01-12")
    assert values(players_df, "days_since_last_session") == [2]


def test_stream(run, tmp_path):
    write_landing_files(tmp_path / "landing", high_scores=[{"score_value": 5}])
    assert values(
        run("stream", "leaderboard_top", tmp_path / "landing", tmp_path / "job"),
        "board_rank",
    ) == [1]


@pytest.mark.parametrize(
    "command", ["check", "validate", "query quality_report", "query validate_feeds"]
)
def test_invalid_data_returns_nonzero_exit_code(feeds, command):
    assert main([*command.split(), feeds]) == 1
