"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from playledger.analyses import queries
from playledger.plain_sql import statement
from tests.builders import values
from tests.comparing import connect_duckdb


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def query_exact_results(data_dir, table, select_sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"FROM ({statement(table)}) {select_sql}").fetchall()


def test_active_players(spark, data_dir):
    select_sql = (
        "SELECT grain, period_start, title_id, session_count, monthly_active_players"
    )
    expected = {
        row[:4]: row[4]
        for row in query_exact_results(
            data_dir, "engagement_metrics_by_grain", select_sql
        )
    }
    estimates = {
        row[:4]: row[4]
        for row in values(queries.approx_active_players(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)
    assert min(estimates.values()) >= 1


def test_session_length_quantiles(spark, data_dir):
    select_sql = "SELECT title_id, session_month, list_sort(list(duration_seconds)) WHERE is_valid_session GROUP BY ALL"
    groups = {
        row[:2]: row[2]
        for row in query_exact_results(data_dir, "session_facts", select_sql)
    }
    rows = values(queries.approx_session_length_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*group, percentile) for group in sorted(groups) for percentile in (50, 90, 99)
    ]
    for title, month, percentile, count, duration in rows:
        durations = groups[title, month]
        assert count == len(durations) and duration in durations
        assert 100 * bisect_left(durations, duration) <= (percentile + 0.5) * count
        assert 100 * bisect_right(durations, duration) >= (percentile - 0.5) * count


def test_heavy_players(spark, data_dir):
    select_sql = "SELECT title_id, player_id, sum(count(*)) OVER (PARTITION BY title_id), count(*) GROUP BY 1, 2"
    heavy_hitters = {
        row[:2]: row[2:]
        for row in values(queries.approx_heavy_players(spark, data_dir))
    }
    assert heavy_hitters
    for title, player, title_total, exact_count in query_exact_results(
        data_dir, "session_facts", select_sql
    ):
        if (title, player) in heavy_hitters:
            reported_total, estimate = heavy_hitters[title, player]
            assert (
                reported_total == title_total
                and exact_count >= 0.01 * title_total
                and abs(estimate - exact_count) <= 0.01 * title_total
            )
        else:
            assert exact_count <= 0.02 * title_total


def test_global_score_percentile(spark, data_dir):
    select_sql = "SELECT player_id, title_id, leaderboard_id, best_score, percentile_global::DOUBLE"
    expected = {
        row[:4]: row[4]
        for row in query_exact_results(data_dir, "leaderboard_standings", select_sql)
    }
    df = queries.approx_global_score_percentile(spark, data_dir)
    assert {row[:4]: row[4] for row in values(df)} == pytest.approx(expected, abs=0.01)
    scores, percentiles = zip(
        *values(df.select("best_score", "percentile_global").distinct())
    )
    assert len(set(scores)) == len(scores)
    assert (
        list(percentiles) == sorted(percentiles)
        and 0 <= percentiles[0]
        and percentiles[-1] <= 1
    )
