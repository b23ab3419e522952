"""Test skew-safe operators against brute-force results and check partition balance on skewed keys."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from playledger.operators.blocks import sample_boundaries, with_value_block
from playledger.operators.components import connected_components
from playledger.operators.joins import (
    join_aggregates,
    join_asof,
    join_band,
    join_intervals,
    join_lookup,
)
from playledger.operators.profile import profile_columns
from playledger.operators.ranking import filter_top_ranks, with_rank_counts
from playledger.operators.skew import find_hot_keys
from playledger.operators.subtotals import with_subtotals
from playledger.operators.windows import top_per_key, with_running_aggregates
from tests.builders import at, make_df, on, values

HORIZON = (on("2026-01-01"), on("2026-03-01"))


def largest_partition_share(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.fixture
def spark_unaided(spark_at_scale):
    """Return a session with auto-broadcast and AQE disabled to isolate the operator's own skew handling."""
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_lookup_join_balances_hot_and_null_keys_without_losing_rows(spark_unaided):
    df = spark_unaided.range(0, 90_000, 1, 4).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then id end as key"
    )
    lookup = spark_unaided.range(0, 90_000, 1, 4).selectExpr(
        "int(id) as key", "id * 2 as twice"
    )
    joined = join_lookup(df, lookup, "key", "left", spread_by="id")
    assert list(find_hot_keys(df, "key").shares.values()) == pytest.approx(
        [1 / 3, 1 / 3], abs=0.05
    )
    assert joined.selectExpr("count(*)", "count_if(twice = key * 2)").first() == (
        90_000,
        60_000,
    )
    assert largest_partition_share(joined) < 0.15
    assert largest_partition_share(df.join(lookup, "key", "left")) > 0.33


def test_interval_join_inside_and_far_outside_the_horizon(either_spark):
    rng = random.Random(0)
    times = [at("2025-06-01") + timedelta(days=9 * step) for step in range(50)]
    events = [(i, rng.choice("ab"), rng.choice(times)) for i in range(150)]
    intervals = [
        (i, rng.choice("abc"), *rng.choices([None] * 5 + times, k=2)) for i in range(40)
    ]
    joined = join_intervals(
        make_df(either_spark, "event bigint, key string, at timestamp_ntz", events),
        make_df(
            either_spark,
            "span bigint, key string, starts_at timestamp_ntz, ends_at timestamp_ntz",
            intervals,
        ),
        "key",
        "at",
        HORIZON,
    )
    assert values(joined, "event", "span") == [
        (event_id, interval_id)
        for event_id, key, time in events
        for interval_id, interval_key, start, end in intervals
        if key == interval_key
        and (start is None or start <= time)
        and (end is None or time < end)
    ]


def test_asof_join_returns_one_row_per_event(spark):
    times = ["2026-01-09 23:59:59.999999", "2026-01-10", "2026-02-01", "2040-01-01"]
    events = make_df(
        spark,
        "key string, at timestamp_ntz",
        [*(("a", time) for time in times), ("b", times[-1])],
    )
    versions = make_df(
        spark,
        "key string, since timestamp_ntz, id string",
        [
            ("a", "2026-01-10", "v9"),
            ("a", "2026-02-01", "v2"),
            ("a", "2026-02-01", "v1"),
        ],
    )
    joined = join_asof(events, versions, "key", "at", ["since", "id"], HORIZON)
    assert [version for *_, version in values(joined, "key", "at", "id")] == [
        None,
        "v9",
        "v2",
        "v2",
        None,
    ]


def test_band_join_includes_start_and_excludes_end(spark):
    times = [
        "2026-01-10 08:59:59",
        "2026-01-10 09:00",
        "2026-01-30 08:59:59",
        "2026-01-30 09:00",
    ]
    events = make_df(
        spark, "key string, at timestamp_ntz", [("a", time) for time in times]
    )
    anchors = make_df(
        spark, "key string, centre timestamp_ntz", [("a", "2026-01-20 09:00")]
    )
    assert values(
        join_band(events, anchors, "key", "at", "centre", 10, HORIZON), "at"
    ) == [at(time) for time in times[1:3]]


def test_join_aggregates_is_a_null_safe_full_outer_join(spark):
    left = make_df(spark, "key string, a bigint", [("x", 1), (None, 2)])
    right = make_df(spark, "key string, b bigint", [("y", 3), (None, 4)])
    assert values(join_aggregates(["key"], left, right)) == [
        (None, 2, 4),
        ("x", 1, None),
        ("y", None, 3),
    ]


def test_running_aggregates_match_brute_force(either_spark):
    rng = random.Random(0)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"k{rng.randrange(200)}"]),
            at("2026-01-01")
            + timedelta(minutes=20 * rng.choice([7, rng.randrange(100)])),
            rng.choice([None, *range(-5, 500)]),
        )
        for row_id in range(2_000)
    ]
    result = with_running_aggregates(
        make_df(
            either_spark, "id bigint, key string, at timestamp_ntz, amount bigint", rows
        ),
        keys=["key"],
        order=["at", "id"],
        sums={"total": F.col("amount")},
        maxima={"highest": F.col("amount")},
        keep=F.col("id") >= 1_700,
    )
    expected = []
    for row_id, key, time, _ in rows[1_700:]:
        preceding_amounts = [
            a
            for n, k, t, a in rows
            if k == key and (t, n) < (time, row_id) and a is not None
        ]
        expected.append(
            (row_id, sum(preceding_amounts), max(preceding_amounts, default=None))
        )
    assert values(result, "id", "total", "highest") == expected


def test_running_aggregates_balance_partitions_for_single_key_and_timestamp(
    spark_unaided,
):
    df = spark_unaided.range(0, 60_000, 1, 4).selectExpr(
        "id", "'only' as key", "timestamp_ntz '2026-01-01 00:00:00.123456' at"
    )
    result = with_running_aggregates(
        df, ["key"], ["at", "id"], sums={"earlier": F.lit(1)}
    ).filter("earlier = id")
    assert result.count() == 60_000
    assert largest_partition_share(result) < 0.25


@pytest.mark.parametrize("count", [0, 1, 700])
def test_rank_counts_match_brute_force(either_spark, count):
    rng = random.Random(count)
    rows = [
        (
            row_id,
            rng.choice(["a", "a", "b", None]),
            rng.choice([None, 5, 5, 10**37 + row_id % 90, -row_id]),
        )
        for row_id in range(count)
    ]
    df = make_df(either_spark, "id bigint, board string, score decimal(38,0)", rows)
    ranked = with_rank_counts(df, "score", ["board"], overall=True)
    board_scores = [
        (board, -(10**38) if score is None else score) for _, board, score in rows
    ]
    expected = []
    for row_id, (board, value) in enumerate(board_scores):
        peers = [score for other_board, score in board_scores if other_board == board]
        overall = sum(score < value for _, score in board_scores)
        expected.append(
            (
                row_id,
                sum(s < value for s in peers),
                sum(s > value for s in peers),
                len(peers),
                overall,
                count,
            )
        )
    assert (
        values(
            ranked,
            "id",
            "rows_below",
            "rows_above",
            "group_rows",
            "all_rows_below",
            "all_rows",
        )
        == expected
    )


def test_rank_counts_balance_partitions_for_single_group_with_many_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(0, 60_000, 1, 4).selectExpr(
        "id", "'only' as board", "if(id % 2 = 0, 30001, id) as score"
    )
    ranked = with_rank_counts(df, "score", ["board"]).filter(
        "rows_below + rows_above < group_rows"
    )
    assert largest_partition_share(ranked) < 0.25


def test_sample_boundaries_is_deterministic(spark):
    df = spark.range(0, 10_000, 1, 4)
    assert sample_boundaries(df, "id", 10_000) == sample_boundaries(df, "id", 10_000)


def test_each_boundary_gets_its_own_value_block(spark):
    df = make_df(
        spark, "score bigint", [(score,) for score in (None, 9, 10, 11, 19, 20, 30, 31)]
    )
    boundaries = sample_boundaries(
        df.filter("score in (10, 20, 30)"), "score", row_count=3
    )
    assert values(with_value_block(df, "score", boundaries), "value_block") == [
        -1,
        0,
        1,
        2,
        2,
        3,
        5,
        6,
    ]


def test_top_ranks_keep_ties_and_leave_gaps(spark):
    df = make_df(
        spark,
        "board string, score bigint",
        [*(("a", score) for score in (9, 9, 8, 8, 8, 7)), ("b", 1)],
    )
    assert values(filter_top_ranks(df, "board", "score", 3)) == [
        *[("a", 8, 3)] * 3,
        *[("a", 9, 1)] * 2,
        ("b", 1, 1),
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark_at_scale):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1_999, leaf) for leaf in range(1_000, 1_300)),
        *[(5_001, 5_002), (5_002, 5_003), (5_003, 5_001), (5_002, 5_001)],
        *[(7_000, 7_000), (8_000, None)],
    ]
    assert values(
        connected_components(make_df(spark_at_scale, "a bigint, b bigint", edges))
    ) == [
        *((node, 0) for node in range(200)),
        *((node, 1_000) for node in [*range(1_000, 1_300), 1_999]),
        *((node, 5_001) for node in (5_001, 5_002, 5_003)),
    ]


def test_subtotals_distinguish_null_group_from_total_and_handle_empty_input(spark):
    df = make_df(spark, "level string, amount bigint", [("x", 1), (None, 2)])
    assert values(with_subtotals(df, ["level"], F.sum("amount"))) == [
        (0, None, 3),
        (1, None, 2),
        (1, "x", 1),
    ]
    assert values(with_subtotals(df.limit(0), ["level"], F.count("amount"))) == [
        (0, None, 0)
    ]


def test_profile_counts_code_points_and_lists_empty_tables(spark):
    df = make_df(
        spark,
        "text string, number bigint",
        [("é🎮", 1), ("é🎮", None), ("", 1), (None, 2)],
    )
    assert values(profile_columns({"full": df, "empty": df.limit(0)}, "name")) == [
        ("empty", "number", 0, 0, 0, None),
        ("empty", "text", 0, 0, 0, 0),
        ("full", "number", 4, 1, 2, None),
        ("full", "text", 4, 1, 2, 4),
    ]


def test_top_per_key_preserves_top_rows_across_merge_stages(spark, monkeypatch):
    monkeypatch.setattr("playledger.operators.windows._HEATS_MERGED", 2)
    df = spark.range(5000).selectExpr("if(id < 3, null, id % 2) as key", "id")
    actual = values(top_per_key(df, ["key"], [F.desc("id")], 100))
    null_key_rows = [(None, n, 3 - n) for n in range(3)]
    hot_key_rows = [(n % 2, n, (5001 - n) // 2) for n in range(4800, 5000)]
    assert actual == null_key_rows + sorted(hot_key_rows)
