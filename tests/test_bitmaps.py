"""Test that metrics computed from stored daily bitmaps match those computed from the fact tables."""

import pytest
from pyspark.sql import functions as F

from playledger.metrics.bitmaps import DailySummaries
from playledger.metrics.definitions import METRICS, SESSIONS, DATE_COLUMNS, TRANSACTIONS
from playledger.metrics.evaluation import compute_metrics
from playledger.operators.numbering import with_sequential_ids
from playledger.plans.studio import Studio
from playledger.sources.folders import Versions, materialize
from tests.builders import values
from tests.comparing import get_physical_plan


@pytest.fixture(scope="module")
def facts(spark, awkward_dir):
    studio = Studio.from_parquet(spark, awkward_dir)
    return {
        SESSIONS: materialize(studio.enriched_sessions, "sessions"),
        TRANSACTIONS: studio.transaction_facts,
    }


@pytest.fixture(scope="module")
def summaries(spark, facts, tmp_path_factory):
    """Build summaries from two loads with overlapping dates and players, replaying the second load."""
    store = DailySummaries(spark, str(tmp_path_factory.mktemp("summaries")))
    for condition, load_id in (("= 0", "first"), ("> 0", "second"), ("> 0", "second")):
        store.add(
            {
                name: df.filter(f"pmod(hash(*), 9) {condition}")
                for name, df in facts.items()
            },
            load_id,
        )
    return store


@pytest.mark.parametrize(
    "request_",
    [
        (),
        ("day", ["title_id", "platform_id"]),
        ("week",),
        ("quarter", ["platform_id"], "title_id <> 'T1'"),
    ],
    ids=str,
)
def test_summary_metrics_match_fact_metrics(facts, summaries, request_):
    actual_df = summaries.metrics(list(METRICS), *request_)
    expected_df = compute_metrics(facts, list(METRICS), *request_)
    assert actual_df.dtypes == expected_df.dtypes and values(actual_df) == values(
        expected_df
    )
    assert "player_id" not in get_physical_plan(actual_df)


@pytest.mark.parametrize(
    "request_", [(1, []), (9, ["title_id"], "title_id <> 'T1'")], ids=str
)
def test_trailing_metrics_match_facts_exploded_by_window(facts, summaries, request_):
    days, *grouping = request_
    exploded_facts = {
        fact: facts[fact].withColumn(
            date_col, F.explode(F.sequence(date_col, F.date_add(date_col, days - 1)))
        )
        for fact, date_col in DATE_COLUMNS.items()
    }
    actual_df = summaries.trailing(list(METRICS), *request_).withColumnRenamed(
        "window_end", "period_start"
    )
    expected_df = compute_metrics(exploded_facts, list(METRICS), "day", *grouping)
    assert (
        actual_df.dtypes == expected_df.dtypes
        and values(actual_df) == values(expected_df) != []
    )


def test_compaction_preserves_metrics_and_leaves_one_row_per_key(
    spark, facts, tmp_path
):
    store = DailySummaries(spark, str(tmp_path), fold_every=2)

    def add_load(load_index):
        store.add(
            {
                name: df.filter(f"pmod(hash(*), 3) = {load_index}")
                for name, df in facts.items()
            },
            f"load-{load_index}",
        )

    def check_metrics_and_list_inputs():
        actual_df = store.metrics(list(METRICS), "month")
        assert values(actual_df) == expected
        return sorted(
            folder.split(".")[1]
            for folder in {file.split("/")[-3] for file in actual_df.inputFiles()}
        )

    expected = values(compute_metrics(facts, list(METRICS), "month"))
    add_load(0)
    add_load(1)
    store.fold_every = 30
    add_load(2)
    add_load(0)
    assert check_metrics_and_list_inputs() == ["load-2", "loads"]
    store.fold()
    assert check_metrics_and_list_inputs() == ["loads"]
    compacted_df = spark.read.parquet(
        f"{Versions(spark, f'{tmp_path}/folded').latest().path}/{SESSIONS}"
    )
    keys = compacted_df.select(
        "session_date", "title_id", "platform_id", "bucket"
    ).collect()
    assert len(keys) == len(set(keys))


def test_deduplicates_rows_across_loads(spark, studio, tmp_path):
    store = DailySummaries(spark, str(tmp_path))
    for count in (1, 2):
        store.add_load(
            studio(players=[{}], play_sessions=[{}] * count, transactions=[{}]),
            f"load-{count}",
        )
    assert values(
        store.metrics(["session_count", "monthly_active_players", "net_revenue"])
    ) == [(2, 1, 10)]


def test_rejects_unsupported_requests(summaries):
    with pytest.raises(ValueError, match="network_type"):
        summaries.metrics(["session_count"], by=["network_type"])
    with pytest.raises(ValueError, match="not a count of players"):
        summaries.turnover("week", metric="arppu")
    with pytest.raises(ValueError, match="at least one day"):
        summaries.trailing(["session_count"], 0)


def test_turnover_and_trailing_windows_span_multiple_buckets(spark, facts, tmp_path):
    def make_sessions(first_id, last_id, day):
        template_df = facts[SESSIONS].limit(1).drop("player_id", "session_date")
        return template_df.selectExpr(
            "*",
            f"date '{day}' as session_date",
            f"explode(sequence({first_id}, {last_id})) as n",
        )

    sessions_df = make_sessions(1, 70_000, "2026-01-31").union(
        make_sessions(50_001, 80_000, "2026-02-01")
    )
    store = DailySummaries(spark, str(tmp_path))
    store.add(
        facts | {SESSIONS: sessions_df.selectExpr("*", "string(n) as player_id")}, "all"
    )
    assert [row[1:] for row in values(store.turnover("month"))] == [
        (70_000, 0, 70_000, 0),
        (30_000, 20_000, 10_000, 50_000),
        (0, 0, 0, 30_000),
    ]
    assert [
        row[1] for row in values(store.trailing(["monthly_active_players"], 2))
    ] == [70_000, 80_000, 30_000]


def test_sequential_ids_are_contiguous_and_independent_of_row_order(spark):
    rows_with_ids = values(with_sequential_ids(spark.range(1000), "id", after=5))
    assert sorted(seq_id for _, seq_id in rows_with_ids) == list(range(6, 1006))
    assert (
        values(
            with_sequential_ids(spark.range(999, -1, -1).repartition(3), "id", after=5)
        )
        == rows_with_ids
    )
