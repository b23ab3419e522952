"""Test catalog registration across rebuilds, audited refreshes, and recovery from interrupted refreshes."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from playledger.plans.build import build
from playledger.plans.refresh import refresh
from playledger.plans.warehouse import Warehouse
from playledger.sources.folders import Versions
from playledger.sources.tables import Table
from tests.builders import at, values

NET_RULE = "check_monthly_net_nonnegative"
REFUND = {"transaction_type": "refund", "transaction_at": "2026-03-10"}


@pytest.fixture(scope="module", autouse=True)
def without_temporary_views(spark):
    """Drop temp views left in the shared session by other tests, since ``SHOW TABLES`` lists them in every schema."""
    for view in spark.sql("show views").filter("isTemporary").collect():
        spark.catalog.dropTempView(view.viewName)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "it's here"))


@pytest.mark.parametrize(
    ("schema", "as_tables"), [("live_views", False), ("live_tables", True)]
)
def test_concurrent_reader_sees_each_rebuild_atomically(
    spark, studio, warehouse, schema, as_tables
):
    def write_facts(months):
        sales = [{"transaction_at": f"2026-0{month}-10"} for month in months]
        warehouse.store("transaction_facts", studio(transactions=sales))

    def count_rows():
        return reader.table(f"{schema}.transaction_facts").count()

    def poll_row_counts():
        return [count_rows() for _ in iter(done.is_set, True)]

    write_facts([1])
    warehouse.register(schema, as_tables)
    reader, done = spark.newSession(), Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll_row_counts)
        try:
            for months in ([1, 2, 3], [4] * 5, [], [2] * 7):
                write_facts(months)
                assert count_rows() == len(months)
        finally:
            done.set()
    assert set(future.result()) <= {1, 3, 5, 0, 7}
    assert all(
        column.description
        for column in reader.catalog.listColumns(f"{schema}.transaction_facts")
    )
    assert as_tables or spark.sql(f"show tables in {schema}_versions").count() == 2


def test_partial_rebuild_reruns_dependent_rules(studio, warehouse):
    for transactions, expected_failures in (
        ([{}] * 2, []),
        ([{}, {}, REFUND], [NET_RULE]),
    ):
        build(studio(transactions=transactions), warehouse, ["transaction_facts"])
        rule_results = warehouse.read("quality_results").filter("kind = 'rule'")
        assert (
            rule_results.count(),
            values(rule_results.filter("not passed"), "subject"),
        ) == (3, expected_failures)


def test_blocked_refresh_is_audited_and_leaves_tables_unchanged(
    spark, studio, warehouse, tmp_path
):
    tables = ["transaction_facts", "monetization"]
    assert refresh(studio(transactions=[{}]), warehouse, tables, [NET_RULE]).published
    warehouse.register("audited")
    paths_before = {
        *tmp_path.glob("*/transaction_facts/*"),
        *tmp_path.glob("*/monetization/*"),
    }
    assert not refresh(
        studio(transactions=[{}, {}, REFUND]), warehouse, tables, [NET_RULE]
    ).published
    assert paths_before == {
        *tmp_path.glob("*/transaction_facts/*"),
        *tmp_path.glob("*/monetization/*"),
    }
    assert values(spark.table("audited.monetization"), "net_revenue_usd") == [10]
    assert refresh(
        studio(transactions=[{}, {}, REFUND]),
        warehouse,
        tables,
        ["check_utc_conversion"],
    ).published
    assert values(spark.table("audited.monetization"), "net_revenue_usd") == [-10, 20]
    audits = warehouse.audits.read()
    assert values(audits.filter(audits.rule_name == NET_RULE).drop("rule_name")) == [
        (1, True, 0, True),
        (2, True, 1, False),
        (3, True, 1, True),
    ]
    assert values(audits.filter("not evaluated"), "failures") == [None] * 6


def test_next_refresh_completes_interrupted_publish(studio, warehouse, monkeypatch):
    tables = ["platform_dimension", "sku_dimension"]
    original_publish = Versions.publish
    publish_calls = []

    def fail_on_second_table(versions, version):
        publish_calls.append(version)
        return 1 / 0 if len(publish_calls) == 3 else original_publish(versions, version)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Versions, "publish", fail_on_second_table)
        refresh(studio(platforms=[{}], skus=[{}]), warehouse, tables)
    assert len(warehouse.stored()) == 1
    refresh(studio(), warehouse, [])
    assert [warehouse.read(name).count() for name in tables] == [1, 1]


def test_next_refresh_updates_quality_results_after_interruption(
    studio, warehouse, monkeypatch
):
    def get_failed_rules():
        return values(
            warehouse.read("quality_results").filter("kind = 'rule' and not passed"),
            "subject",
        )

    refresh(studio(transactions=[{}]), warehouse, ["transaction_facts"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("playledger.plans.refresh.recheck", lambda *_: 1 / 0)
        refresh(studio(transactions=[{}, {}, REFUND]), warehouse, ["transaction_facts"])
    assert (warehouse.read("transaction_facts").count(), get_failed_rules()) == (3, [])
    refresh(studio(), warehouse, [])
    assert get_failed_rules() == [NET_RULE]
    assert len(warehouse.table("quality_results").versions.published()) == 2


def test_refresh_rejects_unknown_blocking_rule(studio, warehouse):
    with pytest.raises(ValueError, match="check_everything"):
        refresh(studio(), warehouse, ["monetization"], ["check_everything"])
