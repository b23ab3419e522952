"""Test the full warehouse build: resuming after failure, partial rebuilds and data quality checks."""

from dataclasses import replace
from inspect import signature

import pytest

from playledger.catalog import QUERIES
from playledger.plain_sql import SQL_ROOT
from playledger.plans.build import CONTROL_COLUMNS, TABLE_NAMES, build
from playledger.plans.names import build_data_dictionary, describe_relations
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse
from playledger.quality.declared import TABLE_CHECKS
from playledger.quality.queries import check_built_tables, check_rows_on_write
from playledger.settings import DEFAULTS
from playledger.sources.feeds import read_feed
from tests.builders import at, values


def versions(warehouse):
    return {name: warehouse.table(name).versions.latest() for name in TABLE_NAMES}


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory):
    """Return a warehouse whose build failed partway and was resumed, plus its table versions at the failure."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))

    def read_feed_failing_on_reviews(feed):
        if feed == "raw_reviews":
            raise OSError("the review feed is down")
        return read_feed(spark, awkward_dir, feed)

    with pytest.raises(OSError, match="review feed"):
        build(Studio(spark, read_feed_failing_on_reviews), warehouse, run_id="nightly")
    versions_at_failure = versions(warehouse)
    build(Studio.from_parquet(spark, awkward_dir), warehouse, run_id="nightly")
    return warehouse, versions_at_failure


@pytest.fixture
def warehouse(resumed):
    return resumed[0]


def test_resume_skips_completed_tables_and_builds_the_rest(resumed):
    warehouse, versions_at_failure = resumed
    current_versions = versions(warehouse)
    assert versions_at_failure["session_facts"] == current_versions["session_facts"]
    assert versions_at_failure["title_dimension"] is None
    assert all(current_versions.values())


def test_reports_are_read_in_sorted_order(warehouse):
    rows = (
        warehouse.read("monetization")
        .select("title_id", "activity_month", "purchase_category")
        .collect()
    )
    assert rows == sorted(rows)


def test_failed_checks_are_stored_without_stopping_the_build(warehouse):
    passed = values(warehouse.read("quality_results"), "passed")
    assert len(passed) == 158
    assert set(passed) == {True, False}


def test_table_checks_match_reference_failure_counts(spark, warehouse, awkward_dir):
    tables = {name: warehouse.read(name).collect() for name in TABLE_NAMES}

    def count_failures(check):
        keys = [
            tuple(row[column] for column in check.columns)
            for row in tables[check.table]
        ]
        non_null_keys = [key for key in keys if key != (None,)]
        if check.kind == "not_null":
            return len(keys) - len(non_null_keys)
        if check.kind == "accepted_values":
            return len({value for (value,) in non_null_keys} - set(check.allowed))
        if check.kind == "relationship":
            parent_keys = {row[check.parent[1]] for row in tables[check.parent[0]]}
            return sum(value not in parent_keys for (value,) in non_null_keys)
        return sum(non_null_keys.count(key) > 1 for key in set(non_null_keys))

    results = values(
        check_built_tables(spark, awkward_dir, warehouse.folder).drop("passed")
    )
    assert results == sorted(
        (check.kind, check.table, check.columns[0], count_failures(check))
        for check in TABLE_CHECKS
    )
    write_checks_df = check_rows_on_write(spark, awkward_dir, warehouse.folder)
    assert values(write_checks_df.drop("passed")) == [
        row for row in results if row[0] in ("not_null", "accepted_values")
    ]
    assert not write_checks_df.inputFiles()


def test_published_relations_are_readable_from_another_session(
    spark, warehouse, awkward_dir
):
    names = warehouse.publish_names(awkward_dir, "studio", as_tables=True)
    other_session = spark.newSession()
    relations = describe_relations(other_session, "studio", names).collect()
    assert (
        len(relations) == 28
        and sum(row.is_view for row in relations) == 10
        and all(row.description for row in relations)
    )
    assert all(
        row.row_count == warehouse.table(row.relation_name).read().count()
        for row in relations
        if not row.is_view
    )
    for feed, cleaned_df in Studio.from_parquet(
        spark, awkward_dir
    ).cleaned_feeds.items():
        staging_df = other_session.sql(
            f"select * from studio.{feed.replace('raw_', 'stg_')}"
        )
        assert dict(staging_df.dtypes) == dict(cleaned_df.dtypes) and values(
            staging_df, *cleaned_df.columns
        ) == values(cleaned_df)


def test_every_column_has_a_unique_catalog_description(spark, warehouse):
    warehouse.register("described")
    data_dictionary = build_data_dictionary(
        spark.newSession(), "described", list(CONTROL_COLUMNS)
    ).collect()
    for name in CONTROL_COLUMNS:
        entries, table_df = [
            row for row in data_dictionary if row.table_name == name
        ], warehouse.table(name).read()
        null_counts = [column.null_count for column in table_df.toArrow().columns]
        assert [(row.column_name, row.data_type) for row in entries] == table_df.dtypes
        assert [row.null_count for row in entries] == null_counts
        assert len(
            {row.description for row in entries} - {None, *table_df.columns}
        ) == len(entries)


def test_rebuild_updates_catalog_table_and_lists_superseded_versions(
    spark, studio, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store("transaction_facts", studio(transactions=[{}]))
    first_version = warehouse.table("transaction_facts").versions.latest()
    assert warehouse.register("sales") == ["transaction_facts"]
    Warehouse(spark, str(tmp_path)).store(
        "transaction_facts", studio(transactions=[{}] * 3)
    )
    assert spark.newSession().table("sales.transaction_facts").count() == 3
    assert (warehouse.superseded(), warehouse.superseded(keep=2)) == (
        [first_version.path],
        [],
    )
    assert spark.read.parquet(first_version.path).count() == 1


def test_register_does_not_overwrite_managed_table(spark, studio, tmp_path):
    spark.sql("create schema theirs")
    spark.sql(
        "create table theirs.platform_dimension using parquet as select 1 as precious"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store("platform_dimension", studio())
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register("theirs")
    assert spark.table("theirs.platform_dimension").count() == 1


WAREHOUSE_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if "warehouse" in signature(query).parameters
    and list(SQL_ROOT.glob(f"*/sql/{name}.sql"))
]


def test_partial_rebuild_reruns_affected_checks(spark, studio, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    sku = {"sku_category": "hats"}
    build(
        studio(skus=[sku], transactions=[{"sku_id": "S2"}]),
        warehouse,
        ["sku_dimension", "transaction_facts"],
    )
    before_df = warehouse.read("quality_results")
    assert values(before_df.filter("not passed"), "column_name") == [
        "sku_category",
        "sku_id",
    ]
    build(studio(skus=[sku, sku]), warehouse, ["sku_dimension"])
    after_df = warehouse.read("quality_results")
    assert values(after_df.filter("not passed"), "column_name") == ["sku_category"]
    assert values(after_df, "kind", "subject", "column_name") == values(
        before_df, "kind", "subject", "column_name"
    )


def test_builds_single_table_with_custom_thresholds(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    build(
        Studio.from_parquet(
            spark, awkward_dir, replace(DEFAULTS, last_retention_week=1)
        ),
        warehouse,
        ["cohort_retention"],
    )
    assert set(values(warehouse.read("cohort_retention"), "week_offset")) == {0, 1}


def test_rejects_unknown_table(studio, warehouse):
    with pytest.raises(ValueError, match="unknown tables: fun_facts"):
        build(studio(), warehouse, only=["fun_facts"])
