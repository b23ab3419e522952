"""Spark catalog registration, so other sessions can query the warehouse in plain SQL without this library.

A catalog entry switches between table versions with a single ``ALTER``, so it is never missing and never exposes
a mix of versions. By default the entry is a view, which Spark resolves on every query, so even a session that has
already read it sees a rebuild immediately. The views are backed by external tables in ``<schema>_versions``.

For engines that cannot read Spark views, the entry can be an external table instead. Spark caches the file
listing of such a table per session, so a session that has read one needs ``REFRESH TABLE`` after a rebuild,
unless ``spark.sql.filesourceTableRelationCacheSize`` is 0 (as set by ``build_session``).
"""

import posixpath
import re
from collections.abc import Callable
from itertools import takewhile
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.columns import quote_identifier, expression_to_sql
from playledger.functions.text import sql_literal
from playledger.operators.joins import union_all
from playledger.settings import Settings
from playledger.sources.feeds import (
    FEEDS,
    conformed_columns,
    get_declared_types,
    read_feed,
)
from playledger.sources.folders import Version, qualify_path
from playledger.sources.history_log import HistoryLog
from playledger.sources.tables import Table
from playledger.warehouse.cleaning import DEDUP_ORDER_COLUMNS, build_cleaned_columns
from playledger.warehouse.dictionary import TABLE_DESCRIPTIONS, describe_column

# Table property that marks a catalog entry as owned by this library and records its layout.
_LAYOUT_PROPERTY = "playledger.layout"
_VIEW_LAYOUT = "view"


def register_table(
    table: Table | HistoryLog, schema: str, name: str, as_table: bool = False
) -> None:
    """Register the table's current version and descriptions. Never overwrites an entry this library does not own."""
    spark = table.spark
    full_name = f"`{schema}`.{name}"
    if as_table and _is_registered(spark, full_name, _layout_fingerprint(table)):
        spark.sql(f"alter table {full_name} set location {_location_literal(table)}")
    elif as_table:
        _create_table(table, full_name, name)
    elif isinstance(table, HistoryLog):
        _create_or_alter_view(spark, full_name, TABLE_DESCRIPTIONS[name], table.query())
    else:
        version_table = _register_version_table(
            spark,
            schema,
            name,
            table.location(),
            lambda identifier: _create_table(table, identifier, name),
        )
        query = f"select {', '.join(table.contract.schema.names)} from {version_table}"
        _create_or_alter_view(spark, full_name, TABLE_DESCRIPTIONS[name], query)


def create_schema(spark: SparkSession, schema: str) -> None:
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(
            f"a schema name holds only letters, digits and _, unlike {schema!r}"
        )
    spark.sql(f"create schema if not exists `{schema}`")


def register_version(
    spark: SparkSession,
    schema: str,
    name: str,
    description: str,
    version: Version,
    table_ddl: str,
) -> None:
    """Register ``version`` as a table defined by ``table_ddl`` and point a view at it. The view preserves bucketing."""

    def create_table(identifier: str) -> None:
        spark.sql(
            f"create table {identifier} {table_ddl} tblproperties ('{_LAYOUT_PROPERTY}' = 'version')"
        )

    version_table = _register_version_table(
        spark, schema, name, version.path, create_table
    )
    _create_or_alter_view(
        spark, f"`{schema}`.{name}", description, f"select * from {version_table}"
    )


def _register_version_table(
    spark: SparkSession,
    schema: str,
    name: str,
    folder: str,
    create_table: Callable[[str], None],
) -> str:
    """Register the version in ``folder`` as its own table using ``create_table``, and return the qualified name.

    The previous version's table is retained for queries still being planned. Older tables are dropped from the
    catalog, but their files are not deleted.
    """
    versions_schema = f"`{schema}_versions`"
    version_number, _, suffix = posixpath.basename(folder).split(".")
    version_table = f"{name}_{version_number}_{suffix}"
    spark.sql(f"create schema if not exists {versions_schema}")
    candidate_tables = (
        row.tableName
        for row in spark.sql(
            f"show tables in {versions_schema} like '{name}_*'"
        ).collect()
    )
    existing_tables = sorted(
        table_name
        for table_name in candidate_tables
        if re.fullmatch(rf"{name}_\d+_\w+", table_name)
    )
    if version_table not in existing_tables:
        create_table(f"{versions_schema}.{version_table}")
        view_ddl = _get_view_ddl(spark, f"`{schema}`.{name}")
        for table_name in existing_tables:
            if table_name not in view_ddl and _get_layout_property(
                spark, f"{versions_schema}.{table_name}"
            ):
                spark.sql(f"drop table {versions_schema}.{table_name}")
    return f"{versions_schema}.{version_table}"


def _create_table(table: Table | HistoryLog, full_name: str, name: str) -> None:
    spark = table.spark
    partition_columns = ", ".join(table.contract.partition_by)
    if partition_columns:
        # Discover partitions from the file system instead of the metastore, so they follow the table's location.
        spark = spark.newSession()
        spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    column_definitions = (
        f"{field.name} {field.dataType.simpleString()} comment {sql_literal(describe_column(name, field.name))}"
        for field in table.contract.schema
    )
    spark.sql(
        f"create table {full_name} ({', '.join(column_definitions)}) using parquet "
        + (f"partitioned by ({partition_columns}) " if partition_columns else "")
        + f"comment {sql_literal(TABLE_DESCRIPTIONS[name])} location {_location_literal(table)} "
        + f"tblproperties ('{_LAYOUT_PROPERTY}' = '{_layout_fingerprint(table)}')"
    )


def _create_or_alter_view(
    spark: SparkSession, full_name: str, description: str, query: str
) -> None:
    """Create the view or alter it in place. Avoids ``CREATE OR REPLACE``, which drops the view before recreating it."""
    if _is_registered(spark, full_name, _VIEW_LAYOUT):
        spark.sql(f"alter view {full_name} as {query}")
    else:
        properties = f"comment {sql_literal(description)} tblproperties ('{_LAYOUT_PROPERTY}' = '{_VIEW_LAYOUT}')"
        spark.sql(f"create view {full_name} {properties} as {query}")


def _is_registered(spark: SparkSession, full_name: str, layout: str) -> bool:
    if not spark.catalog.tableExists(full_name):
        return False
    if _get_layout_property(spark, full_name) != layout:
        raise ValueError(
            f"{full_name} exists and is not an external table or view that was registered in this way"
        )
    return True


def _get_layout_property(spark: SparkSession, full_name: str) -> str | None:
    return dict(spark.sql(f"show tblproperties {full_name}").collect()).get(
        _LAYOUT_PROPERTY
    )


def _get_view_ddl(spark: SparkSession, full_name: str) -> str:
    return (
        spark.sql(f"show create table {full_name}").first()[0]
        if _is_registered(spark, full_name, _VIEW_LAYOUT)
        else ""
    )


def _layout_fingerprint(table: Table | HistoryLog) -> str:
    return f"table-{crc32(repr((table.contract.schema.simpleString(), table.contract.partition_by)).encode())}"


def _location_literal(table: Table | HistoryLog) -> str:
    return sql_literal(qualify_path(table.spark, table.location()))


def register_cleaned_feeds(
    spark: SparkSession, data_dir: str, schema: str, settings: Settings
) -> list[str]:
    """Create a ``stg_`` view over each Parquet feed and return the view names.

    ``raw_platforms`` is skipped because it is persisted as a table.
    """
    view_names = {
        feed: feed.replace("raw_", "stg_", 1)
        for feed in FEEDS
        if feed != "raw_platforms"
    }
    for feed, view_name in view_names.items():
        # A view infers its schema from a single file, so fail early if any file is missing a column.
        read_feed(spark, data_dir, feed)
        source_relation = "parquet." + quote_identifier(
            qualify_path(spark, f"{data_dir}/{feed}.parquet")
        )
        conformed_query = f"select {', '.join(conformed_columns(spark.table(source_relation), feed))} from {source_relation}"
        cleaned_columns = build_cleaned_columns(
            feed, get_declared_types(feed), settings
        )
        select_list = ", ".join(
            f"{expression_to_sql(spark, column)} as {name}"
            for name, column in cleaned_columns.items()
        )
        query = f"select {select_list} from ({conformed_query})"
        if feed == "raw_play_sessions":
            query = _deduplicate_deliveries_sql(query)
        _create_or_alter_view(
            spark, f"`{schema}`.{view_name}", f"The feed {feed}, cleaned", query
        )
    return list(view_names.values())


def _deduplicate_deliveries_sql(source_query: str) -> str:
    row_number_expr = f"row_number() over (partition by session_id order by {', '.join(DEDUP_ORDER_COLUMNS)})"
    return f"select * except (delivery) from (select *, {row_number_expr} as delivery from ({source_query})) where delivery = 1"


def describe_relations(spark: SparkSession, schema: str, names: list[str]) -> DataFrame:
    """Return each relation's view flag, column names, row count and comment, as seen by ``spark``."""
    summary_dfs = []
    for name in names:
        metadata = spark.catalog.getTable(f"`{schema}`.{name}")
        df = spark.table(f"`{schema}`.{name}")
        summary_dfs.append(
            df.agg(
                F.lit(name).alias("relation_name"),
                F.lit(metadata.tableType == "VIEW").alias("is_view"),
                F.lit(",".join(sorted(df.columns))).alias("column_names"),
                F.count("*").alias("row_count"),
                F.lit(metadata.description).alias("description"),
            )
        )
    return union_all(summary_dfs)


def build_data_dictionary(
    spark: SparkSession, schema: str, names: list[str]
) -> DataFrame:
    """Return each column's type, row count, null count and comment, as seen by ``spark``. Scans each table once."""
    dictionary_dfs = []
    for name in names:
        describe_rows = spark.sql(f"describe `{schema}`.{name}").collect()
        struct_exprs = (
            f"struct('{column}' as column_name, '{data_type}' as data_type, count(*) as row_count, "
            f"count_if({column} is null) as null_count, nullif({sql_literal(comment or '')}, '') as description)"
            for column, data_type, comment in takewhile(
                lambda row: row.col_name.isidentifier(), describe_rows
            )
        )
        column_stats_df = spark.table(f"`{schema}`.{name}").selectExpr(
            f"array({', '.join(struct_exprs)}) as columns"
        )
        dictionary_dfs.append(
            column_stats_df.selectExpr(f"'{name}' as table_name", "inline(columns)")
        )
    return union_all(dictionary_dfs)
