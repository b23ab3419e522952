"""Entry points for the full build."""

from collections.abc import Collection
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playledger.plans.build import CONTROL_COLUMNS, build
from playledger.plans.names import build_data_dictionary, describe_relations
from playledger.plans.players import PlayerStore, compute_audience_value
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse
from playledger.settings import Settings
from playledger.sources.folders import create_scratch_folder


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings | None = None,
    only: Collection[str] = (),
    run_id: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Build and validate all dimensions, facts, reports and history tables, and return their control totals."""
    return build(
        Studio.from_parquet(spark, data_dir, settings),
        Warehouse(spark, target),
        only,
        run_id,
        run_at,
    )


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Build the warehouse, register its tables and cleaned feeds in the catalog, and describe them from a new session.

    Relations are registered in ``schema``, which defaults to ``playledger``, or to a uniquely named schema for
    a warehouse in scratch space.
    """
    studio = Studio.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, target)
    schema = _schema(schema, target)
    build(studio, warehouse)
    relation_names = warehouse.publish_names(data_dir, schema, as_tables=True)
    return spark.createDataFrame(
        describe_relations(spark.newSession(), schema, relation_names).toArrow()
    )


def publish_data_dictionary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Build and register the warehouse, and return each column's type, null count and description from a new session.

    The transaction facts are rebuilt after registration, so the result also shows that descriptions survive a rebuild.
    """
    studio = Studio.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, target)
    schema = _schema(schema, target)
    build(studio, warehouse)
    warehouse.register(schema)
    build(studio, warehouse, only=["transaction_facts"])
    return spark.createDataFrame(
        build_data_dictionary(
            spark.newSession(), schema, list(CONTROL_COLUMNS)
        ).toArrow()
    )


def publish_player_store(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Write and register the bucketed player tables, then query each title's audience value in plain SQL."""
    studio = Studio.from_parquet(spark, data_dir)
    schema = _schema(schema, target)
    store = PlayerStore(studio, target or create_scratch_folder(spark, "players"))
    store.refresh(
        studio.raw("raw_play_sessions"),
        studio.raw("raw_transactions"),
        studio.settings.as_of,
    )
    store.register(schema)
    return compute_audience_value(spark, schema)


def _schema(schema: str | None, target: str | None) -> str:
    return schema or ("playledger" if target else f"playledger_{uuid4().hex[:12]}")
