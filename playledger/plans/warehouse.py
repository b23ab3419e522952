"""A warehouse directory that stores each table in a subdirectory named after it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger.plans.audits import AuditLog
from playledger.plans.names import create_schema, register_cleaned_feeds, register_table
from playledger.plans.studio import Studio
from playledger.quality.declared import TABLE_CHECKS
from playledger.quality.observed import observation_expressions
from playledger.settings import Settings
from playledger.sources.folders import Versions, create_scratch_folder
from playledger.sources.history_log import HistoryLog
from playledger.sources.tables import Table
from playledger.warehouse.dictionary import TABLE_DESCRIPTIONS
from playledger.warehouse.layouts import TABLES


class Warehouse:
    """Tables stored under ``folder``, which defaults to a scratch directory that lasts until the application exits."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "warehouse")
        self.audits = AuditLog(spark, f"{self.folder}/audits")
        # Track each catalog schema the tables are registered in as an empty version labelled with the schema name.
        self._schemas = Versions(spark, f"{self.folder}/catalog_schemas")
        self._rolled_up: tuple[set[str], Settings] | None = None
        self._rollups: dict[str, DataFrame] = {}

    def table(self, name: str) -> Table | HistoryLog:
        if name not in TABLES:
            raise ValueError(f"unknown table {name!r}; choose from {', '.join(TABLES)}")
        table_args = (
            self.spark,
            f"{self.folder}/{name}",
            TABLES[name],
            partial(self.update_names, name),
        )
        if name.endswith("_history"):
            return HistoryLog(*table_args)
        return Table(*table_args, measures=observation_expressions(name, TABLE_CHECKS))

    def read(self, name: str) -> DataFrame:
        """Read a stored table, applying its sort order if it defines one."""
        table = self.table(name)
        return table.contract.present(table.read())

    def store(self, name: str, studio: Studio) -> DataFrame:
        """Overwrite a table with the studio's DataFrame of the same name, and return it as ``read`` would."""
        table = self.table(name)
        return table.contract.present(table.replace(getattr(studio, name)))

    def publish_cleaned_feeds(self, studio: Studio) -> list[str]:
        """Register each cleaned feed as the temp view ``stg_<feed>``, and return the view names.

        The storefront feed is materialized so that it keeps the revision of the run that published it.
        The other feeds are views over the raw files.
        """
        views = {
            feed.replace("raw_", "stg_", 1): df
            for feed, df in studio.cleaned_feeds.items()
        }
        views["stg_platforms"] = self.table("stg_platforms").replace(
            views["stg_platforms"]
        )
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def stored(self) -> dict[str, DataFrame]:
        """Return all published tables, keyed by name."""
        tables = {name: self.table(name) for name in TABLES}
        return {name: table.read() for name, table in tables.items() if table.exists()}

    def rollups_of(
        self, session_facts: DataFrame, settings: Settings
    ) -> dict[str, DataFrame]:
        """Return this instance's cache of stored session fact rollups, resetting it if the facts or settings changed.

        A version's files are immutable, so their paths are enough to detect a change in the facts.
        """
        if (
            cache_key := (set(session_facts.inputFiles()), settings)
        ) != self._rolled_up:
            self._rolled_up, self._rollups = cache_key, {}
        return self._rollups

    def measured(self) -> dict[str, dict[str, int]]:
        """Return the metrics observed at write time for each table with declared checks."""
        return {
            name: self.table(name).measured()
            for name in {check.table for check in TABLE_CHECKS}
        }

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the paths of all but each table's latest ``keep`` versions, for storage lifecycle tools to expire."""
        if keep < 1:
            raise ValueError("the current version of a table must be kept")
        return [path for name in TABLES for path in self.table(name).superseded(keep)]

    def register(self, schema: str, as_tables: bool = False) -> list[str]:
        """Register the stored tables in a catalog schema, and return their names. Rebuilds refresh the entries.

        They are registered as views unless ``as_tables`` is set; see ``plans.names`` for the difference.
        """
        create_schema(self.spark, schema)
        names = [name for name in TABLE_DESCRIPTIONS if self.table(name).exists()]
        for name in names:
            register_table(self.table(name), schema, name, as_tables)
        if self._registered().get(schema) != as_tables:
            with self._schemas.publishing(schema, note=as_tables):
                pass
        return names

    def publish_names(
        self, data_dir: str, schema: str, as_tables: bool = False
    ) -> list[str]:
        """Register the stored tables, and the cleaned feeds in ``data_dir`` as ``stg_<feed>``. Return all names."""
        studio = Studio.from_parquet(self.spark, data_dir)
        self.table("stg_platforms").replace(studio.platforms)
        return self.register(schema, as_tables) + register_cleaned_feeds(
            self.spark, data_dir, schema, studio.settings
        )

    def update_names(self, name: str) -> None:
        """Point a table's catalog entry at its current version in every registered schema."""
        for schema, as_tables in self._registered().items():
            if name in TABLE_DESCRIPTIONS and self.spark.catalog.databaseExists(schema):
                register_table(self.table(name), schema, name, as_tables)

    def _registered(self) -> dict[str, bool]:
        return {
            version.label: bool(self._schemas.note(version))
            for version in self._schemas.published()
        }


def open_studio(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> Studio:
    """Create a studio over Parquet feeds that reuses the tables stored in ``warehouse`` instead of recomputing them."""
    studio = Studio.from_parquet(spark, data_dir)
    return studio.reading(Warehouse(spark, warehouse).stored()) if warehouse else studio
