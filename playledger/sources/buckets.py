"""Bucketed Parquet tables. Tables with the same bucketing can be joined and grouped on the key without a shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.text import sql_literal
from playledger.sources.folders import qualify_path


@dataclass(frozen=True)
class BucketSpec:
    key: str
    count: int

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` so that each partition holds one bucket."""
        return rows.repartition(self.count, self.key)

    def write(self, rows: DataFrame, path: str) -> DataFrame:
        """Write ``rows`` as a bucketed table in the new folder ``path``, and return the stored table.

        Each task writes one file per bucket it has rows for. To avoid many small files, repartition the input
        with ``spread`` or derive it from tables with the same bucketing.
        """
        spark = rows.sparkSession
        with _temporary_table_name(spark) as table_name:
            writer = rows.write.bucketBy(self.count, self.key).sortBy(self.key)
            writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
            return spark.table(table_name)

    def read(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"create table {table_name} {self.definition(spark, path, schema_ddl)}"
            )
            return spark.table(table_name)

    def definition(self, spark: SparkSession, path: str, schema_ddl: str) -> str:
        """Return the DDL that follows ``CREATE TABLE <name>`` for the bucketed data at ``path``."""
        return (
            f"({schema_ddl}) using parquet clustered by ({self.key}) sorted by ({self.key}) "
            f"into {self.count} buckets location {sql_literal(qualify_path(spark, path))}"
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Bucketing can only be declared through the catalog, but a DataFrame stays usable after its entry is dropped.
    """
    table_name = f"playledger_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
