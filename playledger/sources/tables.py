"""Parquet tables with atomic overwrites, and the data contracts enforced on write."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.operators.observing import Observer
from playledger.operators.sizing import get_input_bytes
from playledger.sources.folders import Version, Versions

# Each task writes one file per output partition it has rows for. At or above this input size, a
# rebalance shuffle is cheaper than the resulting small files.
REBALANCE_FROM_BYTES = 50 << 30


class ContractViolation(Exception):
    """Raised when a write is rejected because ``column`` violates the table's contract."""

    def __init__(self, column: str, reason: str) -> None:
        super().__init__(f"column {column} {reason}")
        self.column = column


@dataclass(frozen=True)
class Contract:
    """A table's data contract: its column names, their types and an optional non-null key."""

    columns: str
    key: str | None = None
    partition_by: tuple[str, ...] = ()
    present_by: tuple[str, ...] = ()
    # Columns that uniquely identify a row when the table has no key. They are nullable.
    grain: tuple[str, ...] = ()

    @property
    def row_key(self) -> tuple[str, ...]:
        return (self.key,) if self.key else self.grain

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def select(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns from ``rows`` in schema order, without casting."""
        return rows.selectExpr(self.schema.names)

    def present(self, rows: DataFrame) -> DataFrame:
        """Sort ``rows`` in the table's display order, if it has one."""
        return rows.orderBy(*self.present_by) if self.present_by else rows

    def null_keys(self, rows: DataFrame) -> int:
        return (
            rows.filter(F.col(self.key).isNull()).count()
            if self.key in rows.columns
            else 0
        )

    def check_columns(self, rows: DataFrame) -> None:
        actual_types = dict(rows.dtypes)
        for field in self.schema:
            expected = field.dataType.simpleString()
            actual = actual_types.pop(field.name, None)
            if actual != expected:
                raise ContractViolation(
                    field.name,
                    f"is {actual}, not {expected}" if actual else "is missing",
                )
        if actual_types:
            raise ContractViolation(next(iter(actual_types)), "is not declared")

    def check_key(self, rows: DataFrame, known_null_count: int | None = None) -> None:
        if null_count := (
            self.null_keys(rows) if known_null_count is None else known_null_count
        ):
            raise ContractViolation(self.key, f"is null in {null_count} rows")


class ValidationResult(NamedTuple):
    accepted: bool
    offending_column: str | None
    null_keys: int


class Table:
    """A versioned table that is overwritten atomically, so readers never see a partial write.

    ``on_replace`` is called after each overwrite is published. ``measures`` are integer-valued SQL
    aggregates, collected as metrics during the write and stored with the version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        contract: Contract,
        on_replace: Callable[[], None] = lambda: None,
        measures: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.contract = contract
        self.versions = Versions(spark, path)
        self._on_replace = on_replace
        self._measures = measures

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def location(self) -> str:
        """Return the path of the latest published version."""
        if (latest := self.versions.latest()) is None:
            raise FileNotFoundError(
                f"no table has been published at {self.versions.path}"
            )
        return latest.path

    def read(self) -> DataFrame:
        return self._scan(self.location())

    def measured(self) -> dict[str, int]:
        """Return the metrics recorded when the latest version was written."""
        latest = self.versions.latest()
        return (latest and self.versions.note(latest)) or {}

    def superseded(self, keep: int) -> list[str]:
        return [version.path for version in self.versions.published()[:-keep]]

    def stage(self, rows: DataFrame, label: str = "run") -> tuple[Version, DataFrame]:
        """Validate ``rows`` against the contract, write an unpublished version, and return it with the staged data.

        The schema is validated against the query plan, and null keys are counted during the write.
        """
        self.contract.check_columns(rows)
        if self.contract.partition_by and get_input_bytes(rows) >= REBALANCE_FROM_BYTES:
            rows = rows.hint("rebalance", *self.contract.partition_by)
        null_count_expr = self.contract.key and f"count_if({self.contract.key} is null)"
        observer = Observer(
            rows, list(filter(None, (null_count_expr, *self._measures)))
        )
        with self.versions.drafting(label) as version:
            observer.rows.write.partitionBy(*self.contract.partition_by).parquet(
                version.path
            )
            staged_df = self._scan(version.path)
            metrics = observer.results(staged_df)
            self.contract.check_key(staged_df, metrics.get(null_count_expr))
            self.versions.annotate(version, metrics)
        return version, staged_df

    def replace(self, rows: DataFrame, label: str = "run") -> DataFrame:
        """Validate ``rows`` against the contract, overwrite the table and return the written data."""
        version, staged_df = self.stage(rows, label)
        self.versions.publish(version)
        self._on_replace()
        return staged_df

    def offer(self, rows: DataFrame) -> ValidationResult:
        """Like ``replace``, but report a contract violation in the result instead of raising."""
        try:
            self.replace(rows)
        except ContractViolation as violation:
            return ValidationResult(
                False, violation.column, self.contract.null_keys(rows)
            )
        return ValidationResult(True, None, 0)

    def _scan(self, path: str) -> DataFrame:
        df = self.spark.read.schema(self.contract.columns).parquet(path)
        # Spark moves partition columns to the end, so restore the declared order.
        return self.contract.select(df) if self.contract.partition_by else df
