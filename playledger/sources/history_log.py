"""Append-only storage for a history table.

Each merge publishes one folder containing the observations from its runs (``observed``) and the resulting changes
to row versions (``changes``). Observations are retained so that late-arriving runs can be merged out of order.
Reads resolve the latest change for each row version, and changes are periodically compacted into one snapshot.
"""

import posixpath
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.sources.folders import Version, Versions, qualify_path, escape_glob
from playledger.sources.tables import Contract

_CURRENT_VERSIONS_SQL = """
    {every} as own left anti join {later} as later
    on later.version_id = own.version_id and later.merge_number > own.merge_number and later.change <> 'added'
    where own.change <> 'removed'"""


class _MergeMetadata(NamedTuple):
    """Cumulative metadata for a merge and all earlier merges."""

    # Maps each run time to the checksum of the run's rows and the folder that stores them.
    runs: dict[str, list[str]]
    # Change folders that make up the history, oldest first. The first contains only inserts.
    folders: list[str]


class HistoryLog:
    """A single-writer history log. ``on_change`` is called after each merge is published."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        contract: Contract,
        on_change: Callable[[], None] = lambda: None,
        fold_every: int = 50,
    ) -> None:
        self.spark = spark
        self.contract = contract
        self.fold_every = fold_every
        self.versions = Versions(spark, path)
        self._on_change = on_change

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def runs(self) -> dict[str, str]:
        """Return the checksum of each merged run, keyed by run time."""
        return {
            run_time: checksum
            for run_time, (checksum, _) in self._contents().runs.items()
        }

    def read(self) -> DataFrame:
        if not (folders := self._contents().folders):
            raise FileNotFoundError(
                f"no history has been published at {self.versions.path}"
            )
        df = self._changes(folders)
        if len(folders) > 1:
            df = self.spark.sql(
                f"select * from {_CURRENT_VERSIONS_SQL}",
                every=df,
                later=self._changes(folders[1:]),
            )
        return self.contract.select(df)

    def query(self) -> str:
        """Return SQL equivalent to ``read`` that runs in any Spark session without this library."""

        def build_ref(folders: list[str]) -> str:
            root = escape_glob(qualify_path(self.spark, self.versions.path)).replace(
                "`", "``"
            )
            return f"parquet.`{root}/{{{','.join(folders)}}}/changes`"

        folders = self._contents().folders
        source = (
            _CURRENT_VERSIONS_SQL.format(
                every=build_ref(folders), later=build_ref(folders[1:])
            )
            if len(folders) > 1
            else build_ref(folders)
        )
        return f"select {', '.join(self.contract.schema.names)} from {source}"

    def location(self) -> str:
        """Return a folder of plain Parquet files containing the full history, compacting first if needed."""
        if len(self._contents().folders) > 1:
            self._fold()
        return f"{self.versions.path}/{self._contents().folders[0]}/changes"

    def observed_after(self, cutoff: str, schema: StructType) -> DataFrame | None:
        """Return the observations from runs after ``cutoff``, or None if there are no such runs."""
        folders = {
            folder
            for run_time, (_, folder) in self._contents().runs.items()
            if run_time > cutoff
        }
        paths = [
            f"{self.versions.path}/{folder}/observed" for folder in sorted(folders)
        ]
        is_after_cutoff = F.col("valid_from") > F.lit(cutoff).cast("timestamp_ntz")
        return (
            self.spark.read.schema(schema).parquet(*paths).filter(is_after_cutoff)
            if paths
            else None
        )

    def append(
        self,
        runs: Mapping[str, str],
        observations: DataFrame,
        changes: DataFrame,
        label: str,
    ) -> None:
        """Publish new runs with their observations and changes. ``runs`` maps run times to checksums."""
        self.contract.check_columns(changes.drop("change"))
        previous = self._contents()
        with self.versions.publishing(label) as version:
            observations.write.parquet(f"{version.path}/observed")
            folder = self._write_changes(changes, version)
            merged_runs = previous.runs | {
                run_time: [checksum, folder] for run_time, checksum in runs.items()
            }
            self.versions.annotate(
                version,
                _MergeMetadata(merged_runs, [*previous.folders, folder])._asdict(),
            )
        if len(previous.folders) >= self.fold_every:
            self._fold()
        self._on_change()

    def superseded(self, keep: int) -> list[str]:
        """Return change folders not referenced by the latest ``keep`` versions. Observations never expire."""
        published = self.versions.published()
        in_use = {
            folder
            for version in published[-keep:]
            for folder in self._contents(version).folders
        }
        return [
            f"{version.path}/changes"
            for version in published
            if posixpath.basename(version.path) not in in_use
        ]

    def _fold(self) -> None:
        snapshot_df = self.read().withColumn("change", F.lit("added"))
        runs = self._contents().runs
        with self.versions.publishing(self.versions.latest().label) as version:
            self.versions.annotate(
                version,
                _MergeMetadata(
                    runs, [self._write_changes(snapshot_df, version)]
                )._asdict(),
            )

    def _write_changes(self, changes: DataFrame, version: Version) -> str:
        changes.withColumn("merge_number", F.lit(version.number)).write.parquet(
            f"{version.path}/changes"
        )
        return posixpath.basename(version.path)

    def _changes(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.contract.columns}, change string, merge_number int"
        )
        return reader.parquet(
            *(f"{self.versions.path}/{folder}/changes" for folder in folders)
        )

    def _contents(self, version: Version | None = None) -> _MergeMetadata:
        if (version := version or self.versions.latest()) is None:
            return _MergeMetadata({}, [])
        if "folders" not in (metadata := self.versions.note(version) or {}):
            raise ValueError(
                f"{self.versions.path} keeps no observations; merge its runs into a new history"
            )
        return _MergeMetadata(**metadata)
