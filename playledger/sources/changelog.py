"""Incrementally updated Parquet tables. Each batch writes only its changes and reads only the affected partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName
from playledger.operators.joins import union_all
from playledger.sources.folders import Version, Versions, glob_names
from playledger.sources.tables import Contract


def month_partition_id(timestamp: ColumnOrName) -> Column:
    """Return a partition ID for the calendar month. Consecutive months have consecutive IDs."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def get_affected_partitions(
    rows: DataFrame, first_part: Column, last_part: Column | None = None
) -> set[int]:
    """Collect the partition IDs that ``rows`` affect, from each row's ``first_part`` through its ``last_part``.

    The size of the result is bounded by the number of partitions.
    """
    partition_id = (
        first_part
        if last_part is None
        else F.explode(F.sequence(first_part, last_part))
    )
    return {part for (part,) in rows.select(partition_id).dropna().distinct().collect()}


class ChangeLog:
    """A merge-on-read table stored as the inserted rows and deleted keys of each batch.

    Plain Parquet has no ``MERGE``, so readers filter out rows whose key was deleted by a later batch. Small
    sets of deletes are broadcast, so reading needs no shuffle. Rewriting a batch replaces the earlier
    attempt, and ``read(before=...)`` returns the table as it was before that batch first ran.
    Together these make replays idempotent. Without a ``key`` the table is append-only.

    ``part`` is an integer expression that partitions the files. Reads can be pruned to specific partitions, and
    a snapshot contains only the partitions that changed since the previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: Sequence[str] = (),
        compact_every: int = 50,
        part: Column | None = None,
    ) -> None:
        self.spark = spark
        self.contract = Contract(columns)
        self.key = list(key)
        self.compact_every = compact_every
        self.part = F.lit(0) if part is None else F.zeroifnull(part)
        self.versions = Versions(spark, path)

    def next_batch(self) -> int:
        published = self._published()
        return max([*published["batch"], *published["snapshot"]], default=-1) + 1

    def write(
        self,
        batch_id: int,
        rows: DataFrame,
        deletes: DataFrame | None = None,
        replacing: str = "false",
    ) -> DataFrame:
        """Publish a batch and return its stored rows.

        Existing rows are deleted if their key and partition match a row in ``deletes``, or a new row
        that satisfies the SQL predicate ``replacing``. All other new rows must have new keys.
        """
        self._compact(before=batch_id)
        rows = self.contract.select(rows)
        self.contract.check_columns(rows)
        with self.versions.publishing(f"batch-{batch_id}") as version:
            self._store(
                rows.withColumn("part", self.part), batch_id, f"{version.path}/rows"
            )
            stored_df = self._scan([version], "rows").drop("batch_id")
            if self.key and batch_id > 0:
                keys_df = stored_df.filter(replacing).select(*self.key, "part")
                keys_df = (
                    keys_df
                    if deletes is None
                    else keys_df.union(deletes.select(*self.key, self.part))
                )
                self._store(keys_df, batch_id, f"{version.path}/deleted")
        return stored_df.drop("part")

    def upsert(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Publish a batch that replaces any existing rows with the same key. The key must determine the partition."""
        return self.write(batch_id, rows, replacing="true")

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below ``before`` and to the partitions in ``parts``."""
        snapshots, batches = self._sources(before)
        snapshot_dfs = (
            self._scan([version], "rows").filter(F.col("part").isin(ids))
            for version, ids in snapshots.items()
        )
        df = union_all([self._scan(list(batches.values()), "rows"), *snapshot_dfs])
        partition_filter = (
            F.lit(True) if parts is None else F.col("part").isin(sorted(parts))
        )
        df = df.filter(partition_filter)
        if delete_versions := [
            version
            for batch_id, version in batches.items()
            if self.key and batch_id > 0
        ]:
            deletes_df = self._scan(delete_versions, "deleted").filter(partition_filter)
            deletes_df = deletes_df.select(
                F.struct(*self.key, "part", "batch_id").alias("deleted")
            )
            key_condition = " and ".join(
                f"{name} <=> deleted.{name}" for name in (*self.key, "part")
            )
            df = df.join(
                deletes_df,
                F.expr(f"{key_condition} and batch_id < deleted.batch_id"),
                "left_anti",
            )
        return df.drop("batch_id", "part")

    def _published(self, before: int | None = None) -> dict[str, dict[int, Version]]:
        """Return the latest published attempt of each batch and snapshot, keyed by kind and batch ID.

        Rewriting a batch invalidates everything published after it, for example when a stream restarts from scratch.
        """
        valid_versions: list[tuple[int, str, Version]] = []
        for version in self.versions.published():
            kind, batch_id = version.label.split("-")
            while valid_versions and valid_versions[-1][:2] >= (int(batch_id), kind):
                valid_versions.pop()
            valid_versions.append((int(batch_id), kind, version))
        latest_attempts = {"batch": {}, "snapshot": {}}
        for batch_id, kind, version in valid_versions:
            if before is None or batch_id < before:
                latest_attempts[kind][batch_id] = version
        return latest_attempts

    def _sources(
        self, before: int | None
    ) -> tuple[dict[Version, list[int]], dict[int, Version]]:
        """Return the active snapshots, newest first, and the batches published since the latest one.

        Each snapshot maps to the partitions for which it is the most recent snapshot.
        """
        published = self._published(before)
        snapshots, covered_parts = {}, set()
        for version in reversed(published["snapshot"].values()):
            active_parts = set(self.versions.note(version)) - covered_parts
            if active_parts or not snapshots:
                snapshots[version] = sorted(active_parts)
            covered_parts |= active_parts
        snapshot_id = max(published["snapshot"], default=-1)
        return snapshots, {
            batch_id: version
            for batch_id, version in published["batch"].items()
            if batch_id > snapshot_id
        }

    def _store(self, rows: DataFrame, batch_id: int, path: str) -> None:
        rows.selectExpr("*", f"{batch_id}L as batch_id").write.partitionBy(
            "part"
        ).parquet(path)

    def _scan(self, versions: Sequence[Version], subfolder: str) -> DataFrame:
        schema = f"{self.contract.columns}, batch_id bigint, part int"
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        # This option lets a single scan discover partitions under multiple base paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*(f"{version.path}/{subfolder}" for version in versions))

    def _compact(self, before: int) -> None:
        """Compact the batches into a snapshot of their affected partitions once ``compact_every`` have accumulated.

        The versions in use before this compaction are retained for readers that still depend on them.
        """
        snapshots, batches = self._sources(before)
        if len(batches) < self.compact_every:
            return
        folders = (
            name
            for version in batches.values()
            for name in glob_names(self.spark, version.path, "*/part=*")
        )
        affected_parts = sorted({int(name.removeprefix("part=")) for name in folders})
        with self.versions.publishing(
            f"snapshot-{before - 1}", note=affected_parts
        ) as version:
            df = self.read(before, affected_parts).withColumn("part", self.part)
            self._store(
                df.hint("rebalance", "part"), before - 1, f"{version.path}/rows"
            )
        if snapshots:
            self.versions.discard_own(below=max(snapshots).number, keep=snapshots)
