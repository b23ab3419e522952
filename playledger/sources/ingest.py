"""Ingestion of landing folders with schema drift. Each file is validated separately and loaded fully or not at all."""

import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.concurrency import run_concurrently
from playledger.operators.joins import union_all
from playledger.sources.changelog import ChangeLog, month_partition_id
from playledger.sources.feeds import (
    SCHEMAS,
    conform,
    build_cast_expressions,
    get_declared_types,
)
from playledger.sources.folders import list_files, create_local_table, glob_names
from playledger.sources.footers import (
    group_files_by_layout,
    read_files_with_layout,
    read_footers,
)

log = logging.getLogger(__name__)

LEDGER_SCHEMA = """
    feed string, file string, size bigint, modified bigint, rows_delivered bigint, problem string, column_name string"""

# A file's error type and the first declared column that fails validation, if any.
_FileProblem = tuple[str, str | None]


class FeedStore:
    """Stores one feed's ingested rows and a ledger of its processed files.

    The ledger is written last and acts as the commit, so an interrupted ingest is invisible and safe to retry.
    Landing files are never moved or modified.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: str) -> None:
        self.spark, self.feed = spark, feed
        partition_expr = (
            month_partition_id("_loaded_at")
            if "_loaded_at" in get_declared_types(feed)
            else None
        )
        self._rows = ChangeLog(
            spark, f"{folder}/{feed}/rows", SCHEMAS[feed], part=partition_expr
        )
        self._ledger = ChangeLog(
            spark, f"{folder}/{feed}/ledger", LEDGER_SCHEMA, key=["file"]
        )

    def rows(self) -> DataFrame:
        """Return the rows of all valid files, cast to the declared types and including duplicates."""
        return self._rows.read(before=self._ledger.next_batch())

    def files(self) -> DataFrame:
        """Return each file's latest status. ``problem`` is ``missing``, ``unconvertible``, ``unreadable`` or null."""
        return self._ledger.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected files, each with its feed and offending column."""
        return self.files().filter("problem is not null")

    def ingest(self, landing: str) -> None:
        """Validate new files under ``landing`` and append the rows of the valid ones.

        Accepted files are never reread. A quarantined file is revalidated if its size or modification time changes.
        """
        batch_id, pending = self._ledger.next_batch(), list_files(
            self.spark, landing, recursive=True
        )
        if batch_id:
            processed_df = self.files().select(F.struct("*").alias("judged"))
            skip_condition = "judged.problem is null or (size = judged.size and modified = judged.modified)"
            pending = pending.join(
                processed_df,
                F.expr(f"file = judged.file and ({skip_condition})"),
                "left_anti",
            )
        if not (pending := pending.collect()):
            return

        footers = read_footers(self.spark, [entry.file for entry in pending])
        problems, valid_dfs = {}, [
            create_local_table(self.spark, [], SCHEMAS[self.feed])
        ]
        for layout, files in group_files_by_layout(footers).items():
            problems |= self._faults(layout, files)
            if valid_files := [file for file in files if file not in problems]:
                valid_dfs.append(
                    conform(
                        read_files_with_layout(self.spark, layout, valid_files),
                        self.feed,
                    )
                )
        self._rows.write(batch_id, union_all(valid_dfs))
        statuses = {
            file: (footer.rows, *problems.get(file, (None, None)))
            for file, footer in footers.items()
        }
        ledger_rows = [(self.feed, *entry, *statuses[entry.file]) for entry in pending]
        self._ledger.upsert(
            batch_id, create_local_table(self.spark, ledger_rows, LEDGER_SCHEMA)
        )
        if problems:
            log.warning(
                "%d of %d new files of %s are in quarantine",
                len(problems),
                len(pending),
                self.feed,
            )

    def _faults(self, layout: str | None, files: list[str]) -> dict[str, _FileProblem]:
        """Return the problem for each invalid file of one layout. Only columns that need casting are scanned."""
        if (df := self._open(layout, files)) is None:
            return dict.fromkeys(files, ("unreadable", None))
        cast_exprs = build_cast_expressions(df, self.feed)
        if missing_cols := [name for name, sql in cast_exprs.items() if sql is None]:
            return dict.fromkeys(files, ("missing", missing_cols[0]))
        if not (cast_cols := [name for name, sql in cast_exprs.items() if sql != name]):
            return {}
        cases = (
            f"when {name} is not null and {cast_exprs[name]} is null then {i}"
            for i, name in enumerate(cast_cols)
        )
        failures_df = df.select(
            df.metadataColumn("_metadata").file_path,
            F.expr(f"case {' '.join(cases)} end"),
        )
        first_failure_df = (
            failures_df.toDF("file", "number").dropna().groupBy("file").min("number")
        )
        return {
            file: ("unconvertible", cast_cols[col_index])
            for file, col_index in first_failure_df.collect()
        }

    def _open(self, layout: str | None, files: list[str]) -> DataFrame | None:
        """Read the files, or return None if they are not Parquet or Spark does not support their schema."""
        try:
            return read_files_with_layout(self.spark, layout, files) if layout else None
        except AnalysisException as error:
            if (error.getCondition() or "").startswith(
                ("PARQUET_TYPE", "COLUMN_ALREADY_EXISTS")
            ):
                return None
            raise


def ingest_feeds(
    spark: SparkSession, landing: str, target: str, feeds: Iterable[str] = SCHEMAS
) -> dict[str, FeedStore]:
    """Ingest each feed that has a ``<landing>/<feed>.parquet`` folder, and return the stores keyed by feed."""
    landing_names = glob_names(spark, landing, "*.parquet")
    stores = {
        feed: FeedStore(spark, target, feed)
        for feed in feeds
        if f"{feed}.parquet" in landing_names
    }
    run_concurrently(
        spark, lambda feed: stores[feed].ingest(f"{landing}/{feed}.parquet"), stores
    )
    return stores
