"""Persist stage results across Spark applications so that an interrupted run can resume."""

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from playledger.sources.folders import Versions


def run_cached_stage(
    docs: DataFrame, stage: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    """Apply ``stage`` to the file-backed ``docs`` and cache the result as Parquet in ``folder``.

    The stage is skipped if its latest completed result was built from the same input files. A rerun writes
    new files, which also invalidates all downstream stages. Earlier versions are retained. Changes to the
    stage's code are not detected and require a new folder.
    """
    spark = docs.sparkSession
    input_digest = _input_files_digest(docs)
    versions = Versions(spark, folder)
    version = versions.latest()
    if version is None or versions.note(version) != input_digest:
        with versions.publishing("run", input_digest) as version:
            stage(docs).write.parquet(version.path)
    return spark.read.parquet(version.path)


def _input_files_digest(docs: DataFrame) -> str:
    """Hash the schema and each non-empty file's path, size and modification time without reading data columns."""
    metadata = docs.metadataColumn("_metadata")
    files_df = docs.select(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    ).distinct()
    summary = files_df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    return hashlib.sha256(
        json.dumps([*summary, docs.schema.json()]).encode()
    ).hexdigest()
