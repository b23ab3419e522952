"""Schema discovery for every Parquet file in a folder.

Spark infers a folder's schema from one file and fills columns missing from other files with nulls. To detect
schema drift, all footers are read first, and only files with the same layout (schema fingerprint) are read together.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playledger.concurrency import run_concurrently
from playledger.operators.sizing import get_shuffle_partitions
from playledger.shipping import ship_library
from playledger.sources.direct import can_open, open_file
from playledger.sources.folders import path_of, read_tail

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
MAX_FILES_ON_DRIVER = 32

_MAGIC = b"PAR1"
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_schemas: dict[str, StructType] = {}


class Footer(NamedTuple):
    """A file's schema fingerprint (``layout``) and row count. Both are None if the file is not Parquet."""

    layout: str | None
    rows: int | None


def read_footers(spark: SparkSession, files: Sequence[str]) -> dict[str, Footer]:
    """Return each file's footer, keyed by URI, without reading any data pages.

    Footers are read on the executors. If there are few files, or Python workers cannot access the file system,
    the driver reads them through Hadoop instead.
    """
    if len(files) <= MAX_FILES_ON_DRIVER or not can_open(files[0]):
        return run_concurrently(
            spark, lambda file: _parse_footer(partial(read_tail, spark, file)), files
        )
    ship_library(spark)
    num_partitions = min(
        get_shuffle_partitions(spark), len(files) // MAX_FILES_ON_DRIVER + 1
    )
    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        num_partitions, "file"
    )
    footers_df = files_df.mapInArrow(
        _read_footer_batches, "file string, layout string, rows long"
    )
    return {file: Footer(*footer) for file, *footer in sorted(footers_df.collect())}


def group_files_by_layout(footers: Mapping[str, Footer]) -> dict[str | None, list[str]]:
    groups = defaultdict(list)
    for file, footer in footers.items():
        groups[footer.layout].append(file)
    return dict(groups)


def get_layout_schema(spark: SparkSession, layout: str, file: str) -> StructType:
    """Return the Spark schema for a layout. The result is cached because schema inference triggers a job."""
    if layout not in _schemas:
        _schemas[layout] = spark.read.parquet(path_of(file)).schema
    return _schemas[layout]


def read_files_with_layout(
    spark: SparkSession, layout: str, files: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Read exactly the given files, which share a layout, including any partition columns under ``folder``."""
    reader = spark.read.schema(get_layout_schema(spark, layout, files[0]))
    # Listing a folder is much cheaper than looking up each file individually.
    if folder and set((folder_df := reader.parquet(folder)).inputFiles()) == set(files):
        return folder_df
    return (reader.option("basePath", folder) if folder else reader).parquet(
        *map(path_of, files)
    )


def _read_footer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_footer(uri: str) -> Footer:
        with open_file(uri) as file:
            return _parse_footer(
                lambda n_bytes: file.read_at(
                    min(n_bytes, file.size()), max(0, file.size() - n_bytes)
                )
            )

    for batch in batches:
        layouts, counts = zip(*map(read_footer, batch["file"].to_pylist()))
        yield batch.append_column("layout", pa.array(layouts, "string")).append_column(
            "rows", pa.array(counts, "int64")
        )


def _parse_footer(read_last_bytes: Callable[[int], bytes]) -> Footer:
    """Parse the end of a Parquet file, which holds the footer, the footer length and the magic bytes."""
    trailer = read_last_bytes(8)
    if not trailer.endswith(_MAGIC):
        return Footer(None, None)
    footer_bytes = read_last_bytes(int.from_bytes(trailer[:4], "little") + len(trailer))
    try:
        footer = pq.read_metadata(pa.BufferReader(_MAGIC + footer_bytes))
    except (OSError, pa.ArrowException):
        return Footer(None, None)
    columns = [
        (leaf.path, leaf.physical_type, str(leaf.logical_type))
        for leaf in footer.schema
    ]
    schema_repr = repr((columns, (footer.metadata or {}).get(_SPARK_SCHEMA_KEY)))
    return Footer(
        hashlib.sha256(schema_repr.encode()).hexdigest()[:32], footer.num_rows
    )
