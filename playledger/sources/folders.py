"""Utilities for scratch space and versioned folders on the cluster's shared file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PUBLISHED_MARKER = "_PUBLISHED"
METADATA_FILE = "_NOTE.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def path_of(uri: str) -> str:
    """Convert a file URI listed by Spark into a path that Spark readers accept."""
    return escape_glob(unquote(uri))


def _matches(spark: SparkSession, folder: str, pattern: str) -> list:
    """Return the Hadoop paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath() for status in fs.globStatus(hadoop_path) or ()]


def glob_names(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Return the base names of the paths under ``folder`` that match a glob pattern."""
    return {path.getName() for path in _matches(spark, folder, pattern)}


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """List the files that Spark would read at ``path``, with columns ``file`` (URI), ``size`` and ``modified``."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=recursive)
    metadata_df = files_df.select(
        "_metadata.file_path", "length", F.unix_micros("modificationTime")
    )
    return metadata_df.toDF("file", "size", "modified")


def read_tail(spark: SparkSession, uri: str, count: int) -> bytes:
    """Read the last ``count`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(max(0, fs.getFileStatus(hadoop_path).getLen() - count))
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which resolves to the same location in any session."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, so that code outside Spark resolves it to the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file from the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder in the checkpoint directory. It is deleted when the application exits."""
    path = f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Spark knows its size and scans it without Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


class IterationCheckpointer:
    """Checkpoints each result of an iterative computation, keeping only the latest."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self._folder = create_scratch_folder(spark, label)
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._count += 1
        df.write.parquet(f"{self._folder}/{self._count}")
        fs, previous_path = _resolve_hadoop_path(
            self.spark, f"{self._folder}/{self._count - 1}"
        )
        fs.delete(previous_path, True)
        return self.spark.read.schema(df.schema).parquet(
            f"{self._folder}/{self._count}"
        )


class Version(NamedTuple):
    number: int
    label: str
    path: str


class Versions:
    """Manages numbered version subfolders of a path. A version is visible only once a marker file publishes it.

    Nothing is overwritten or renamed, so an interrupted job leaves the last published version intact
    on any file system, including object stores. Assumes a single writer per path at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._written_here: list[Version] = []

    def published(self) -> list[Version]:
        """Return the published versions, oldest first."""
        names = [
            marker.getParent().getName()
            for marker in _matches(self.spark, self.path, f"*/{PUBLISHED_MARKER}")
        ]
        return sorted(map(self.named, names))

    def latest(self) -> Version | None:
        return max(self.published(), default=None)

    def named(self, folder_name: str) -> Version:
        """Parse a subfolder name into a ``Version``."""
        number, label, _ = folder_name.split(".")
        return Version(int(number), label, f"{self.path}/{folder_name}")

    @contextmanager
    def drafting(self, label: str) -> Iterator[Version]:
        """Yield a new version to write to, and discard it on failure. It is not visible until ``publish`` is called."""
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a label holds only letters, digits, _ and -, unlike {label!r}"
            )
        latest = self.latest()
        version = self.named(
            f"{latest.number + 1 if latest else 0:08d}.{label}.{uuid.uuid4().hex[:12]}"
        )
        self._written_here.append(version)
        try:
            yield version
        except Exception:
            self.discard(version)
            raise

    @contextmanager
    def publishing(self, label: str, note: Any = None) -> Iterator[Version]:
        """Yield a new version to write to. Publish it with any ``note`` metadata on success; discard it on failure."""
        with self.drafting(label) as version:
            yield version
        if note is not None:
            self.annotate(version, note)
        self.publish(version)

    def annotate(self, version: Version, note: Any) -> None:
        write_file(
            self.spark, f"{version.path}/{METADATA_FILE}", json.dumps(note).encode()
        )

    def publish(self, version: Version) -> None:
        write_file(self.spark, f"{version.path}/{PUBLISHED_MARKER}", b"")

    def note(self, version: Version) -> Any:
        """Return the JSON metadata stored with a version, or None if there is none."""
        fs, hadoop_path = _resolve_hadoop_path(
            self.spark, f"{version.path}/{METADATA_FILE}"
        )
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def discard_own(self, below: int, keep: Collection[Version] = ()) -> None:
        """Delete the versions written by this instance with numbers less than ``below``, except those in ``keep``."""
        for version in [
            version
            for version in self._written_here
            if version.number < below and version not in keep
        ]:
            self.discard(version)

    def discard(self, version: Version) -> None:
        """Delete a version written by this instance. Raises ``ValueError`` for any other version."""
        self._written_here.remove(version)
        fs, hadoop_path = _resolve_hadoop_path(self.spark, version.path)
        fs.delete(hadoop_path, True)
