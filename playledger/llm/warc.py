"""Spark data source for reading and writing web archive (WARC) files.

The reader packs whole files into partitions of similar size. Each record is read in stages: WARC header, HTTP
headers, then payload. Predicates on both headers are pushed down, and a stage is read only if the query needs
it and the record has passed the predicates of the earlier stages.
"""

import json
import operator
import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.llm.http_messages import (
    HttpHead,
    mime_type,
    decode_payload,
    read_http_head,
    read_payload,
)
from playledger.llm.warc_records import (
    Record,
    digest,
    compress_gzip_member,
    read_records,
    record_bytes,
)
from playledger.shipping import ship_library
from playledger.sources.direct import resolve_file_system
from playledger.sources.folders import to_absolute_uri

# Maps column names to WARC header field names.
WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
# Columns available without reading the block. ``position`` is the record's zero-based index in its file.
HEADER_COLUMNS = {
    "file": "string",
    "position": "long",
    **dict.fromkeys(WARC_HEADER_FIELDS, "string"),
    "content_length": "long",
}
# Columns available without reading the payload.
HTTP_COLUMNS = {"http_status": "int", "mime_type": "string"}
PAYLOAD_COLUMNS = {"payload": "binary", "text": "string"}
HEADER_MAP_COLUMNS = dict.fromkeys(["headers", "http_headers"], "map<string,string>")
COLUMNS = HEADER_COLUMNS | HTTP_COLUMNS | HEADER_MAP_COLUMNS | PAYLOAD_COLUMNS
DEFAULT_COLUMNS = tuple(name for name in COLUMNS if name != "text")

PARTITION_BYTES = 128 << 20
MAX_FILE_BYTES = 128 << 20
GZIP_LEVEL = 3

_OPEN_COST_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}

# A row-level predicate with three-valued logic: None represents SQL null.
_RowPredicate = Callable[[dict], bool | None]


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    fields: Mapping[str, str] | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Read an archive, or all ``.warc`` and ``.warc.gz`` files under a directory, as one row per record.

    Spark does not prune columns for Python data sources, so pass ``columns`` to avoid reading the blocks.
    ``fields`` adds columns for extra header fields, such as ``{"address": "WARC-IP-Address"}``. Predicates in
    ``where`` on any header column are pushed down, so the payloads of filtered-out records are never decoded.

    The payload is the body of an HTTP block, or the whole block otherwise; ``mime_type`` is its type. ``text``
    is the payload decoded by ``http_messages.decode_payload``. Missing fields are null, and header map keys are
    lowercase. A corrupt file fails the job with an error that names the file.

    Filters added to the result are not pushed down. Spark keeps one set of predicates per loaded Python source,
    so pushing them would make two differently filtered scans in one query return the same rows.
    """
    fields = dict(fields or {})
    if conflicting_names := sorted(fields.keys() & COLUMNS.keys()):
        raise ValueError(
            f"further fields need names of their own, unlike {conflicting_names}"
        )
    _register_data_source(spark)
    column_types = {
        name: COLUMNS[name] for name in ("position", *columns)
    } | dict.fromkeys(fields, "string")
    options = {
        "parallelism": spark.sparkContext.defaultParallelism,
        "fields": json.dumps(fields),
    }
    reader = spark.read.format("warc").schema(_to_ddl(column_types)).options(**options)
    records_df = reader.load(to_absolute_uri(spark, path)).where(where)
    # Pushdown barrier: always true, but Spark treats it as nondeterministic and pushes no filter below it.
    return records_df.where("spark_partition_id() >= 0").select(*columns, *fields)


def write_warc(
    records_df: DataFrame, folder: str, file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Append gzipped archives of up to roughly ``file_bytes`` to ``folder``. They become visible on job commit.

    Rows require ``record_type``, ``record_id`` and ``date``. The other ``WARC_HEADER_FIELDS``, a map of extra
    ``headers``, an ``http_head`` and a binary ``payload`` are optional. Null fields are omitted and a null
    payload is treated as empty. A revisit record stores only the digest of its payload.
    """
    _register_data_source(records_df.sparkSession)
    write_columns = [
        name
        for name in (*WARC_HEADER_FIELDS, "headers", "http_head", "payload")
        if name in records_df.columns
    ]
    writer = (
        records_df.select(write_columns)
        .write.format("warc")
        .option("file_bytes", file_bytes)
    )
    writer.mode("append").save(to_absolute_uri(records_df.sparkSession, folder))


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _to_ddl(
            {name: COLUMNS[name] for name in DEFAULT_COLUMNS}
            | dict.fromkeys(self._fields(), "string")
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("parallelism", 1)),
            self._fields(),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to, never overwritten")
        return WarcWriter(
            self.options["path"], int(self.options.get("file_bytes", MAX_FILE_BYTES))
        )

    def _fields(self) -> dict[str, str]:
        return json.loads(self.options.get("fields", "{}"))


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        uri: str,
        schema: StructType,
        parallelism: int,
        fields: Mapping[str, str] | None = None,
    ) -> None:
        self._uri = uri
        self._schema = to_arrow_schema(schema)
        self._parallelism = parallelism
        self._fields = {
            column: field.lower()
            for column, field in {**WARC_HEADER_FIELDS, **(fields or {})}.items()
        }
        self._needed = set(schema.names)
        self._header_tests: list[_RowPredicate] = []
        self._http_tests: list[_RowPredicate] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        header_predicates = [
            _compile_predicate(predicate, {*HEADER_COLUMNS, *self._fields})
            for predicate in filters
        ]
        http_predicates = [
            _compile_predicate(predicate, HTTP_COLUMNS) for predicate in filters
        ]
        self._header_tests, self._http_tests = list(
            filter(None, header_predicates)
        ), list(filter(None, http_predicates))
        return [
            predicate
            for predicate, *compiled in zip(filters, header_predicates, http_predicates)
            if not any(compiled)
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack files into partitions, largest first. Partitions shrink if needed to use the available cores."""
        file_costs = sorted(
            ((info.size + _OPEN_COST_BYTES, info.path) for info in self._archives()),
            reverse=True,
        )
        target_bytes = min(
            PARTITION_BYTES, sum(cost for cost, _ in file_costs) / self._parallelism
        )
        file_groups, group_bytes = [[]], 0
        for cost, path in file_costs:
            if group_bytes and group_bytes + cost > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(path)
            group_bytes += cost
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += _ROW_BYTES + sum(
                len(row.get(column) or b"") for column in PAYLOAD_COLUMNS
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _archives(self) -> list[fs.FileInfo]:
        file_system, path = resolve_file_system(self._uri)
        if (path_info := file_system.get_file_info(path)).is_file:
            return [path_info]
        entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            info
            for info in entries
            if info.is_file and re.fullmatch(r"[^._].*\.warc(\.gz)?", info.base_name)
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        with resolve_file_system(self._uri)[0].open_input_file(path) as file:
            try:
                for position, record in enumerate(read_records(file, file.size())):
                    if row := self._row(path, position, record):
                        yield row
            except ValueError as error:
                raise ValueError(f"{path} is not a sound archive: {error}") from error

    def _row(self, path: str, position: int, record: Record) -> dict | None:
        """Parse only as much of a record as the query needs. Return None as soon as a predicate fails."""
        row = {
            column: record.headers.get(field) for column, field in self._fields.items()
        }
        row.update(
            file=path,
            position=position,
            content_length=record.length,
            headers=record.headers,
        )
        if not all(predicate(row) for predicate in self._header_tests):
            return None
        if not self._http_tests and self._needed <= row.keys():
            return row
        head = HttpHead(None, record.headers)
        if mime_type(head) == "application/http":
            head = read_http_head(record.block)
            row["http_headers"] = head.headers
        row.update(http_status=head.status, mime_type=mime_type(head))
        if not all(predicate(row) for predicate in self._http_tests):
            return None
        if not self._needed.isdisjoint(PAYLOAD_COLUMNS):
            row["payload"] = read_payload(head, record.block)
        if "text" in self._needed:
            row["text"] = decode_payload(head, row["payload"])
        return row


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    """Names of the files written by a task. Each file is hidden by a leading dot until the job commits."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, uri: str, file_bytes: int) -> None:
        self._uri, self._file_bytes = uri, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, folder = resolve_file_system(self._uri)
        members = (
            compress_gzip_member(_serialize_record(row), GZIP_LEVEL)
            for batch in iterator
            for row in _iter_rows(batch)
        )
        file_names = []
        for first_member in members:
            file_names.append(
                f"part-{TaskContext.get().partitionId():05d}-{len(file_names):03d}-{uuid.uuid4().hex}.warc.gz"
            )
            file_system.create_dir(folder)
            with file_system.open_output_stream(
                f"{folder}/.{file_names[-1]}", None, _BATCH_BYTES
            ) as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    if stream.tell() >= self._file_bytes:
                        break
        return _StagedFiles(file_names)

    def commit(self, messages: list[_StagedFiles]) -> None:
        file_system, folder = resolve_file_system(self._uri)
        file_system.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(
                posixpath.join(folder, f".{name}"), posixpath.join(folder, name)
            )

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        file_system, folder = resolve_file_system(self._uri)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.delete_file(posixpath.join(folder, f".{name}"))


def _register_data_source(spark: SparkSession) -> None:
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources through the thread's active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def _compile_predicate(
    predicate: datasource.Filter, columns: Collection[str]
) -> _RowPredicate | None:
    """Compile a filter into a row predicate. Return None if it is unsupported or not on one of ``columns``."""
    if isinstance(predicate, datasource.Not):
        child_predicate = _compile_predicate(predicate.child, columns)
        return child_predicate and (
            lambda row: None if (result := child_predicate(row)) is None else not result
        )
    if (column := ".".join(predicate.attribute)) not in columns:
        return None
    match predicate:
        case datasource.IsNull():
            return lambda row: row[column] is None
        case datasource.IsNotNull():
            return lambda row: row[column] is not None
        case datasource.EqualNullSafe():
            return lambda row: row[column] == predicate.value
    compare = _COMPARISONS.get(type(predicate))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], predicate.value)
        )
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _serialize_record(row: dict) -> bytes:
    if not all(row.get(column) for column in ("record_type", "record_id", "date")):
        raise ValueError("every record needs a record_type, a record_id and a date")
    payload = row.get("payload") or b""
    block = (row.get("http_head") or "").encode() + (
        b"" if row["record_type"] == "revisit" else payload
    )
    row["payload_digest"] = row.get("payload_digest") or digest(payload)
    fields = {
        field: row.get(column) for column, field in WARC_HEADER_FIELDS.items()
    } | {"WARC-Block-Digest": digest(block)}
    reserved_names = {
        "content-length",
        *(field.lower() for field, value in fields.items() if value is not None),
    }
    fields |= {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved_names
    }
    return record_bytes(
        ((name, value) for name, value in fields.items() if value is not None), block
    )
