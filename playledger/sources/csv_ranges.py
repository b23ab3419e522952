"""Parallel reads of large CSV files whose quoted fields may contain line breaks.

A line break ends a record only if an even number of quotes precedes it in the file. The first pass counts
the quotes in each byte range, and a running sum determines whether each range starts inside a quoted field. The
second pass splits each range into complete records. No record data is shuffled, and the ranges are
deterministic for a given file, so a retried task produces the same records.
"""

import codecs
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.shipping import ship_library
from playledger.sources.direct import open_file
from playledger.sources.folders import create_local_table, materialize

RANGE_BYTES = 32 << 20

_RANGES_PER_TASK = 4
_QUOTE, _LINE_FEED = b'"\n'
_BYTES_BEFORE_OPENING_QUOTE = list(b',\n"')
# Spark's single-record CSV parser treats this Unicode noncharacter as a line terminator.
_NONCHARACTER = chr(0xFFFF).encode()


def split_records(
    spark: SparkSession,
    file_sizes: Mapping[str, int],
    columns: Sequence[str],
    range_bytes: int = RANGE_BYTES,
) -> tuple[DataFrame, set[str]]:
    """Return a DataFrame with each ``record`` of the files, excluding headers, and the set of unsplittable files.

    A file is unsplittable if its header does not match ``columns``, or if quote counting is unreliable, for
    example because an unquoted field contains a quote. Such files are skipped and must be read sequentially.
    """
    ship_library(spark)
    n_ranges = sum(math.ceil(size / range_bytes) for size in file_sizes.values())
    n_tasks = max(
        min(n_ranges, spark.sparkContext.defaultParallelism),
        n_ranges // _RANGES_PER_TASK,
    )
    files_df = create_local_table(spark, file_sizes.items(), "file string, size bigint")
    ranges_df = files_df.selectExpr(
        "file", f"explode(sequence(0, size - 1, {range_bytes})) as start"
    )
    stats_df = ranges_df.repartition(n_tasks, "file", "start").mapInArrow(
        partial(_scan_range_quotes, ",".join(columns).encode(), range_bytes),
        "file string, start long, quotes long, sound_outside boolean, sound_inside boolean",
    )
    running_quotes = F.sum("quotes").over(Window.partitionBy("file").orderBy("start"))
    ranges_df = materialize(
        stats_df.withColumn("inside", (running_quotes - F.col("quotes")) % 2 == 1),
        "csv-ranges",
    )
    is_splittable = F.expr(
        "every(if(inside, sound_inside, sound_outside)) and sum(quotes) % 2 = 0"
    )
    unsplittable_files = {
        file
        for file, valid in ranges_df.groupBy("file").agg(is_splittable).collect()
        if not valid
    }
    splittable_df = ranges_df.filter(
        ~F.col("file").isin(unsplittable_files)
    ).repartition(n_tasks, "file", "start")
    return (
        splittable_df.mapInArrow(partial(_read_ranges, range_bytes), "record string"),
        unsplittable_files,
    )


def _scan_range_quotes(
    header: bytes, range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each range's quote count, and whether its quoting is valid when starting outside or inside quotes."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["file"]) as file:
            overlap = min(split["start"], len(_NONCHARACTER))
            chunk = b"\n" + file.read_at(
                overlap + range_bytes, split["start"] - overlap
            )
            is_supported = _NONCHARACTER not in chunk and (
                split["start"] > 0 or _starts_with_header(file, header)
            )
        data = np.frombuffer(chunk, np.uint8)[overlap:]
        can_open_quote = np.isin(
            data[np.flatnonzero(data[1:] == _QUOTE)], _BYTES_BEFORE_OPENING_QUOTE
        )
        valid_outside, valid_inside = (
            is_supported and bool(can_open_quote[parity::2].all()) for parity in (0, 1)
        )
        stats = {
            "quotes": len(can_open_quote),
            "sound_outside": valid_outside,
            "sound_inside": valid_inside,
        }
        yield pa.RecordBatch.from_pylist([split | stats])


def _starts_with_header(file: pa.NativeFile, header: bytes) -> bool:
    prefix = (
        file.read_at(3 * len(header) + 8, 0)
        .removeprefix(codecs.BOM_UTF8)
        .replace(b'"', b"")
    )
    return bool(re.match(re.escape(header) + b"\r?\n", prefix, re.IGNORECASE))


def _read_ranges(
    range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["file"]) as file:
            yield pa.record_batch(
                {
                    "record": read_records_in_range(
                        file, split["start"], range_bytes, split["inside"]
                    )
                }
            )


def read_records_in_range(
    file: pa.NativeFile, start: int, length: int, starts_in_quotes: bool
) -> pa.Array:
    """Return the record that follows each record terminator in a byte range.

    The last record is read in full, however far it extends past the range.
    """
    lookahead_bytes = length // 256 + 1
    while True:
        chunk = file.read_at(length + lookahead_bytes, start)
        data = np.frombuffer(chunk, np.uint8)
        line_breaks = np.flatnonzero(data == _LINE_FEED)
        record_ends = line_breaks[
            np.searchsorted(np.flatnonzero(data == _QUOTE), line_breaks) % 2
            == starts_in_quotes
        ]
        n_records = int(np.searchsorted(record_ends, length))
        if (
            n_records < len(record_ends)
            or not n_records
            or len(chunk) < length + lookahead_bytes
        ):
            break
        lookahead_bytes *= 8
    offsets = np.append(record_ends + 1, len(chunk))[: n_records + 1]
    lines = pa.Array.from_buffers(
        pa.large_string(), n_records, [None, pa.py_buffer(offsets), pa.py_buffer(chunk)]
    )
    records = pc.ascii_rtrim(lines, "\r\n").cast(pa.string())
    return records.filter(pc.not_equal(records, ""))
