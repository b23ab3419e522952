"""Run vectorized text kernels inside Spark tasks on size-bounded slices of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName
from playledger.shipping import ship_library

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 64


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield contiguous row slices that each hold at most ``slice_bytes`` of text, excluding their first row."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``batch_bytes`` of ``text``, regardless of Spark's batch boundaries."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in (
            iter_text_slices(batch["text"], min(batch_bytes, SLICE_BYTES))
            if len(batch)
            else ()
        ):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1]["text"].nbytes + _ROW_BYTES * len(buffer[-1])
            if buffered_bytes >= batch_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It receives slices of whole texts and must return one value per text."""
    ship_library(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[row_slice])
                for row_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return apply_in_slices(sanitize_text(text))
