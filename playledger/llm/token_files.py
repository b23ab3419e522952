"""Read and write a tokenized corpus as Simple-8b files, in ascending ``doc_id`` order.

A folder contains one file per ID range and a Parquet ``manifest`` table, which is written last. The manifest
lists each file with the corpus-wide offset of its first token. A file is a sequence of frames, each holding
whole documents. The frame layout is little-endian:

- the header: ``S8B1``, then the counts of documents, token IDs, packed words and escapes, the size of one escape
  in bytes and the CRC-32 of the frame body, each a uint32;
- the packed words (uint64), the document IDs (int64) and the token count of each document (uint32);
- the word and escape offsets of each block, plus the end offsets (uint32 pairs);
- the escapes, then one byte per document that is 1 if its ID is null.
"""

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playledger.llm.arrays import lengths_to_offsets
from playledger.llm.files import contains_files, new_file
from playledger.llm.memo import CACHE_SLICE_BYTES, WordEncodingCache
from playledger.llm.simple8b import PackedBlocks, block_count, pack, unpack
from playledger.llm.tasks import iter_text_slices, sanitize_text
from playledger.operators.sizing import get_shuffle_partitions
from playledger.shipping import ship_library
from playledger.sources.direct import open_file
from playledger.sources.folders import to_absolute_uri, materialize

MAGIC = b"S8B1"
MANIFEST_SCHEMA = "file string, documents long, tokens long, start long"

_HEADER = struct.Struct("<4s6I")
_MAX_POSITION = 2**63 - 1
# UTF-8 lead bytes of the three-byte whitespace characters; the two-byte ones start with C2.
_UNICODE_SPACE_LEAD_BYTES = (0xE1, 0xE2, 0xE3)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the tokens to the empty ``folder`` and return the manifest.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. No special tokens are added. A null or empty
    text is stored as just ``end_id``. Null document IDs sort first, and rows with the same ID are ordered by text.
    The texts are shuffled once for range partitioning; the tokens are never shuffled.
    """
    spark = docs.sparkSession
    uri = to_absolute_uri(spark, folder)
    if not 0 <= end_id < 2**32:
        raise ValueError(
            f"the end id must be an unsigned 32-bit integer, unlike {end_id}"
        )
    if contains_files(uri):
        raise FileExistsError(f"{folder} is not empty")
    ship_library(spark)
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    # Adding a text prefix lets a skewed ID span several partitions while keeping the range bounds small.
    sorted_df = texts_df.repartitionByRange(
        "doc_id", F.substring("text", 1, 32)
    ).sortWithinPartitions("doc_id", "text")
    write_partition = partial(_write_file, uri, tokenizer, end_id)
    files_df = materialize(
        sorted_df.mapInArrow(
            write_partition, "file string, documents long, tokens long"
        ),
        "token-files",
    )
    start = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    files_df.withColumn("start", start).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = _MAX_POSITION
) -> DataFrame:
    """Read the documents whose first token offset is in ``[start, stop)``, or all documents by default.

    Returns ``doc_id``, ``start`` (the token offset), ``n_tokens`` and ``ids`` (little-endian uint32, as mapped by a
    data loader). Files, frames and blocks outside the range are not decoded. Corrupt data raises an error.
    """
    ship_library(spark)
    files_df = read_manifest(spark, folder).filter(
        (F.col("start") < stop) & (F.col("start") + F.col("tokens") > start)
    )
    read_partition = partial(_read_files, to_absolute_uri(spark, folder), start, stop)
    repartitioned_df = files_df.repartition(get_shuffle_partitions(spark))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> WordEncodingCache:
    """Return the tokenizer wrapped in a word encoding cache, which each worker reuses across tasks."""
    # Spark gives each task one core, so the library's own threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    if _splits_at_word_boundaries(json.loads(tokenizer_json)):
        return WordEncodingCache(_find_word_ends, encode)
    return WordEncodingCache(lambda _: np.empty(0, np.int64), encode)


def _splits_at_word_boundaries(tokenizer_config: dict) -> bool:
    """Check whether this is a plain byte-level tokenizer whose tokens never span a word boundary."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}

    def prevents_word_splitting(token: dict) -> bool:
        word_ends = _find_word_ends(
            np.frombuffer(f"   {token['content']}".encode(), np.uint8)
        )
        return token["rstrip"] or token["single_word"] or word_ends.size > 0

    return (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(prevents_word_splitting, tokenizer_config["added_tokens"]))
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a space or newline follows definite non-whitespace, or punctuation follows a-z."""
    prev_bytes, next_bytes = data[2:-1], data[3:]
    space_offsets = (
        np.flatnonzero(
            ((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
            & (prev_bytes > ord(" "))
        )
        + 3
    )
    space_offsets = space_offsets[
        (data[space_offsets - 2] != 0xC2)
        & ~np.isin(data[space_offsets - 3], _UNICODE_SPACE_LEAD_BYTES)
    ]
    punct_indices = np.flatnonzero(
        np.isin(next_bytes, np.frombuffer(b".,;:!?)", np.uint8), kind="sort")
    )
    return np.concatenate(
        [
            space_offsets,
            punct_indices[
                (prev_bytes[punct_indices] >= ord("a"))
                & (prev_bytes[punct_indices] <= ord("z"))
            ]
            + 3,
        ]
    )


def _write_file(
    folder: str, tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():010d}.s8b"
    n_documents = 0
    n_tokens = 0
    encoder = text_encoder(tokenizer.value)
    with new_file(f"{folder}/{file_name}") as stream:
        for batch in chain([first_batch], batches):
            for row_slice in iter_text_slices(batch["text"], CACHE_SLICE_BYTES):
                encoded = encoder.encode(batch["text"][row_slice])
                offsets = encoded.offsets.to_numpy()
                token_ids = np.insert(
                    encoded.values.to_numpy().view(np.uint32), offsets[1:], end_id
                )
                stream.write(
                    _encode_frame(
                        batch["doc_id"][row_slice],
                        np.diff(offsets) + 1,
                        pack(token_ids),
                    )
                )
                n_documents, n_tokens = n_documents + len(encoded), n_tokens + len(
                    token_ids
                )
    yield pa.record_batch(
        {"file": [file_name], "documents": [n_documents], "tokens": [n_tokens]}
    )


def _frame_dtype(
    n_documents: int, n_tokens: int, n_words: int, n_escapes: int, escape_bytes: int
) -> np.dtype:
    return np.dtype(
        [
            ("words", "<u8", (n_words,)),
            ("doc_ids", "<i8", (n_documents,)),
            ("lengths", "<u4", (n_documents,)),
            ("block_offsets", "<u4", (block_count(n_tokens) + 1, 2)),
            ("escapes", f"<u{escape_bytes}", (n_escapes,)),
            ("null_ids", "?", (n_documents,)),
        ]
    )


def _encode_frame(
    doc_ids: pa.Array, lengths: np.ndarray, packed: PackedBlocks
) -> bytes:
    sizes = (
        len(doc_ids),
        packed.count,
        len(packed.words),
        len(packed.escapes),
        packed.escapes.itemsize,
    )
    filled_ids = doc_ids.fill_null(0).to_numpy()
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    body = np.array(
        (
            packed.words,
            filled_ids,
            lengths,
            packed.block_offsets,
            packed.escapes,
            null_mask,
        ),
        _frame_dtype(*sizes),
    )
    payload = body.tobytes()
    return _HEADER.pack(MAGIC, *sizes, zlib.crc32(payload)) + payload


def _read_files(
    folder: str, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        uri = f"{folder}/{entry['file']}"
        position = entry["start"]
        with open_file(uri) as stream:
            while position < min(stop, entry["start"] + entry["tokens"]):
                magic, *sizes, checksum = _HEADER.unpack(
                    stream.read(_HEADER.size).rjust(_HEADER.size)
                )
                if magic != MAGIC:
                    raise ValueError(
                        f"{uri} is damaged: no frame begins at token {position}"
                    )
                frame_dtype, n_tokens = _frame_dtype(*sizes), sizes[1]
                if position + n_tokens <= start:
                    stream.seek(frame_dtype.itemsize, 1)
                elif (
                    zlib.crc32(payload := stream.read(frame_dtype.itemsize)) == checksum
                ):
                    yield _documents(
                        np.frombuffer(payload, frame_dtype)[0], position, start, stop
                    )
                else:
                    raise ValueError(
                        f"{uri} is damaged: the frame at token {position} fails its checksum"
                    )
                position += n_tokens


def _documents(
    frame: np.void, frame_start: int, start: int, stop: int
) -> pa.RecordBatch:
    """Decode the frame's documents that begin in ``[start, stop)``. ``frame_start`` is the frame's token offset."""
    offsets = lengths_to_offsets(frame["lengths"])
    packed = PackedBlocks(
        offsets[-1], frame["words"], frame["escapes"], frame["block_offsets"]
    )
    first_doc, end_doc = np.searchsorted(
        frame_start + offsets[:-1], [start, max(start, stop)]
    )
    offsets = offsets[first_doc : end_doc + 1]
    token_ids = unpack(packed, offsets[0], offsets[-1]).astype("<u4")
    buffers = [
        None,
        pa.py_buffer(token_ids.itemsize * (offsets - offsets[0])),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                frame["doc_ids"][first_doc:end_doc],
                mask=frame["null_ids"][first_doc:end_doc],
            ),
            "start": frame_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(
                pa.large_binary(), end_doc - first_doc, buffers
            ).cast(pa.binary()),
        }
    )
