"""An inverted index sharded by document. Each shard has all terms of its documents and can be searched independently."""

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.arrays import lengths_to_offsets
from playledger.llm.tasks import rebatch_by_size, sanitize_text
from playledger.llm.words import split_words
from playledger.shipping import ship_library
from playledger.sources.folders import Version, Versions, create_scratch_folder
from playledger.sources.tables import Contract, Table

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_BYTES = 16 << 20

# Sentinel term for a shard's document list row, which holds the document ids and, in ``counts``, their lengths in terms.
DOC_LIST_TERM = ""

# Label prefix for incremental versions, which append to earlier versions instead of replacing them.
_LOAD_PREFIX = "load-"
_SEPARATORS = bytes(
    byte for byte in range(128) if not re.match(TERM_PATTERN, chr(byte))
)
_INDEX_CONTRACT = Contract(
    """shard bigint, term string, n_documents bigint, n_occurrences bigint, documents array<int>, counts array<int>,
    doc_ids array<bigint>"""
)


def extract_terms(text_col: str = "text") -> Column:
    """Tokenize a text column into terms the same way the index does, lowercasing only ASCII letters."""
    return F.regexp_extract_all(
        F.translate(sanitize_text(text_col), ascii_uppercase, ascii_lowercase),
        F.lit(TERM_PATTERN),
        0,
    )


def build_index(
    docs: DataFrame, index_dir: str | None = None, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build an inverted index without a shuffle, write it to ``index_dir`` and return the stored index.

    There is one row per shard and term, with the sorted shard-local ordinals of the ``documents`` containing the
    term and its frequencies in ``counts``. Ordinals follow ascending id, nulls last. Every row of ``docs`` is a
    separate document, including duplicates, and texts without terms never match. An existing index is
    replaced only once the new one is complete. If ``index_dir`` is omitted, a scratch directory is used.
    """
    spark = docs.sparkSession
    return Table(
        spark, index_dir or create_scratch_folder(spark, "index"), _INDEX_CONTRACT
    ).replace(_build_postings(docs, shard_bytes))


def append_to_index(
    docs: DataFrame, index_dir: str, load_id: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Append documents to a stored index as new shards and return the full index.

    Existing data is not rewritten. Weights and norms are aggregated over all shards at query time, so ranking
    matches a full rebuild. The call is a no-op if ``load_id`` was already applied or the load is empty.
    Documents are not deduplicated across loads.
    """
    spark = docs.sparkSession
    label = _LOAD_PREFIX + load_id
    if all(segment.label != label for segment in _segments(spark, index_dir)):
        doc_lists = read_index(spark, index_dir).filter(F.col("term") == DOC_LIST_TERM)
        next_shard_number = (
            doc_lists.agg(F.max(F.col("shard") % (1 << 32)) + 1).first()[0] or 0
        )
        Table(spark, index_dir, _INDEX_CONTRACT).replace(
            _build_postings(docs, shard_bytes, next_shard_number), label
        )
    return read_index(spark, index_dir)


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_CONTRACT.columns).parquet(
        *(segment.path for segment in _segments(spark, index_dir))
    )


def _segments(spark: SparkSession, index_dir: str) -> list[Version]:
    """Return the latest full build in ``index_dir`` and the incremental loads appended after it."""
    published = Versions(spark, index_dir).published()
    if not (
        build_indices := [
            i
            for i, version in enumerate(published)
            if not version.label.startswith(_LOAD_PREFIX)
        ]
    ):
        raise FileNotFoundError(f"no index has been built at {index_dir}")
    return published[build_indices[-1] :]


def _build_postings(
    docs: DataFrame, shard_bytes: int, first_shard_number: int = 0
) -> DataFrame:
    """Build the posting lists. A shard id has the partition id in its upper 32 bits and a sequence number in the lower."""
    ship_library(docs.sparkSession)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32 | first_shard_number
        for shard_id, batch in enumerate(
            rebatch_by_size(batches, shard_bytes), first_shard_id
        ):
            yield from _build_shard(shard_id, batch.sort_by("doc_id"))

    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(index_partition, _INDEX_CONTRACT.columns)


def _build_shard(shard_id: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"], _SEPARATORS)
    num_docs = len(batch)
    doc_lengths = np.bincount(words.rows, minlength=num_docs)
    term_doc_keys, term_freqs = np.unique(
        words.numbers.astype(np.int64) * num_docs + words.rows, return_counts=True
    )
    doc_freqs = np.bincount(term_doc_keys // num_docs)

    def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), values.astype(np.int32)
        )

    yield pa.record_batch(
        {
            "shard": [shard_id],
            "term": [DOC_LIST_TERM],
            "n_documents": [np.count_nonzero(doc_lengths)],
            "n_occurrences": [len(words.rows)],
            "documents": to_list_array([num_docs], np.arange(num_docs)),
            "counts": to_list_array([num_docs], doc_lengths),
            "doc_ids": pa.ListArray.from_arrays([0, num_docs], batch["doc_id"]),
        }
    )
    yield pa.record_batch(
        {
            "shard": np.full(len(doc_freqs), shard_id),
            "term": words.vocabulary,
            "n_documents": doc_freqs,
            "n_occurrences": np.bincount(words.numbers),
            "documents": to_list_array(doc_freqs, term_doc_keys % num_docs),
            "counts": to_list_array(doc_freqs, term_freqs),
            "doc_ids": pa.nulls(len(doc_freqs), pa.list_(pa.int64())),
        }
    )
