"""Cross-batch ID deduplication without a full scan of previously seen IDs.

Each batch writes its new IDs to hash-partitioned files, along with a split-block Bloom filter per file that takes
four to eight bytes per ID. A block has eight words, and an ID sets two bits in each word of one block. Blocks are
stored as rows, so filters are built with an aggregation and probed with a join at any scale. Probing returns candidate
duplicates and the files that may contain them, and only those files are read to eliminate false positives.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.sources.folders import (
    Version,
    Versions,
    create_local_table,
    materialize,
)

IDS_PER_FILE = 1 << 20

# At this load factor, the false positive rate is about five per million for each batch probed.
_MOST_IDS_PER_BLOCK = 16
_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_FILTER_SCHEMA = f"version int, file bigint, block bigint, {', '.join(f'{word} bigint' for word in _WORD_COLUMNS)}"


class _Segment(NamedTuple):
    """The stored IDs of one batch, or of several compacted batches."""

    version: Version
    n_ids: int


class SeenIdStore:
    """Tracks the values of the string column ``key`` seen across numbered batches.

    A retried batch replaces its previous attempt and is not deduplicated against it, so the caller
    can commit the batch with a separate, later write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        ids_per_file: int = IDS_PER_FILE,
        fold_every: int = 50,
    ) -> None:
        self.spark, self.key = spark, key
        self.ids_per_file = ids_per_file
        self.fold_every = fold_every
        self._versions = Versions(spark, folder)

    def add(self, batch_id: int, batch: DataFrame) -> DataFrame:
        """Store and return the IDs in ``batch`` that no earlier batch contained. Nulls are ignored."""
        if len(segments := self._segments(batch_id)) >= self.fold_every:
            all_ids = self._scan(
                [f"{segment.version.path}/ids" for segment in segments]
            )
            self._store(
                f"folded-{batch_id - 1}",
                all_ids,
                sum(segment.n_ids for segment in segments),
            )
        new_ids = materialize(batch.select(self.key).dropna().distinct(), "load-ids")
        if segments:
            duplicate_ids = materialize(
                self.known(new_ids, before=batch_id), "repeated-ids"
            )
            new_ids = materialize(
                new_ids.join(duplicate_ids, self.key, "left_anti"), "new-ids"
            )
        self._store(f"batch-{batch_id}", new_ids, new_ids.count())
        return new_ids

    def known(self, ids: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the subset of ``ids`` already seen, optionally only in batches with an ID less than ``before``."""
        segments = {
            segment.version.number: segment for segment in self._segments(before)
        }
        if not segments:
            return self._scan([])
        filters = self.spark.read.schema(_FILTER_SCHEMA).parquet(
            *(f"{segment.version.path}/filters" for segment in segments.values())
        )
        depths = {
            _split_depth(segment.n_ids, _MOST_IDS_PER_BLOCK)
            for segment in segments.values()
        }
        probes = ids.select(
            self.key, F.explode(F.array(*map(self._hash_range, depths))).alias("block")
        )
        bit_checks = [
            F.col(word).bitwiseAND(mask) == mask for word, mask in self._bits().items()
        ]
        candidates = probes.join(
            filters, [probes["block"] == filters["block"], *bit_checks]
        )
        candidates = materialize(
            candidates.select(self.key, "version", "file"), "suspects"
        )
        files = candidates.select("version", "file").distinct().collect()
        stored_ids = self._scan(
            [
                f"{segments[number].version.path}/ids/file={file}"
                for number, file in files
            ]
        )
        return stored_ids.join(candidates, self.key, "left_semi")

    def _segments(self, before: float) -> list[_Segment]:
        active_versions: dict[int, Version] = {}
        for version in self._versions.published():
            kind, batch_id = version.label.split("-")
            if int(batch_id) < before:
                earlier = {
                    prev_id: prev
                    for prev_id, prev in active_versions.items()
                    if prev_id < int(batch_id)
                }
                active_versions = (earlier if kind == "batch" else {}) | {
                    int(batch_id): version
                }
        segments = [
            _Segment(version, self._versions.note(version))
            for version in active_versions.values()
        ]
        if any(segment.n_ids is None for segment in segments):
            raise ValueError(
                f"{self._versions.path} holds ids without filters; start over in a new folder"
            )
        return [segment for segment in segments if segment.n_ids]

    def _store(self, label: str, ids: DataFrame, n_ids: int) -> None:
        with self._versions.publishing(label, note=n_ids) as version:
            if not n_ids:
                return
            bucketed_ids = ids.withColumn(
                "file", self._hash_range(_split_depth(n_ids, self.ids_per_file))
            )
            sorted_ids = bucketed_ids.repartition("file").sortWithinPartitions(
                "file", self.key
            )
            sorted_ids.write.partitionBy("file").parquet(f"{version.path}/ids")
            block = self._hash_range(_split_depth(n_ids, _MOST_IDS_PER_BLOCK))
            blocks = bucketed_ids.groupBy(
                F.lit(version.number).alias("version"), "file", block.alias("block")
            )
            word_aggs = (
                F.bit_or(mask).alias(word) for word, mask in self._bits().items()
            )
            blocks.agg(*word_aggs).write.parquet(f"{version.path}/filters")

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_table(self.spark, [], f"{self.key} string")
        return self.spark.read.schema(f"{self.key} string").parquet(
            *folders, recursiveFileLookup=True
        )

    def _hash_range(self, depth: int) -> Column:
        """Assign each ID to one of ``2 ** depth`` hash buckets. Bucket numbers are unique across depths."""
        return F.shiftright(
            F.shiftrightunsigned(F.xxhash64(self.key), 1), 63 - depth
        ) + (1 << depth)

    def _bits(self) -> dict[str, Column]:
        def build_mask(seed: int, word_index: int) -> str:
            return f"shiftleft(1L, int(shiftright(xxhash64({seed}, {self.key}), {6 * word_index}) & 63))"

        return {
            word: F.expr(f"{build_mask(1, i)} | {build_mask(2, i)}")
            for i, word in enumerate(_WORD_COLUMNS)
        }


def _split_depth(n_ids: int, max_per_bucket: int) -> int:
    return ((n_ids - 1) // max_per_bucket).bit_length()
