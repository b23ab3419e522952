"""Mix data sources to target weights in fixed-size token blocks, using Sainte-Laguë apportionment.

1. Each source's documents are concatenated in a seeded random order. The resulting token stream is
   repeated for the maximum number of passes and split into blocks.
2. The blocks of the mix (the method's "seats") are allocated to sources by highest quotient
   ``weight / (2 * allocated + 1)``. A source is excluded once it runs out of blocks.
3. Allocations never decrease as the total grows (house monotonicity). A shard's integer quotas are thus the
   difference between two cumulative allocations, shards can be computed independently, and any prefix of
   the shards is a proportional mix.
4. Quotas are filled with blocks in a seeded order, and no block is repeated within a pass.

Only per-source totals are collected to the driver. Tokens are words unless a size expression is provided.
"""

import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.rows import repeat_rows, row_key
from playledger.operators.sizing import get_shuffle_partitions
from playledger.shipping import ship_library
from playledger.sources.folders import materialize

MAX_SOURCES = 100_000

Source = str | None


@dataclass(frozen=True)
class MixSettings:
    # Weight per source, or a function that derives the weights from source sizes. Unlisted sources get weight 0.
    weights: (
        Mapping[Source, float]
        | Callable[[Mapping[Source, int]], Mapping[Source, float]]
    )
    # Size of the mix as a fraction of the corpus.
    share: float = 1.0
    # Maximum number of times a token can be sampled. A source's shortfall is redistributed to the other sources.
    max_passes: int = 3
    # Each source ends up within about one block of its target, so a small mix needs small blocks.
    block_tokens: int = 1024
    shard_blocks: int = 8192
    seed: int = 0


class MixPlan(NamedTuple):
    # One row per document: ``key``, ``source``, ``size``, ``source_size``, ``target`` and token stream ``offset``.
    documents: DataFrame
    # One row per document span in a sampled block: ``shard``, ``block``, ``first_token`` and ``tokens``.
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, tokens ``taken`` and ``source``."""
        join_keys = ["source_number", "offset", "size"]
        totals = self.spans.groupBy(*join_keys).agg(F.sum("tokens").alias("taken"))
        joined_df = self.documents.join(totals, join_keys, "left").fillna(0, "taken")
        return joined_df.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )


def round_robin_weights(
    pattern: Sequence[float],
) -> Callable[[Mapping[Source, int]], dict[Source, float]]:
    """Return a function that assigns the weights in ``pattern`` cyclically to sources in code point order, null last."""
    return lambda sizes: dict(zip(sorted(sizes, key=_source_sort_key), cycle(pattern)))


def plan_mix(
    docs: DataFrame, settings: MixSettings, size: Column | None = None
) -> MixPlan:
    """Plan the mix for rows with ``doc_id``, ``source`` and ``text``, without shuffling the text.

    A null source is treated as a regular source. Null or empty texts have size 0 and are never sampled.
    Duplicate rows each get their own offset. Quotient ties are broken by source name. The result
    depends only on the rows and the settings, not on the input partitioning.
    """
    spark = docs.sparkSession
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) if size is None else size
    doc_sizes = docs.select(
        _document_key().alias("key"),
        "source",
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    source_sizes = dict(doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
    allocation = _House.of(source_sizes, settings)
    sources = F.broadcast(allocation.sources(spark))
    doc_offsets = _assign_token_offsets(
        doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        settings.seed,
    )
    doc_offsets = materialize(doc_offsets, "layout")
    quotas = allocation.quotas(spark, settings.shard_blocks).join(
        sources, "source_number"
    )
    # Force a sort-merge join: the planner estimates the block count from the shard count and would broadcast them.
    blocks = _sample_blocks(quotas, allocation.block_tokens, settings).hint("merge")
    return MixPlan(
        doc_offsets,
        _split_into_blocks(doc_offsets, allocation.block_tokens, settings).join(
            blocks, ["source_number", "block"]
        ),
    )


def resample(
    docs: DataFrame, settings: MixSettings, size: Column | None = None
) -> DataFrame:
    """Return the mix as whole rows of ``docs``, with one copy for each time a row's middle token is sampled."""
    midpoint_offset = F.expr("size div 2 - first_token")
    spans = plan_mix(docs, settings, size).spans.filter(
        (midpoint_offset >= 0) & (midpoint_offset < F.col("tokens"))
    )
    return repeat_rows(
        docs, _document_key(), spans.groupBy("key").agg(F.count("*").alias("copies"))
    )


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a cap to the uncapped shares."""
    shares = np.where(weights > 0, caps, 0.0)
    is_uncapped = weights > 0
    while is_uncapped.any():
        candidate_shares = (
            (total - shares[~is_uncapped].sum()) * weights / weights[is_uncapped].sum()
        )
        if not (candidate_shares > caps)[is_uncapped].any():
            return np.where(is_uncapped, candidate_shares, shares)
        is_uncapped &= candidate_shares <= caps
    return shares


def allocate_sainte_lague(
    weights: np.ndarray, caps: np.ndarray, total_blocks: int
) -> np.ndarray:
    """Allocate ``total_blocks`` to sources by highest quotient, up to each source's cap.

    Starts from a guaranteed lower bound for each source, so it needs only a few iterations per source
    regardless of ``total_blocks``.
    """
    allocated = np.floor(
        allocate_capped_shares(weights, caps, max(0, total_blocks - len(weights)))
    ).astype(np.int64)

    def heap_entry(source: int) -> tuple[float, int]:
        return -weights[source] / (2 * allocated[source] + 1), source

    heap = sorted(map(heap_entry, np.flatnonzero((weights > 0) & (allocated < caps))))
    remaining = total_blocks - allocated.sum()
    while remaining and heap:
        _, source = heapq.heappop(heap)
        allocated[source] += 1
        remaining -= 1
        if allocated[source] < caps[source]:
            heapq.heappush(heap, heap_entry(source))
    return allocated


class _House(NamedTuple):
    """Block allocation parameters: per-source arrays, the block size and the total block count (``seats``)."""

    names: list[Source]
    sizes: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    most_blocks: np.ndarray
    block_tokens: int
    seats: int

    @classmethod
    def of(cls, source_sizes: Mapping[Source, int], settings: MixSettings) -> "_House":
        names = sorted(source_sizes, key=_source_sort_key)
        source_weights = (
            settings.weights(source_sizes)
            if callable(settings.weights)
            else settings.weights
        )
        weights = np.array([source_weights.get(name, 0) for name in names], float)
        if not np.all(np.isfinite(weights) & (weights >= 0)):
            raise ValueError("weights must be finite and not negative")
        sizes = np.array([source_sizes[name] for name in names], np.int64)
        caps = settings.max_passes * sizes
        targets = allocate_capped_shares(weights, caps, settings.share * sizes.sum())
        block_tokens = settings.block_tokens
        # Round up, because an exhausted source ends with a partial block.
        max_blocks = -(-caps // block_tokens)
        is_exhausted = targets == caps
        total_blocks = max_blocks[is_exhausted].sum() + round(
            targets[~is_exhausted].sum() / block_tokens
        )
        return cls(
            names, sizes, weights, targets, max_blocks, block_tokens, int(total_blocks)
        )

    def sources(self, spark: SparkSession) -> DataFrame:
        columns = [
            pa.array(self.names, pa.string()),
            np.arange(len(self.names)),
            self.sizes,
            self.targets,
        ]
        return spark.createDataFrame(
            pa.table(columns, ["name", "source_number", "source_size", "target"])
        )

    def quotas(self, spark: SparkSession, shard_blocks: int) -> DataFrame:
        """Return the block ``quota`` per shard and source, with the source's block count in ``earlier`` shards."""

        def compute_quotas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                shard_bounds = shard * shard_blocks, min(
                    (shard + 1) * shard_blocks, self.seats
                )
                before, after = (
                    allocate_sainte_lague(self.weights, self.most_blocks, total)
                    for total in shard_bounds
                )
                active_sources = np.flatnonzero(after > before)
                columns = [
                    np.full(len(active_sources), shard),
                    active_sources,
                    before[active_sources],
                    (after - before)[active_sources],
                ]
                yield pa.record_batch(
                    columns, ["shard", "source_number", "earlier", "quota"]
                )

        ship_library(spark)
        num_shards = -(-self.seats // shard_blocks)
        shards = spark.range(
            0,
            num_shards,
            numPartitions=max(1, min(num_shards, get_shuffle_partitions(spark))),
        )
        return shards.mapInArrow(
            compute_quotas, "shard long, source_number long, earlier long, quota long"
        )


def _document_key() -> Column:
    return row_key("source", "text")


def _source_sort_key(name: Source) -> tuple[bool, str]:
    return name is None, name or ""


def _assign_token_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of tokens from the same source that precede each row in a seeded random order.

    The leading bits of the hash split each source into buckets (``lane``), at least one per shuffle partition,
    whose prefix sums are computed independently. Only the bucket totals are summed across a whole source.
    """
    bucket_bits = get_shuffle_partitions(doc_sizes.sparkSession).bit_length()
    df = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    df = df.withColumn("lane", F.shiftright("draw", 64 - bucket_bits))
    bucket_keys = ["source_number", "lane"]

    def exclusive_prefix_sum(
        partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    buckets = df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        *bucket_keys,
        exclusive_prefix_sum(["source_number"], ["lane"]).alias("lane_offset"),
    )
    offset = F.col("lane_offset") + exclusive_prefix_sum(bucket_keys, ["draw", "key"])
    return (
        df.join(buckets, bucket_keys)
        .withColumn("offset", offset)
        .drop("draw", "lane", "lane_offset")
    )


def _sample_blocks(
    quotas: DataFrame, block_tokens: int, settings: MixSettings
) -> DataFrame:
    """Select a block for every quota slot. Each pass cycles through the blocks that end in it, from a seeded start.

    Documents are already in random order, so consecutive blocks form a random sample that keeps them intact.
    A source's final partial block belongs to no pass and is selected last.
    """
    slots = quotas.withColumn(
        "seat", F.explode(F.expr("sequence(earlier, earlier + quota - 1)"))
    )
    return (
        slots.withColumn(
            "pass",
            F.expr(
                f"least(((seat + 1) * {block_tokens} - 1) div source_size, {settings.max_passes})"
            ),
        )
        .withColumn("first", F.expr(f"pass * source_size div {block_tokens}"))
        .withColumn("end", F.expr(f"(pass + 1) * source_size div {block_tokens}"))
        .withColumn(
            "blocks", F.expr(f"if(pass < {settings.max_passes}, end - first, 1)")
        )
        .withColumn(
            "start", F.pmod(F.xxhash64(F.lit(settings.seed), "name", "pass"), "blocks")
        )
        .selectExpr(
            "shard", "source_number", "first + (seat - first + start) % blocks as block"
        )
    )


def _split_into_blocks(
    doc_offsets: DataFrame, block_tokens: int, settings: MixSettings
) -> DataFrame:
    """Return the token span of each document in each block it overlaps, across all passes."""
    return (
        doc_offsets.filter("size > 0")
        .withColumn(
            "pass", F.explode(F.sequence(F.lit(0), F.lit(settings.max_passes - 1)))
        )
        .withColumn("start", F.expr("pass * source_size + offset"))
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(start div {block_tokens}, (start + size - 1) div {block_tokens})"
                )
            ),
        )
        .withColumn(
            "first_token", F.expr(f"greatest(block * {block_tokens} - start, 0)")
        )
        .withColumn(
            "tokens",
            F.expr(f"least((block + 1) * {block_tokens} - start, size) - first_token"),
        )
        .select(
            "source_number",
            "source",
            "key",
            "offset",
            "size",
            "pass",
            "block",
            "first_token",
            "tokens",
        )
    )
