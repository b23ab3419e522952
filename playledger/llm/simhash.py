"""Near-duplicate detection with SimHash (Charikar, 2002), using meet-in-the-middle matching.

Two fingerprints are within Hamming distance r exactly when some value lies within r/2 of both. Each
distinct fingerprint therefore emits all its variants within half the radius (2,081 for a distance of four),
and fingerprints that share a variant are linked.

Variants are shuffled by bucket, computed by XOR-folding the variant down to a few bits. Folding is linear,
so all variants of a fingerprint in the same bucket can be shuffled as a single row and expanded afterwards:
79 rows represent all 2,081. The bucket depends on all 64 bits, which limits skew from dense groups of
near-duplicates, and the number of buckets scales with the corpus.
"""

import math
from functools import cache, reduce
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playledger.functions.columns import ColumnOrName
from playledger.llm.arrays import concat_ranges, runs, batch_slices, strings_to_list
from playledger.llm.groups import assign_connected_components
from playledger.llm.rows import repeat_rows, row_key
from playledger.llm.tasks import apply_text_kernel
from playledger.operators.joins import join_lookup
from playledger.operators.sizing import get_shuffle_partitions
from playledger.shipping import ship_library
from playledger.sources.folders import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Average number of variants that a task expands at a time.
VARIANTS_PER_BUCKET = 1 << 18
MIN_BUCKET_BITS = 12
# Beyond this distance a fingerprint would have over half a million variants.
MAX_SUPPORTED_DISTANCE = 6

_HASH_BATCH_SIZE = 1 << 15


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    The text is split on ASCII whitespace, with A-Z lowercased. Every shingle of ``shingle_words`` words, including
    repeats, is hashed with XXH64, and a bit is set if it is set in over half of the hashes. A shorter text is a single
    shingle. A text that is null or has no words has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text, shingle_words)
            for text in strings_to_list(texts.cast(pa.large_binary()))
        ]
        return pa.array(np.frombuffer(b"".join(values), np.int64))

    return apply_text_kernel(compute_fingerprints, text, "long")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. Null and empty
    texts form one component. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints_df, components_df = _group_fingerprints(
        docs, shingle_words, max_distance
    )
    labeled_df = join_lookup(
        fingerprints_df, components_df, "node", "inner", spread_by="key"
    )
    return labeled_df.select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, the one with the smallest id, with all its columns."""
    _, components_df = _group_fingerprints(docs, shingle_words, max_distance)
    representatives_df = (
        components_df.select(F.col("first").alias("key"))
        .distinct()
        .withColumn("copies", F.lit(1))
    )
    return repeat_rows(docs, row_key("text"), representatives_df)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_bits: int | None = None,
) -> DataFrame:
    """Return (``hub``, ``spoke``) edges that connect the near-duplicates in a single column of distinct fingerprints.

    The edges are a subset of all near-duplicate pairs, which are quadratic in the size of a dense group, but yield the
    same connected components. ``bucket_bits`` only affects the plan: with 64, each variant is its own row and bucket.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_SUPPORTED_DISTANCE} bits, unlike {max_distance}"
        )
    fingerprints_df = fingerprints_df.toDF("fingerprint")
    if bucket_bits is None:
        n_variants = fingerprints_df.count() * len(
            _build_hamming_ball(max_distance, MIN_BUCKET_BITS).masks
        )
        bucket_bits = max(
            MIN_BUCKET_BITS, (n_variants // VARIANTS_PER_BUCKET).bit_length()
        )
    ship_library(fingerprints_df.sparkSession)
    shifted_values = (
        F.shiftrightunsigned("fingerprint", shift)
        for shift in range(0, 64, bucket_bits)
    )
    base_bucket = F.shiftleft(
        reduce(lambda left, right: left.bitwiseXOR(right), shifted_values),
        64 - bucket_bits,
    )
    routes = F.posexplode(
        F.lit(_build_hamming_ball(max_distance, bucket_bits).bucket_flips)
    ).alias("route", "flips")

    def find_collisions(bucket: pa.Table) -> pa.Table:
        return _find_bucket_collisions(bucket, max_distance, bucket_bits)

    return (
        fingerprints_df.repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
        )
        .select("fingerprint", routes)
        .select(
            base_bucket.bitwiseXOR(F.col("flips")).alias("bucket"),
            "fingerprint",
            "route",
        )
        .groupBy("bucket")
        .applyInArrow(find_collisions, "hub long, spoke long")
        .filter(F.bit_count(F.col("hub").bitwiseXOR(F.col("spoke"))) <= max_distance)
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and fingerprint, and each distinct fingerprint with its component's ``first`` key."""
    fingerprints_df = docs.select(
        row_key("text").alias("key"), simhash("text", shingle_words).alias("node")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    nodes_df = fingerprints_df.groupBy("node").agg(F.min("key").alias("first"))
    return fingerprints_df, assign_connected_components(
        nodes_df, find_near_duplicate_edges(nodes_df.select("node"), max_distance)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for batch in batch_slices(len(hashes), _HASH_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[batch].view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


class _HammingBall(NamedTuple):
    """XOR masks that generate a fingerprint's variants. A route is a run of masks that map to the same bucket."""

    masks: np.ndarray
    route_starts: np.ndarray
    route_lengths: np.ndarray
    bucket_flips: np.ndarray


@cache
def _build_hamming_ball(max_distance: int, bucket_bits: int) -> _HammingBall:
    bits = [1 << position for position in range(64)]
    flip_counts = range(math.ceil(max_distance / 2) + 1)
    masks = np.array(
        [
            sum(flipped_bits)
            for count in flip_counts
            for flipped_bits in combinations(bits, count)
        ],
        np.uint64,
    )
    folded = reduce(
        np.bitwise_xor, (masks >> shift for shift in range(0, 64, bucket_bits))
    ) << (64 - bucket_bits)
    order = np.argsort(folded, kind="stable")
    starts, lengths = runs(folded[order])
    return _HammingBall(
        masks[order], starts, lengths, folded[order][starts].view(np.int64)
    )


def _find_bucket_collisions(
    bucket: pa.Table, max_distance: int, bucket_bits: int
) -> pa.Table:
    """Expand a bucket's variants, and link fingerprints that share a variant to the smallest of them (the hub).

    A pair collides on several variants, but is emitted only for the one obtained by flipping their lowest
    differing bits in the hub. If an even smaller fingerprint is the hub for that variant, both are near that
    fingerprint, so by induction they are still connected.
    """
    ball = _build_hamming_ball(max_distance, bucket_bits)
    hub_radius = max_distance // 2
    routes = bucket["route"].to_numpy()
    fingerprints = np.repeat(
        bucket["fingerprint"].to_numpy().view(np.uint64), ball.route_lengths[routes]
    )
    variants = (
        fingerprints
        ^ ball.masks[
            concat_ranges(ball.route_starts[routes], ball.route_lengths[routes])
        ]
    )
    sorted_variants = np.sort(variants)
    is_collision = pc.is_in(
        variants,
        value_set=pa.array(
            sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        ),
    )
    collision_indices = pc.indices_nonzero(is_collision).to_numpy()
    fingerprints = fingerprints[collision_indices]
    variants = variants[collision_indices]

    # An odd radius splits into unequal halves, and only a fingerprint within the smaller half can be a hub.
    exceeds_hub_radius = np.bitwise_count(fingerprints ^ variants) > hub_radius
    order = np.lexsort((fingerprints, exceeds_hub_radius, variants))
    spokes = fingerprints[order]
    variants = variants[order]
    starts, lengths = runs(variants)
    hubs = np.repeat(spokes[starts], lengths)
    higher_bits = hubs ^ spokes
    for _ in range(hub_radius):
        higher_bits &= higher_bits - 1
    should_emit = (hubs < spokes) & (variants == spokes ^ higher_bits)
    return pa.table(
        {
            "hub": hubs[should_emit].view(np.int64),
            "spoke": spokes[should_emit].view(np.int64),
        }
    )
