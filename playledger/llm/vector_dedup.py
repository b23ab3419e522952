"""Near-duplicate detection for embeddings, using one HNSW index per shard.

1. Identical vectors are deduplicated and counted.
2. The distinct vectors are hash-partitioned into shards, which also splits up large near-duplicate clusters.
   One task builds each shard's graph and writes it to shared storage.
3. Every vector is queried against every shard. A task loads a pair of shards, increases the beam width until
   the recall audits pass, and verifies the candidates in double precision.
4. A task emits one row per linked vector rather than one per link. The link counts are summed, and the
   clusters found by individual tasks are merged with connected components.

The number of searches is vectors times shards, so set ``shard_components`` as high as task memory allows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.groups import assign_connected_components
from playledger.llm.vector_shards import IndexSettings, link_shards, write_shard
from playledger.operators.joins import join_lookup
from playledger.operators.sizing import get_shuffle_partitions
from playledger.shipping import ship_library
from playledger.sources.folders import (
    to_absolute_uri,
    materialize,
    create_scratch_folder,
)

MIN_COSINE = 0.95


def link_vectors(
    vectors: DataFrame,
    threshold: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other rows linked to it), ``component_id``
    (smallest id in its connected component) and ``kept`` (whether it has that id). Pairs below the threshold are
    never linked. Every row also carries ``audit_recall``, the lowest recall of any search measured against brute
    force, and ``widest_beam``, the largest beam width that any search needed.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Duplicate rows link to each other and get the same result.
    A null id is used as the ``component_id`` only if the component has no non-null id.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, unlike {threshold}"
        )
    ship_library(vectors.sparkSession)
    rows = vectors.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    rows = rows.withColumn("key", _vector_hash(F.col("vector")))
    distinct_vectors = (
        rows.filter("key is not null")
        .groupBy("key")
        .agg(
            F.any_value("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    matches = materialize(
        _search_shard_pairs(
            _build_index(distinct_vectors, threshold, settings), threshold, settings
        ),
        "vector-links",
    )
    min_recall, max_beam = matches.agg(F.min("recall"), F.max("beam")).first()
    matches = matches.dropna(subset="node")

    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = assign_connected_components(
        distinct_vectors.drop("vector"), matches.select("node", "root")
    ).join(link_counts, "node", "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    component_id = F.coalesce("first", "vec_id")
    return join_lookup(
        rows.drop("vector"), nodes, "key", "left", spread_by="vec_id"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(min_recall).cast("double").alias("audit_recall"),
        F.lit(max_beam).cast("long").alias("widest_beam"),
    )


def _vector_hash(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, nonzero vector, or null for any other vector."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    hash_parts = (F.hex(F.xxhash64(F.lit(seed), vector)) for seed in range(2))
    return F.when(
        is_finite & F.exists(vector, lambda component: component != 0),
        F.concat_ws(":", *hash_parts),
    )


def _build_index(
    distinct_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Build and write the shards. Returns one row per shard: ``length`` (vector dimension), ``shard`` and ``uri``."""
    folder = to_absolute_uri(
        distinct_vectors.sparkSession,
        create_scratch_folder(distinct_vectors.sparkSession, "graphs"),
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        shard_key = rows.select(["length", "shard"]).slice(0, 1)
        uri = "{}/{length}-{shard}.npz".format(folder, **shard_key.to_pylist()[0])
        write_shard(uri, rows, threshold, settings)
        return shard_key.append_column("uri", pa.array([uri]))

    distinct_vectors = distinct_vectors.withColumn("length", F.size("vector"))
    num_shards = F.greatest(
        F.ceil(F.sum("length") / settings.shard_components), F.lit(settings.min_shards)
    )
    shard_counts = materialize(
        distinct_vectors.groupBy("length").agg(num_shards.alias("shards")),
        "shard-counts",
    )
    sharded_vectors = join_lookup(
        distinct_vectors, shard_counts, "length", "inner", spread_by="key"
    ).select(
        "length",
        F.pmod(F.xxhash64("key"), "shards").alias("shard"),
        "key",
        "node",
        "copies",
        "vector",
    )
    repartitioned = sharded_vectors.repartition(
        get_shuffle_partitions(distinct_vectors.sparkSession), "length", "shard"
    )
    shards = repartitioned.groupBy("length", "shard").applyInArrow(
        build_shard, "length int, shard long, uri string"
    )
    return materialize(shards, "shards")


def _search_shard_pairs(
    shards: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Search each unordered pair of shards with the same vector dimension once, including self-pairs."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_pair in batch.to_pylist():
                yield from link_shards(
                    shard_pair["uri"], shard_pair["later_uri"], threshold, settings
                )

    left_shard_id = F.explode(F.sequence(F.lit(0), "shard")).alias("shard")
    right_shards = shards.select(
        "length",
        F.col("shard").alias("later"),
        F.col("uri").alias("later_uri"),
        left_shard_id,
    )
    # Assign pairs to partitions round-robin, since hash partitioning is skewed when there are few pairs.
    num_partitions = get_shuffle_partitions(shards.sparkSession)
    partition_id = F.expr(
        f"int((later * (later + 1) div 2 + shard) % {num_partitions})"
    )
    shard_pairs = right_shards.join(shards, ["length", "shard"]).repartitionById(
        num_partitions, partition_id
    )
    return shard_pairs.mapInArrow(
        search_partition, "node long, n_links long, root long, recall double, beam long"
    )
