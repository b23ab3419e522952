import math

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm.hnsw import Graph
from playledger.llm.queries import embedding_duplicates, read_table
from playledger.llm.vector_dedup import link_vectors
from playledger.llm.vector_shards import (
    IndexSettings,
    RangeSearch,
    Shard,
    link_shards,
    write_shard,
)
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, sample a random vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - np.sum(noise * vectors, axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def reference_vector_dedup(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def write_vector_shard(path, vectors, settings=IndexSettings()):
    ids = np.arange(len(vectors))
    table = pa.table(
        {"key": ids, "node": ids, "copies": np.ones_like(ids), "vector": list(vectors)}
    )
    write_shard(path.as_uri(), table, 0.95, settings)
    return path.as_uri()


def test_hnsw_search_finds_nearest_neighbours():
    rng = np.random.default_rng(0)
    points = l2_normalize(rng.standard_normal((3000, 24)))
    queries = l2_normalize(rng.standard_normal((200, 24)))
    graph, node_ids = Graph.build(points, degree=12, beam=32, merge_cosine=2)
    assert np.array_equal(node_ids, np.arange(3000)) and [
        len(layer) for layer in graph.layers
    ] == [3000, 250, 21, 2]
    approximate = graph.search(queries, 64)[0][:, :10]
    exact = np.argsort(-queries @ points.T)[:, :10]
    assert (
        np.mean(
            [len(set(left) & set(right)) for left, right in zip(approximate, exact)]
        )
        >= 9.5
    )


def test_beam_widens_until_min_recall_is_met(tmp_path):
    low_recall_settings = IndexSettings(degree=3, build_beam=4, first_beam=1)
    shard = Shard(
        write_vector_shard(
            tmp_path / "shard",
            np.random.default_rng(0).standard_normal((1500, 48)),
            low_recall_settings,
        )
    )
    search = RangeSearch(shard, shard.balls, math.acos(0.95), low_recall_settings)
    assert search.beam > 16 and search.recall >= low_recall_settings.min_recall


def test_counts_large_near_duplicate_cluster_without_enumerating_pairs(tmp_path):
    rng = np.random.default_rng(0)
    uri = write_vector_shard(
        tmp_path / "shard",
        rng.standard_normal(16) + 0.003 * rng.standard_normal((50_000, 16)),
    )
    links, _ = link_shards(uri, uri, 0.95, IndexSettings())
    assert len(Shard(uri).sizes) == 1
    assert (
        links["n_links"].to_pylist() == [49_999] * 50_000
        and len(links["root"].unique()) == 1
    )


def test_synthetic_clusters_match_brute_force(spark_at_scale):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1200, 32)))
    chain = [base[0]]
    for _ in range(6):
        chain.append(sample_vectors_at_cosine(rng, chain[-1], 0.96))
    clusters = [
        sample_vectors_at_cosine(rng, base[[i] * 150], cosine)
        for i, cosine in [(1, 0.9999), (2, 0.975), (2, 0.993)]
    ]
    near_threshold = [
        sample_vectors_at_cosine(rng, base[10:60], 0.95 + 1e-9),
        sample_vectors_at_cosine(rng, base[60:110], 0.95 - 1e-9),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                chain,
                *clusters,
                *near_threshold,
                base[[1] * 700],
                5 * base[200:220],
            ]
        )
    )
    embeddings_df = embeddings(spark_at_scale, list(enumerate(vectors.tolist())))
    actual = link_vectors(
        embeddings_df, settings=IndexSettings(shard_components=15_000)
    ).collect()
    assert sorted(row[:4] for row in actual) == reference_vector_dedup(vectors)
    assert (
        actual[0].audit_recall >= IndexSettings.min_recall
        and actual[0].widest_beam >= IndexSettings.first_beam
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(2 * invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
        (None, [2.0, 2.0]),
    ]
    rows += [
        (22, [1.0, 1.0, 0.0]),
        (23, [3.0]),
        (24, [4.0]),
        (25, [-4.0]),
        (26, [1.0, -1.0]),
        (26, [1.0, -1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 25)]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    expected += [(26, 1, 26, True)] * 2
    actual = link_vectors(embeddings(spark, rows)).collect()
    assert sorted((row[:4] for row in actual), key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert link_vectors(embeddings(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        link_vectors(embeddings(spark, []), threshold=1.5)


def test_embedding_duplicates_match_reference_on_sample_data(spark, data_root):
    rows = sorted(read_table(spark, f"{data_root}/sf0.001", "embeddings").collect())
    expected = reference_vector_dedup(np.array([row.embedding for row in rows]))
    assert (
        sorted(
            row[:4]
            for row in embedding_duplicates(spark, f"{data_root}/sf0.001").collect()
        )
        == expected
    )
