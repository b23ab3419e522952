import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from playledger.llm.queries import read_table, simhash_duplicates
from playledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
)

ARTICLE = generate_text(1, 3000)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(1, len(words) - 3)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def is_within_hamming_distance(left, right, distance=4):
    return ((left ^ right) % 2**64).bit_count() <= distance


def reference_duplicate_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*map(fingerprints.get, pair))
        ),
    )
    return {doc_id: (fingerprints[doc_id], groups[doc_id]) for doc_id in texts}


def generate_fingerprint_clusters(distance):
    """Generate fingerprint chains with steps near the Hamming distance threshold, plus one dense cluster."""
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(value)
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([1, distance, distance + 1])
                )
            )
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(120)
    }
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "bucket_bits"), [(4, None), (4, 5), (3, 7), (1, 64), (0, 6), (5, 4)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, bucket_bits):
    fingerprints = generate_fingerprint_clusters(distance)[
        : 40 if bucket_bits == 64 else None
    ]
    fingerprints = sorted({*fingerprints, fingerprints[0] ^ 1})
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "value long"), distance, bucket_bits
    ).collect()
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert len(set(edges)) == len(edges) and all(
        is_within_hamming_distance(*edge, distance) for edge in edges
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_pairs
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [
        1 << first | 1 << second for first, second in combinations(range(60), 2)
    ]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "value long"), bucket_bits=6
    ).collect()
    assert len(set(find_connected_components(fingerprints, edges).values())) == 1
    assert len(edges) < 10 * len(fingerprints)


def test_edge_case_texts_match_brute_force(spark_at_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        ARTICLE,
        ARTICLE.upper(),
        f"{ARTICLE} more",
        generate_text(2, 40_000),
        "ONE",
        "a b c",
        "É",
        "é",
    ]
    texts = {100 - i: text for i, text in enumerate(texts)}
    actual = simhash_groups(documents(spark_at_scale, list(texts.items()))).collect()
    assert {
        doc_id: (fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    } == reference_duplicate_groups(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    duplicate_rows = [(doc_id, ARTICLE) for doc_id in range(10, 40)]
    edge_cases = [
        (None, ARTICLE),
        (None, "no id"),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (1, "same id"),
        (3, None),
    ]
    docs = documents(
        spark, [*duplicate_rows, (5, f"{ARTICLE} more"), *edge_cases, (4, "")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (5, f"{ARTICLE} more"),
        (None, "no id"),
        (1, "twice"),
        (1, "same id"),
        (3, None),
    ]
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, data_root):
    texts = dict(
        read_table(spark, f"{data_root}/sf0.001").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, (value, group) in reference_duplicate_groups(texts).items()
    ]
    assert sorted(
        map(tuple, simhash_duplicates(spark, f"{data_root}/sf0.001").collect())
    ) == sorted(expected)
