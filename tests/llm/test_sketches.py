from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playledger.llm.queries import benchmark_containment, read_table
from playledger.llm.sketches import (
    containment,
    estimate_containment,
    fingerprint,
    fingerprint_to_hex,
    merge_sketches,
    estimate_jaccard,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

BOOK = generate_text(0, 100_000)
# 75% of the words in ESSAY are copied from BOOK.
ESSAY = " ".join([*BOOK.split()[5000:6500], generate_text(1, 500)])


def extract_shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def reference_sketch(text):
    """Return the shingle hashes in the lowest eighth of the signed 64-bit range.

    Spark hashes an array by using the running hash as the seed for each element.
    """

    def hash_shingle(shingle):
        word_hashes = (
            xxh64_intdigest(word.encode(), 42).to_bytes(8, "little") for word in shingle
        )
        return reduce(
            lambda seed, word_hash: xxh64_intdigest(word_hash, seed), word_hashes, 42
        )

    return {
        value - 2**64
        for value in map(hash_shingle, filter(None, extract_shingles(text or "")))
        if value >> 61 == 0b100
    }


def compare(spark, pairs, **settings):
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select(
        fingerprint("a", **settings).alias("a"), fingerprint("b", **settings).alias("b")
    )
    return df.select(
        estimate_jaccard("a", "b"), containment("a", "b"), F.size("b.hashes")
    ).collect()


def test_estimates_are_exact_without_sampling(spark):
    pairs = [
        (ESSAY, BOOK),
        ("a b c d e f", "A  b c\nd e g h"),
        ("a b", "a b c"),
        ("x " * 9, "x " * 5),
    ]
    shingle_sets = [(extract_shingles(a), extract_shingles(b)) for a, b in pairs]
    expected = [
        (len(a & b) / len(a | b), len(a & b) / len(a), len(b)) for a, b in shingle_sets
    ]
    assert compare(spark, pairs, fraction=1) == expected


def test_containment_detects_short_text_in_much_longer_text(spark):
    ((jaccard, containment_score, n_book_hashes),) = compare(spark, [(ESSAY, BOOK)])
    assert containment_score == pytest.approx(0.75, abs=0.08) and jaccard < 0.03
    assert n_book_hashes == pytest.approx(len(extract_shingles(BOOK)) / 8, rel=0.05)


def test_empty_sketches_match_only_when_words_are_equal(spark):
    pairs = [(None, ""), (" ", None), ("one", "ONE "), ("one", "two"), (None, "one")]
    assert compare(spark, pairs, fraction=1e-12) == [(1, 1, 0)] * 3 + [(0, 0, 0)] * 2


def test_edge_case_texts_have_valid_hex_fingerprints(spark):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    actual = dict(docs.select("doc_id", fingerprint_to_hex(fingerprint())).collect())
    assert all(
        len(bytes.fromhex(hex_string)) % 8 == 0 for hex_string in actual.values()
    )
    assert (
        actual[0] == actual[1] == actual[2]
        and len(set(actual.values())) == len(EDGE_CASE_TEXTS) - 2
    )


def test_merged_sketch_of_overlapping_chunks_matches_full_text_sketch(spark_at_scale):
    words = BOOK.split()[:20_000]
    chunks = documents(
        spark_at_scale,
        [
            (start, " ".join(words[start : start + 1004]))
            for start in range(0, len(words), 1000)
        ],
    )
    merged = merge_sketches(chunks, fingerprint(), "source")
    full_text_hashes = (
        documents(spark_at_scale, [(0, " ".join(words))])
        .select(fingerprint().hashes)
        .first()[0]
    )
    assert sorted(row.hash for row in merged.collect()) == full_text_hashes

    docs = documents(
        spark_at_scale,
        [(1, ESSAY), (1, ESSAY), (None, generate_text(2, 400)), (3, None)],
    )
    actual = {
        row.doc_id: row.containment
        for row in estimate_containment(docs, merged).collect()
    }
    assert actual == {1: pytest.approx(0.75, abs=0.08), None: 0, 3: 0}


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    assert (
        estimate_containment(
            empty_docs, merge_sketches(empty_docs, fingerprint())
        ).collect()
        == []
    )


def test_sample_sketches_and_containment_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sketch_rows = (
        read_table(spark, data_dir).select("text", fingerprint().hashes).collect()
    )
    assert all(hashes == sorted(reference_sketch(text)) for text, hashes in sketch_rows)
    corpus_hashes = {value for _, hashes in sketch_rows for value in hashes}
    items = [
        (item_id, reference_sketch(text))
        for item_id, text in read_table(spark, data_dir, "benchmark").collect()
    ]
    expected = sorted(
        (
            item_id,
            len(item_hashes),
            len(item_hashes & corpus_hashes) / max(len(item_hashes), 1),
        )
        for item_id, item_hashes in items
    )
    assert sorted(benchmark_containment(spark, data_dir).collect()) == expected
