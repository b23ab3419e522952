"""Test ranked search against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playledger.llm.postings import build_index, append_to_index, read_index
from playledger.llm.queries import benchmark_matches
from playledger.llm.search import RankingSettings, search
from playledger.llm.top_scores import Cursor, Postings, top_k_documents
from playledger.plain_sql import build_script
from tests.builders import values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, generate_text


def terms(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def reference_search_results(docs, queries, ranking):
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)

    def score_term(counts, term):
        length_norm = (
            100
            - ranking.b_percent
            + ranking.b_percent * counts.total() * n_docs // total_terms
        )
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        return idf * (
            10**9
            * counts[term]
            // (1000 * counts[term] + ranking.k1_tenths * length_norm)
        )

    for item_id, text in set(queries):
        scores = [
            (
                sum(score_term(counts, term) for term in terms(text) if term in counts),
                doc_id,
            )
            for doc_id, counts in doc_term_counts
        ]
        scores.sort(key=lambda hit: (-hit[0], math.inf if hit[1] is None else hit[1]))
        yield from (
            (item_id, i + 1, doc_id, score)
            for i, (score, doc_id) in enumerate(scores[: ranking.results])
            if score > 0
        )


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def corpus():
    rng = random.Random(2)
    texts = (
        [generate_text(seed, rng.randint(1, 120)) for seed in range(250)]
        + EDGE_CASE_TEXTS
        + ["Tied, TIED: É é-x_y"] * 30
    )
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *docs,
        docs[0],
        (None, "tied tied É é x y"),
        (None, texts[1]),
        (7000, generate_text(-1, 50_000)),
    ]


QUERIES = [
    *((n, generate_text(n, 3 * n)) for n in range(1, 15)),
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[(200, "tied É tied")] * 2,
    (200, "ka"),
    (None, "lo mi"),
    (201, "unheard"),
]


@pytest.mark.parametrize(
    ("shard_bytes", "ranking"),
    [
        (1 << 24, RankingSettings()),
        (
            9000,
            RankingSettings(results=40, k1_tenths=12, b_percent=100, block_terms=50),
        ),
    ],
    ids=["usual", "many shards and blocks"],
)
def test_search_matches_brute_force(either_spark, shard_bytes, ranking):
    index = build_index(documents(either_spark, corpus()), shard_bytes=shard_bytes)
    actual = values(search(index, items(either_spark, QUERIES), ranking))
    assert len(actual) > 150 and Counter(actual) == Counter(
        reference_search_results(corpus(), QUERIES, ranking)
    )


def test_rebuild_overwrites_stored_index(spark, tmp_path):
    for docs in (
        [(1, "old pear"), (2, "old plum")],
        [(3, "new pear"), (4, "new plum")],
    ):
        build_index(documents(spark, docs), str(tmp_path))
    assert values(
        search(read_index(spark, str(tmp_path)), items(spark, [(0, "old pear")])),
        "doc_id",
    ) == [3]


def test_incrementally_loaded_index_matches_brute_force(spark, tmp_path):
    index_dir = str(tmp_path)
    loads = [documents(spark, corpus()[offset::3]) for offset in range(3)]
    with pytest.raises(FileNotFoundError):
        append_to_index(loads[0], index_dir, "too-early")
    build_index(documents(spark, []), index_dir)
    append_to_index(loads[2], index_dir, "monday")
    initial_files = set(build_index(loads[0], index_dir, shard_bytes=2000).inputFiles())
    for load_id, load in (
        ("monday", loads[1]),
        ("idle", loads[1].limit(0)),
        ("friday", loads[2]),
        ("monday", loads[1]),
    ):
        index = append_to_index(load, index_dir, load_id, shard_bytes=2000)
    assert initial_files < set(index.inputFiles())
    assert Counter(values(search(index, items(spark, QUERIES)))) == Counter(
        reference_search_results(corpus(), QUERIES, RankingSettings())
    )


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark):
    index = build_index(spark.range(600).selectExpr("id as doc_id", "'same' as text"))
    assert search(index, items(spark, [(0, "same")])).collect() == []


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(0, "a")]), ([(1, None), (2, "!")], [(0, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_query_set_returns_no_rows(spark, docs, queries):
    assert (
        search(build_index(documents(spark, docs)), items(spark, queries)).collect()
        == []
    )


def make_postings(scores):
    doc_indices = sorted(scores)
    return Postings(
        np.array(doc_indices, np.int32),
        np.array([scores[n] for n in doc_indices]),
        max(scores.values()),
    )


@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.integers(0, 29), st.integers(0, 5), min_size=1),
            st.integers(1, 3),
        )
    ),
    st.integers(1, 6),
    st.sampled_from([0, 0.1, 0.3, 1]),
)
def test_top_k_is_exact_for_any_short_list_threshold(
    posting_lists, k, short_list_fraction
):
    total_scores = sum(
        (
            Counter({n: s * query_freq for n, s in scores.items()})
            for scores, query_freq in posting_lists
        ),
        Counter(),
    )
    expected = sorted(total_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    query = [
        (make_postings(scores), query_freq) for scores, query_freq in posting_lists
    ]
    assert top_k_documents(query, 30, k, short_list_fraction) == expected


def test_top_k_skips_most_entries_in_long_posting_lists(monkeypatch):
    visited, original_take = [], Cursor.take
    monkeypatch.setattr(
        Cursor,
        "take",
        lambda cursor, document: visited.append(document)
        or original_take(cursor, document),
    )
    common = make_postings({n: 1 + n % 7 for n in range(10_000)})
    rare = make_postings({500 * n: 100 + n for n in range(20)})
    assert [
        document
        for document, _ in top_k_documents([(common, 1), (rare, 1)], 10_000, 2, 0.1)
    ] == [9000, 8000]
    assert len(visited) < 40


def test_query_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    actual = benchmark_matches(spark, data_dir)
    assert_matches_sql(
        actual, build_script("benchmark_matches"), data_dir, ["documents", "benchmark"]
    )
