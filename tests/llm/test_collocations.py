"""Tests for collocation mining and stripe aggregation against a brute-force reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playledger.llm import collocations
from playledger.llm.collocations import (
    CollocationSettings,
    mine_collocations,
    top_collocations,
)
from playledger.llm.queries import phrase_collocations
from playledger.llm.stripes import WORD_SEPARATORS, PHRASE_DELIMITERS, merged_stripes
from playledger.llm.words import split_words
from playledger.plain_sql import build_script
from tests.builders import values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents


def pieces(text):
    return [
        re.findall("[^ \t]+", segment)
        for segment in re.split("[.,;:!?\n-\r]", ascii_lower(text))
    ]


def reference_collocations(rows, settings):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for words in pieces(text):
            for size in range(1, settings.max_words + 1):
                counts[lang or "und"].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        candidates = {
            " ".join(words): words
            for words in f
            if len(words) > 1 and f[words] >= settings.min_count
        }
        for phrase, words in candidates.items():
            superphrase_counts = [
                f[ngram]
                for text, ngram in candidates.items()
                if text != phrase and f" {phrase} " in f" {text} "
            ]
            if all(
                100 * count < settings.subsumed_percent * f[words]
                for count in superphrase_counts
            ):
                score, k = min(
                    (1000 * f[words] * n // (f[words[:k]] * f[words[k:]]), k)
                    for k in range(1, len(words))
                )
                yield lang, phrase, f[words], f[words[:k]], f[words[k:]], n, score


def corpus():
    rng = random.Random(3)
    fragments = [
        "a",
        "B",
        "c",
        "É",
        "é",
        "New York",
        "new york city hall clerk office",
        "a a a",
        "\x00",
        "\U0001f3b2 ￮",
    ]
    separators = [" "] * 8 + ["\t", "  ", ". ", ",", "\n", "\x0b", "\xa0"]
    sizes = (rng.randint(1, 40) for _ in range(150))
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(size))
        for size in sizes
    ]
    rows = [
        (n, text, rng.choice(["en", "en", "de", None, "und"]))
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    return [*rows, *rows[:10], (None, "so long " * 30_000, "en")]


@pytest.mark.parametrize(
    "mining",
    [
        CollocationSettings(min_count=5),
        CollocationSettings(
            max_words=3, min_count=1, subsumed_percent=60, batch_bytes=2000
        ),
        CollocationSettings(min_count=8, filter_bytes=8),
    ],
    ids=["usual", "everything in small batches", "a full filter"],
)
def test_collocations_match_reference(spark_at_scale, mining):
    actual = values(mine_collocations(documents(spark_at_scale, corpus()), mining))
    assert len(actual) > 50 and actual == sorted(
        reference_collocations(corpus(), mining)
    )


def test_ranks_by_score_count_and_byte_order_per_language(spark):
    settings = CollocationSettings(max_words=3, min_count=2)
    ranked = defaultdict(list)
    for row in sorted(
        reference_collocations(corpus(), settings),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    ):
        ranked[row[0]].append((row[0], len(ranked[row[0]]) + 1, *row[1:]))
    expected = sorted(row for rows in ranked.values() for row in rows[:40])
    assert (
        values(top_collocations(documents(spark, corpus()), 40, settings)) == expected
    )


def test_hot_key_stripe_is_sharded_and_preserves_counts(spark):
    texts_df = spark.range(3000).selectExpr(
        "'en' as lang", "'the w' || (id % 1000) || ' x' || id as text"
    )
    stripes = (
        merged_stripes(texts_df, max_words=2, min_count=3)
        .filter("prefix = 'the'")
        .collect()
    )
    assert len(stripes) > 8 and max(len(shard.extensions) for shard in stripes) < 100
    assert sum(shard.total for shard in stripes) == 3000 and {
        shard.peak for shard in stripes
    } == {3}


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**14 + 7
    left_count = 3 * 10**14 + 1
    right_count = 7 * 10**14 + 3
    n = 9 * 10**17 + 11
    stripes_df = spark.createDataFrame(
        [
            ("en", "", n, right_count, []),
            ("en", "x", left_count, phrase_count, [("y", phrase_count)]),
            ("en", "y", right_count, None, []),
        ],
        "lang string, prefix string, total long, peak long, extensions array<struct<word string, count long>>",
    )
    monkeypatch.setattr(collocations, "merged_stripes", lambda *_: stripes_df)
    assert values(mine_collocations(documents(spark, [])), "score") == [
        1000 * phrase_count * n // (left_count * right_count)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, ".,;", "en")]]
)
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        top_collocations(
            documents(spark, rows), mining=CollocationSettings(min_count=1)
        ).collect()
        == []
    )


@given(st.lists(st.text("aB é.\n\t\x00")))
def test_split_words_matches_regex_tokenization(texts):
    words = split_words(
        pa.array(["skipped", *texts])[1:], WORD_SEPARATORS, PHRASE_DELIMITERS
    )
    expected = [
        (word, row, position == 0)
        for row, text in enumerate(texts)
        for segment in pieces(text)
        for position, word in enumerate(segment)
    ]
    assert (
        list(
            zip(
                words.vocabulary.take(words.numbers).to_pylist(),
                words.rows,
                words.opens,
            )
        )
        == expected
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result_df = phrase_collocations(spark, data_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, build_script("phrase_collocations"), data_dir, ["documents"]
    )
