"""Test the quality rules against a pure Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from playledger.llm import quality_rules
from playledger.llm.quality_rules import (
    QualityThresholds,
    clean_documents,
    extract_host,
    judge_documents,
)
from playledger.llm.queries import cleaned_documents, quality_verdicts
from playledger.plain_sql import build_script
from playledger.sources.folders import materialize
from tests.builders import values
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def words_of(text):
    return re.findall("[^ \t-\r]+", text)


def normalize_line(line):
    return re.sub("[0-9]+", "0", " ".join(words_of(line)).lower())


def reference_quality_results(rows, limits):
    docs_by_line = defaultdict(set)
    host_doc_counts = Counter(host for _, _, _, host in set(rows))
    for doc_id, text, _, host in rows:
        for line in filter(words_of, (text or "").split("\n")):
            docs_by_line[host, normalize_line(line)].add((doc_id, text))

    def is_boilerplate(host, line):
        count = len(docs_by_line[host, normalize_line(line)])
        exceeds_host_share = (
            count >= limits.min_documents
            and 100 * count > limits.max_host_percent * host_doc_counts[host]
        )
        return count > limits.max_documents or exceeds_host_share

    for doc_id, text, _, host in rows:
        words, lines = words_of(text or ""), (text or "").split("\n")
        ngrams = list(zip(*(words[offset:] for offset in range(8))))
        ngram_counts, nonblank_lines = Counter(ngrams), list(filter(words_of, lines))
        n_repeated_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        )
        failed = len(
            words
        ) < limits.min_words or 100 * n_repeated_words > limits.max_repeat_percent * len(
            words
        )
        removed_lines = [
            line_index
            for line_index, line in enumerate(lines)
            if is_boilerplate(host, line)
        ]
        n_removed_words = sum(
            len(words_of(lines[line_index])) for line_index in removed_lines
        )
        failed_after_cleaning = len(
            words
        ) - n_removed_words < limits.min_words or 100 * n_removed_words > limits.max_removed_percent * len(
            words
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        counts = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(nonblank_lines) - len(set(nonblank_lines)),
            n_repeated_words,
        )
        yield doc_id, *counts, failed, removed_lines, len(
            words
        ) - n_removed_words, not failed and not failed_after_cleaning


def corpus():
    rng = random.Random(5)
    shared_lines = [
        "Home | About",
        " home\t|  ABOUT\r",
        "Page 1 of 20",
        "page 7 of 300",
        "",
        " \x0b",
        "<b>#$%&*</b>",
    ]
    shared_lines += [generate_text(seed, 3 * seed) for seed in range(1, 12)]

    def make_text(seed):
        unique_lines = [
            generate_text(f"{seed} {n}", rng.randint(1, 30))
            for n in range(rng.randint(0, 4))
        ]
        lines = unique_lines + rng.choices(shared_lines, k=rng.randint(0, 4))
        return "\n".join(rng.sample(lines, len(lines)))

    repetitive_texts = [" ".join(rng.choices("ab", k=size)) for size in range(6, 40)]
    texts = [
        *map(make_text, range(160)),
        *repetitive_texts,
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        generate_text(0, 40_000) + "\nend\n" * 5000,
    ]
    rows = [
        (n, text, None, rng.choice(["big", "big", "big", "other", None]))
        for n, text in enumerate(texts)
    ]
    small_host_rows = [
        (None, f"{generate_text(-n, 25)}\nour footer", None, "small")
        for n in range(20, 23)
    ]
    return [
        *rows,
        *small_host_rows,
        *[rows[3]] * 20,
        (0, generate_text(99, 30), None, "big"),
    ]


@pytest.mark.parametrize(
    "limits",
    [
        QualityThresholds(),
        QualityThresholds(min_words=5, max_documents=1, max_removed_percent=20),
    ],
)
def test_quality_results_match_reference(either_spark, limits):
    actual = values(judge_documents(documents(either_spark, corpus()), limits))
    assert sorted(actual, key=repr) == sorted(
        reference_quality_results(corpus(), limits), key=repr
    )
    assert {(row[6], row[9]) for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_cleaning_removes_boilerplate_and_preserves_columns(spark):
    docs, expected = documents(spark, corpus()), []
    for (doc_id, text, _, host), (*_, removed_lines, _, is_kept) in zip(
        corpus(), reference_quality_results(corpus(), QualityThresholds())
    ):
        if is_kept:
            lines = [
                line
                for n, line in enumerate(text.split("\n"))
                if n not in removed_lines
            ]
            expected.append((doc_id, "\n".join(lines), host))
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert Counter(values(cleaned, "doc_id", "text", "source")) == Counter(expected)


def test_line_frequency_is_counted_per_host(spark):
    footer = "All rights reserved"
    rows = [
        (n, f"{generate_text(n, 30)}\n{footer}", None, f"https://WWW.a.example/{n}")
        for n in range(11)
    ]
    rows += [(11, f"{generate_text(11, 18)}\n{footer}", None, "http://a.example:80/")]
    docs = documents(spark, [*rows, (12, rows[0][1], None, "http://b.example")])
    results = values(
        judge_documents(docs, host=extract_host("source")),
        "doc_id",
        "removed_lines",
        "kept",
    )
    assert results[10:] == [(10, [1], True), (11, [1], False), (12, [], True)]


def test_empty_input_returns_no_rows(spark):
    assert (
        judge_documents(documents(spark, [])).collect()
        == clean_documents(documents(spark, [])).collect()
        == []
    )


def test_query_matches_sql_and_uses_no_python_udfs(spark, data_root, monkeypatch):
    plans, data_dir = [], f"{data_root}/sf0.01"

    def record_plan_and_materialize(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(quality_rules, "materialize", record_plan_and_materialize)
    results = quality_verdicts(spark, data_dir)
    assert_matches_sql(
        results, build_script("quality_verdicts"), data_dir, ["documents"]
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join([*plans, get_physical_plan(results)])
    )
    assert (
        sum("text:string" in plan for plan in [*plans, get_physical_plan(results)]) == 1
    )


def test_cleaned_documents_match_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    cleaned = cleaned_documents(spark, data_dir)
    assert_matches_sql(
        cleaned, build_script("cleaned_documents"), data_dir, ["documents"]
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(cleaned))
