import hashlib
import json
import random
import re
import textwrap

import pyarrow as pa
import pytest

from playledger.llm.automata import compile_matcher, compile_reverse_matcher
from playledger.llm.queries import read_table, secret_report
from playledger.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
EXAMPLES = {
    "assign": 'API_KEY" : "not-a-real-one"',
    "access": ACCESS_KEY,
    "hex": "0123456789abcdef" * 2,
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "made-up-" * 3,
    "stripe": "sk_test_" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + ".unsigned",
    "bearer": "Authorization: Bearer " + "z" * 20,
    "url_password": "https://nobody:not-real@example.com/",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\n"
    + "MadeUp" * 8
    + "\nxx==\n-----END RSA PRIVATE KEY-----",
}


def reference_spans(text, rules=RULES):
    """Return the expected spans by matching each rule separately with Python's ``re`` module."""
    matches = [
        (match.start(), rule_index, rule.kind, *match.span("secret"))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?:{rule.lead})(?P<secret>{rule.secret}){rule.tail}", text or "", re.ASCII
        )
        if len(match["secret"].encode()) >= rule.min_length
    ]
    return [
        (kind, start, secret_start, end)
        for start, _, kind, secret_start, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def scan():
    scanner = SecretScanner(RULES)
    return lambda *texts: [
        [tuple(span.values()) for span in row]
        for row in scanner.spans(pa.array(texts)).to_pylist()
    ]


def test_automaton_is_minimal():
    assert len(compile_matcher(["(a|b)*abb"]).accepts) == 4 + 1
    assert len(compile_matcher(["a(ba)*|(ab)*a"]).accepts) == 2 + 1


@pytest.mark.parametrize(
    "pattern",
    ["a(b|cd)*e?", "[^a]{2,3}c", r"(?i)A\d+.", "(ab?)+c{2}", r"[^\sa-c]\W", "(a*|b)*c"],
)
def test_pattern_semantics_match_python_re(pattern):
    data = bytes(random.Random(0).choices(b"aabbccdeA1 \n", k=1500))
    matcher = compile_matcher([pattern])
    reverse_matcher = compile_reverse_matcher([pattern])
    regex = re.compile(pattern.encode())
    match_starts = reverse_matcher.accepts[reverse_matcher.trace(data[::-1])[::-1]]
    for start in range(len(data)):
        ends = [
            end
            for end in range(start, min(start + 40, len(data) + 1))
            if regex.fullmatch(data, start, end)
        ]
        assert (bool(match_starts[start]), matcher.longest(data, start, len(data))) == (
            bool(ends),
            max(ends, default=start),
        )


@pytest.mark.parametrize("pattern", [r"\bkey", "(?=a)b", r"(a)\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", pattern)])


def test_each_rule_detects_its_secret_type(scan):
    assert [[span[0] for span in spans] for spans in scan(*EXAMPLES.values())] == [
        [rule.kind] for rule in RULES
    ]


def test_redacts_keys_in_json_and_yaml_and_preserves_url_structure():
    key = EXAMPLES["private_key"]
    texts = [
        json.dumps({"key": key}),
        json.dumps(key.replace("\n", "\r\n")),
        "key: |\n" + textwrap.indent(key, "  "),
    ]
    *keys, url = (
        SecretScanner(RULES)
        .redacted(pa.array([*texts, EXAMPLES["url_password"]]), "#")
        .to_pylist()
    )
    assert all(
        "MadeUp" not in text and "xx==" not in text and "END RSA" in text
        for text in keys
    )
    assert url == "https://nobody:#@example.com/"


def test_spans_match_hand_computed_values(scan):
    assert scan("é🎲 Token = '" + "ab" * 12 + "'") == [
        [("assign", 3, 12, 36), ("hex", 12, 12, 36)]
    ]
    assert scan("secret=12345", "secret=123456", ACCESS_KEY[:-1], "f" * 23) == [
        [],
        [("assign", 0, 7, 13)],
        [],
        [],
    ]
    assert scan("token=token: long-enough") == [
        []
    ], "a dropped match still uses up its text"
    assert scan("password=", "belongs-to-the-next-text", "a" * 12, "a" * 12) == [
        [],
        [],
        [],
        [],
    ]


def test_random_fragments_match_reference(scan):
    rng = random.Random(0)
    fragments = [
        *EXAMPLES.values(),
        *"\"' =:=é\n@/",
        "token",
        "PassWD",
        "apikey",
        "AKIA",
        "ſecret",
        "abc123",
    ]
    fragments.append(" " * 700)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    assert scan(*texts) == [reference_spans(text) for text in texts]


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(0, 300_000)} token{' ' * 100_000}={'a' * 200_000}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, ACCESS_KEY),
        (50, ACCESS_KEY),
        (50, ACCESS_KEY),
        (51, long_text),
    ]
    actual = find_secrets(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert {doc_id: list(map(tuple, spans)) for doc_id, spans in actual} == {
        i: reference_spans(text) for i, text in rows
    }
    assert find_secrets(documents(spark, []), BASE_RULES).collect() == []


def test_redaction_changes_only_secrets(spark):
    expected_by_text = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"é token='{'ab' * 20}' and {ACCESS_KEY}!": "é token='[REDACTED]' and [REDACTED]!",
        f"{'a' * 24}apikey=long-enough": "[REDACTED]pikey=[REDACTED]",
    }
    docs = documents(spark, list(enumerate(expected_by_text)))
    redacted = redact_secrets(docs, BASE_RULES)
    assert redacted.columns == docs.columns
    assert [row.text for row in sorted(redacted.collect())] == list(
        expected_by_text.values()
    )


def test_sample_documents_match_reference(spark, data_root):
    patterns = {
        "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "()(AKIA[A-Z0-9]+)",
        "hex": "()([0-9a-f]+)",
    }
    texts = dict(
        read_table(spark, f"{data_root}/sf0.01").select("doc_id", "text").collect()
    )
    report = secret_report(spark, f"{data_root}/sf0.01").collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        matches = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, min_length) in enumerate(zip(patterns, (6, 20, 24)))
            for match in re.finditer(patterns[kind], texts[row.doc_id])
            if len(match[2]) >= min_length
        ]
        expected_spans = [span for *_, span in sorted(matches)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in patterns] == [
            sum(kind in span for span in expected_spans) for kind in patterns
        ]
        assert set(expected_spans) <= set(row.spans.split(","))
