"""Detect and redact credentials.

All rules are compiled into one automaton, which makes a single pass over the bytes and marks the start
positions of each rule's matches. Full matches are extracted only from those positions. Scan time is therefore
independent of the number of rules, and no input can cause backtracking. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import lengths_to_offsets, strings_to_list
from playledger.llm.automata import SEPARATOR, compile_matcher, compile_reverse_matcher
from playledger.llm.tasks import apply_text_kernel


class SecretRule(NamedTuple):
    """A rule that matches the prefix pattern ``lead``, the ``secret`` pattern and the literal suffix ``tail``.

    The secret starts after the longest match of ``lead``, and is dropped if shorter than ``min_length`` bytes.
    Prefer ``min_length`` to counted repetition, because the counts of different rules multiply the automaton's states.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""
    tail: str = ""

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.secret}){re.escape(self.tail)}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The documented formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[sr]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 16, r"(?i:authorization: *bearer) +"),
    SecretRule("url_password", r"[^\s:/@]+", 3, r"://[^\s:/@]+:", "@"),
    # The lines of a key may be indented, as in YAML, or have escaped newlines, as in JSON.
    SecretRule(
        "private_key",
        r"((\r?\n|(\\r)?\\n)[ \t]*[A-Za-z0-9+/=]+)+",
        32,
        r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of structs with ``kind``, ``start``, ``secret_start`` and ``end``.

    Each rule yields non-overlapping leftmost-longest matches; a match dropped as too short still consumes
    its text. Spans of different rules may overlap. Positions are zero-based code point offsets, and ``end``
    is exclusive. Spans are ordered by start and then by rule. A null or empty text has no spans.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    spans_type = "array<struct<kind:string, start:long, secret_start:long, end:long>>"
    spans = apply_text_kernel(
        lambda texts: scanner.value.spans(texts), "text", spans_type
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, in ``text`` with ``placeholder``, keeping all rows and columns.

    The prefix (``lead``) and suffix (``tail``) of a match are preserved. Null texts stay null.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    redacted = apply_text_kernel(
        lambda texts: scanner.value.redacted(texts, placeholder), "text", "string"
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


class SecretScanner:
    """Compiled rules. Each automaton has at most ``automata.MAX_STATES`` states, which bounds the broadcast size."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._start_finder = compile_reverse_matcher([rule.pattern for rule in rules])
        if self._start_finder.accepts[self._start_finder.start]:
            raise ValueError("a rule must not match the empty text")
        self._matchers = [
            (compile_matcher([rule.pattern]), compile_matcher([rule.lead]))
            for rule in rules
        ]

    def spans(self, texts: pa.Array) -> pa.ListArray:
        data, offsets, matches = self._scan(texts)
        # Convert byte offsets to code point offsets by subtracting the number of preceding UTF-8 continuation bytes.
        continuation_positions = np.flatnonzero(
            np.frombuffer(data, np.uint8) >> 6 == 0b10
        )
        text_byte_starts = offsets[
            np.searchsorted(offsets, matches["start"], "right") - 1
        ]
        text_char_starts = text_byte_starts - np.searchsorted(
            continuation_positions, text_byte_starts
        )
        fields = {
            "kind": pa.array([rule.kind for rule in self._rules], pa.string()).take(
                matches["rule"].copy()
            )
        }
        for name in ("start", "secret_start", "end"):
            fields[name] = pa.array(
                matches[name]
                - np.searchsorted(continuation_positions, matches[name])
                - text_char_starts
            )
        spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(matches["start"], offsets), spans
        )

    def redacted(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Return each text with its secrets replaced, or null if it contains no secrets."""
        data, offsets, matches = self._scan(texts)
        match_offsets = np.searchsorted(matches["start"], offsets)
        results = [None] * len(texts)
        for row in np.flatnonzero(np.diff(match_offsets)):
            segments, position = [], offsets[row]
            for start, end in sorted(
                matches[["secret_start", "end"]][
                    match_offsets[row] : match_offsets[row + 1]
                ].tolist()
            ):
                if start >= position:
                    segments.append(data[position:start])
                position = max(position, end)
            segments.append(data[position : offsets[row + 1] - len(SEPARATOR)])
            results[row] = placeholder.encode().join(segments).decode(errors="replace")
        return pa.array(results, pa.string())

    def _scan(self, texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Concatenate the texts into one byte buffer, and return the buffer, the text offsets and the sorted matches."""
        encoded = strings_to_list(texts.cast(pa.large_binary()))
        data = SEPARATOR.join(encoded)
        match_dtype = [
            (name, np.int64) for name in ("start", "rule", "secret_start", "end")
        ]
        matches = np.array(sorted(self._matches(data)), match_dtype)
        return (
            data,
            lengths_to_offsets([len(text) + len(SEPARATOR) for text in encoded]),
            matches,
        )

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        accepts = self._start_finder.accepts
        states = self._start_finder.trace(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((accepts != 0)[states])
        rule_masks = accepts[states[candidate_starts]]
        for rule_index, (rule, (full_matcher, lead_matcher)) in enumerate(
            zip(self._rules, self._matchers)
        ):
            starts = candidate_starts[rule_masks >> rule_index & 1 == 1]
            end = 0
            while (next_index := np.searchsorted(starts, end)) < len(starts):
                start = int(starts[next_index])
                end = full_matcher.longest(data, start, len(data))
                secret_start = lead_matcher.longest(data, start, end)
                secret_end = end - len(rule.tail.encode())
                if secret_end - secret_start >= rule.min_length:
                    yield start, rule_index, secret_start, secret_end
