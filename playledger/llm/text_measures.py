"""Counts that describe one text, made of built-in functions alone."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are rare in prose and common in markup, code and spam.
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

_WHITESPACE_CHARS = " \t\v\f\r"


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time even where a lambda refers to it."""
    return F.transform(F.array(value), use)[0]


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def split_words_by_line(text: Column) -> Column:
    """An array of words for each line. Words are split at ASCII white space."""
    spaced = _replace_chars(text, _WHITESPACE_CHARS.strip(" "), " ")
    return F.transform(
        split_lines(spaced), lambda line: F.array_remove(F.split(line, " "), "")
    )


def text_metric_columns(text: Column, words: Column) -> list[Column]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text with these words."""
    lines = F.filter(
        split_lines(text), lambda line: F.rlike(line, F.lit(f"[^{_WHITESPACE_CHARS}]"))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": evaluate_once(lines, _repeats),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    return [count.cast("long").alias(name) for name, count in counts.items()]


def _count_words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW_WORDS`` that the text has more than once.

    In most texts all windows hash differently, which proves that none repeats. Only the others have their
    windows spelled out and sorted, so that equal ones become neighbours.
    """
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)

    def hashed_windows(hashes: Column) -> Column:
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, WINDOW_WORDS))
        )

    def spelled(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window.words.isin(
                F.get(ordered, place - 1).words, F.get(ordered, place + 1).words
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(found: Column) -> Column:
        own_words = F.transform(
            found,
            lambda at, place: F.least(
                F.get(found, place + 1) - at, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(own_words, F.lit(0), lambda total, more: total + more)

    window_hashes = evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), hashed_windows
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(evaluate_once(window_hashes, _repeats) == 0, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(
                    F.sort_array(F.transform(starts, spelled)), repeated_starts
                ),
                covered,
            )
        )
    )


def _repeats(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _replace_chars(text: Column, characters: str, by: str) -> Column:
    return reduce(
        lambda value, character: F.replace(value, F.lit(character), F.lit(by)),
        characters,
        text,
    )
