"""Quality rules: drop texts that are too short or repeat themselves, and lines that a host repeats across documents.

Menus, footers and notices show by recurring in many documents of one host. Those lines are removed, and a
document that loses too much by it is rejected. The texts are read once to reach a verdict, and from there
on only hashes and counts travel. Everything here is made of built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName
from playledger.llm.rows import row_key
from playledger.llm.tasks import sanitize_text
from playledger.llm.text_measures import (
    split_lines,
    text_metric_columns,
    evaluate_once,
    split_words_by_line,
)
from playledger.operators.joins import join_lookup
from playledger.sources.folders import materialize


@dataclass(frozen=True)
class QualityThresholds:
    """What a document and its lines must meet."""

    # A text needs this many words, before and after cleaning, and may have this share in repeated windows.
    min_words: int = 20
    max_repeat_percent: int = 30
    # A line goes if more documents of its host have it than this.
    max_documents: int = 10
    # On a small host it also goes if it is in over this share of the documents, and in at least this many.
    max_host_percent: int = 50
    min_documents: int = 3
    # A document is depleted if it loses more than this share of its words.
    max_removed_percent: int = 50


def judge_documents(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: ColumnOrName = "source",
) -> DataFrame:
    """For each row, ``doc_id``, the measures of its text, the lines to remove and the verdict.

    The measures are ``n_words``, their code points in ``word_chars``, ``n_symbols``, ``n_dup_lines`` that have
    a word and equal an earlier one, and ``n_repeat_words`` in runs of eight that occur twice or more.
    ``base_failed`` says that the text is too short or repeats itself too much. ``removed_lines`` lists the
    numbers, from 0, of the lines that are too frequent on the ``host``, which leave ``n_words_left``.
    ``kept`` is true unless the text has failed or is depleted.

    Lines are compared in lower case, with every number as 0 and without regard to white space, by a 64-bit hash.
    Lines without a word always stay. Null and empty texts fail, and all null hosts are one host. Rows equal in
    id, host and text count as one document and share their verdict, but copies under other ids count apart.
    To keep one of many copies, deduplicate first.
    """
    return _evaluate_rules(docs, limits, host).selectExpr(
        "key.doc_id", "* except (key)"
    )


def clean_documents(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: ColumnOrName = "source",
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns, and ``text`` without its frequent lines."""
    kept = (
        _evaluate_rules(docs, limits, host)
        .filter("kept")
        .select("key", "removed_lines")
        .distinct()
    )
    keyed = docs.select(row_key(host, "text").alias("key"), F.struct("*").alias("row"))

    def remaining(lines: Column) -> Column:
        numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.concat_ws("\n", F.transform(numbers, lambda number: lines[number]))

    text = F.col("row.text")
    cleaned = F.when(F.size("removed_lines") == 0, text).otherwise(
        evaluate_once(split_lines(sanitize_text(text)), remaining)
    )
    return (
        keyed.join(kept, "key")
        .select(F.col("row").withField("text", cleaned).alias("row"))
        .select("row.*")
    )


def extract_host(url: ColumnOrName) -> Column:
    """The host of a URL in lower case and without ``www.``; null if there is none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _evaluate_rules(
    docs: DataFrame, limits: QualityThresholds, host: ColumnOrName
) -> DataFrame:
    described = _compute_document_stats(docs, host)
    documents = described.select(
        "key", "host", "line_hashes", "line_words"
    ).dropDuplicates(["key"])
    lines = described.select(
        "key", F.posexplode("line_hashes").alias("number", "line")
    ).dropna(subset="line")
    removed = (
        join_lookup(
            lines,
            _find_frequent_lines(documents, limits),
            "line",
            "inner",
            spread_by="key",
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("number")).alias("frequent"))
    )

    n_words = F.col("n_words")
    left = F.col("n_words_left")
    removed_lines = F.coalesce("frequent", F.array().cast("array<int>"))
    words_left = F.aggregate(
        removed_lines, n_words, lambda rest, number: rest - F.col("line_words")[number]
    )
    failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    depleted = (left < limits.min_words) | (
        100 * (n_words - left) > limits.max_removed_percent * n_words
    )
    return (
        described.join(removed, "key", "left")
        .withColumns(
            {
                "base_failed": failed,
                "removed_lines": removed_lines,
                "n_words_left": words_left,
            }
        )
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
        .drop("host", "line_hashes", "line_words", "frequent")
    )


def _compute_document_stats(docs: DataFrame, host: ColumnOrName) -> DataFrame:
    """Each row's key, host and measures, and the hash and number of words of each of its lines, as stored."""
    keyed = docs.select(
        row_key(host, "text").alias("key"),
        F.xxhash64(host).alias("host"),
        sanitize_text().alias("text"),
    )

    def line_hash(words: Column) -> Column:
        normalized = F.regexp_replace(F.lower(F.concat_ws(" ", words)), "[0-9]+", "0")
        return F.when(F.size(words) > 0, F.xxhash64("host", normalized))

    def describe(lines: Column) -> Column:
        by_line = F.transform(lines, line_hash).alias("line_hashes"), F.transform(
            lines, F.size
        ).alias("line_words")
        return evaluate_once(
            F.flatten(lines),
            lambda words: F.struct(
                *text_metric_columns(F.col("text"), words), *by_line
            ),
        )

    description = F.inline(
        F.transform(F.array(split_words_by_line(F.col("text"))), describe)
    )
    return materialize(keyed.select("key", "host", description), "described-texts")


def _find_frequent_lines(documents: DataFrame, limits: QualityThresholds) -> DataFrame:
    """The hash of each ``line`` that is above a limit. Counting starts before the shuffle, so no line is hot.

    Every document also counts towards a null line, whose count is thus the size of its host.
    """
    own_lines = F.array_union("line_hashes", F.array(F.lit(None).cast("long")))
    counts = (
        documents.select("host", F.explode(own_lines).alias("line"))
        .groupBy("host", "line")
        .count()
    )
    count = F.col("count")
    shared = materialize(
        counts.filter(count >= min(limits.min_documents, limits.max_documents + 1)),
        "shared-lines",
    )
    sizes = materialize(
        shared.filter("line is null").select("host", count.alias("size")), "host-sizes"
    )
    is_frequent = (count > limits.max_documents) | (
        100 * count > limits.max_host_percent * F.col("size")
    )
    sized = join_lookup(
        shared.dropna(subset="line"), sizes, "host", "inner", spread_by="line"
    )
    return materialize(sized.filter(is_frequent).select("line"), "frequent-lines")
