"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.stripes import (
    BATCH_BYTES,
    BLOOM_FILTER_BYTES,
    explode_stripes,
    merged_stripes,
)
from playledger.llm.tasks import sanitize_text
from playledger.operators.joins import join_lookup
from playledger.operators.windows import top_per_key
from playledger.sources.folders import materialize

UNKNOWN_LANGUAGE = "und"
DEFAULT_TOP_PHRASES = 2000


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for mining phrases of two to ``max_words`` words that occur at least ``min_count`` times.

    A candidate is dropped if a longer one containing it accounts for at least ``subsumed_percent`` of its
    occurrences. ``batch_bytes`` and ``filter_bytes`` limit per-task memory and never affect the result.
    """

    max_words: int = 5
    min_count: int = 100
    subsumed_percent: int = 100
    batch_bytes: int = BATCH_BYTES
    filter_bytes: int = BLOOM_FILTER_BYTES

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("a phrase has at least two words and occurs at least once")


def mine_collocations(
    docs: DataFrame, mining: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return all collocations per language as ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Text is lowercased (ASCII only), split into segments at ``.,;:!?`` and line breaks, and tokenized on spaces
    and tabs. ``a`` is the phrase count within segments, including overlaps, and ``n`` is the language's total
    word count. For each two-way split of the phrase, ``l`` and ``r`` are the counts of the left and right parts
    and the score is ``floor(1000 * a * n / (l * r))``. The lowest-scoring split is used; ties go to the first.

    A null language becomes ``und``, null and empty texts contribute no words, and rows are not deduplicated.
    """
    texts = docs.select(
        F.make_valid_utf8(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))), sanitize_text()
    )
    stripes = merged_stripes(
        texts.toDF("lang", "text"),
        mining.max_words,
        mining.min_count,
        mining.batch_bytes,
        mining.filter_bytes,
    )
    return _score_candidates(_drop_subsumed(stripes, mining.subsumed_percent), stripes)


def top_collocations(
    docs: DataFrame,
    count: int = DEFAULT_TOP_PHRASES,
    mining: CollocationSettings = CollocationSettings(),
) -> DataFrame:
    """Return the top ``count`` collocations per language, with ``rank`` by score, frequency, then phrase bytes."""
    ranked = top_per_key(
        mine_collocations(docs, mining),
        ["lang"],
        [F.desc("score"), F.desc("a"), "phrase"],
        count,
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed(stripes: DataFrame, subsumed_percent: int) -> DataFrame:
    """Return the candidates that are not subsumed by a longer candidate.

    Only one-word extensions need checking, since longer ones cannot be more frequent. The maximum count of a
    right extension is the ``peak`` of the candidate's own stripe; left extensions come from the other stripes.
    """
    candidates = explode_stripes(stripes).withColumnRenamed("count", "a")
    suffix = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    extension_counts = stripes.selectExpr("lang", "prefix as phrase", "peak").union(
        candidates.select("lang", suffix, "a")
    )
    max_extension_counts = (
        extension_counts.dropna()
        .groupBy("lang", "phrase")
        .agg(F.max("peak").alias("peak"))
    )
    is_subsumed = F.coalesce(
        100 * F.col("peak") >= subsumed_percent * F.col("a"), F.lit(False)
    )
    return (
        candidates.join(max_extension_counts, ["lang", "phrase"], "left")
        .filter(~is_subsumed)
        .drop("peak")
    )


def _score_candidates(candidates: DataFrame, stripes: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split, using the totals of its parts and of the empty prefix."""
    phrase = F.col("phrase")
    n_words = F.size(F.split("phrase", " "))
    split_points = F.sequence(F.lit(1), n_words - 1)

    def split_phrase(split_at: Column) -> Column:
        return F.array(
            *(
                F.call_function("substring_index", phrase, F.lit(" "), end)
                for end in (split_at, split_at - n_words)
            )
        )

    parts = F.array_prepend(F.flatten(F.transform(split_points, split_phrase)), "")
    candidate_parts = candidates.select(
        "*", F.posexplode(parts).alias("place", "prefix")
    )
    join_key = F.struct("lang", "prefix").alias("part")
    candidate_parts = materialize(
        candidate_parts.select(join_key, "phrase", "a", "place"), "phrase-parts"
    )
    totals = materialize(
        stripes.groupBy(join_key).agg(F.sum("total").alias("total")), "phrase-totals"
    )
    with_totals = (
        join_lookup(candidate_parts, totals, "part", "inner", spread_by="phrase")
        .groupBy(F.col("part.lang").alias("lang"), "phrase", "a")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias(
                "totals"
            )
        )
    )

    def score_split(split_at: Column) -> Column:
        n, left, right = (
            F.col("totals")[index] for index in (0, 2 * split_at - 1, 2 * split_at)
        )
        score = F.call_function(
            "div",
            _to_decimal(F.col("a")) * _to_decimal(n) * 1000,
            _to_decimal(left) * _to_decimal(right),
        )
        return F.struct(
            score.alias("score"),
            split_at.alias("cut"),
            left.alias("l"),
            right.alias("r"),
            n.alias("n"),
        )

    scored = with_totals.withColumn(
        "weakest", F.array_min(F.transform(split_points, score_split))
    )
    return scored.select(
        "lang", "phrase", "a", *(f"weakest.{name}" for name in ("l", "r", "n", "score"))
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19,0)")
