"""Document fingerprints as threshold-scaled sketches, also known as FracMinHash (Irber et al., 2022).

A sketch keeps every shingle hash that falls in a fixed lowest fraction of the hash range. So it grows with
its text, and a shingle is either in the sketch of every text that has it or in none. That is why sketches
merge by plain union, and why the share of a short text that lies within a far longer one can be estimated,
which a sketch of fixed size cannot do. Everything here is made of built-in functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName, column
from playledger.llm.rows import row_key
from playledger.llm.tasks import sanitize_text
from playledger.operators.joins import join_lookup
from playledger.sources.folders import materialize

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def fingerprint(
    text: ColumnOrName = "text",
    shingle_words: int = SHINGLE_WORDS,
    fraction: float = SAMPLE_FRACTION,
) -> Column:
    """A struct of the sorted distinct ``hashes`` of the kept shingles, and a ``digest`` of all the words.

    Words are split at ASCII white space and lower-cased. A text with fewer than ``shingle_words`` is one
    shingle, and a null or empty text has none. The digest tells apart texts too short to keep any hash.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the fraction must be above 0 and at most 1, unlike {fraction}"
        )
    highest = int(fraction * 2**64) - 2**63 - 1

    def of_words(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, shingle_words))
        )
        kept = F.filter(hashes, lambda value: (value <= highest) & (F.size(words) > 0))
        return F.struct(
            F.xxhash64(words).alias("digest"),
            F.sort_array(F.array_distinct(kept)).alias("hashes"),
        )

    # Splitting at a single character needs no regular expression, which would be most of the work.
    spaced = reduce(
        lambda value, blank: F.replace(value, F.lit(blank), F.lit(" ")),
        "\t\n\v\f\r",
        sanitize_text(text),
    )
    words = F.transform(
        F.array_remove(F.split(F.lower(spaced), " "), ""), lambda word: F.xxhash64(word)
    )
    # As the argument of a lambda the words are computed once, and not again for every shingle.
    return F.transform(F.array(words), of_words)[0]


def fingerprint_to_hex(sketch: ColumnOrName) -> Column:
    """A fingerprint as a string: the digest and then the hashes, each as 16 hexadecimal digits."""
    values = F.array_prepend(column(sketch).hashes, column(sketch).digest)
    return F.lower(
        F.array_join(
            F.transform(values, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The estimated Jaccard similarity of two texts' shingles. Equal words give 1; else no hashes give 0."""
    left, right = column(left), column(right)
    return _overlap_ratio(left, right, F.size(F.array_union(left.hashes, right.hashes)))


def containment(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has. Equal words give 1; else no hashes give 0."""
    return _overlap_ratio(column(part), column(whole), F.size(column(part).hashes))


def merge_sketches(rows: DataFrame, sketch: ColumnOrName, *keys: str) -> DataFrame:
    """The sketch of all texts of each group together, as rows of ``keys`` and ``hash``.

    A merged sketch grows with its group, so it is never gathered into one value. A null key is a group too.
    """
    return (
        rows.select(*keys, F.explode_outer(column(sketch).hashes).alias("hash"))
        .dropna(subset="hash")
        .distinct()
    )


def estimate_containment(
    docs: DataFrame, merged: DataFrame, sketch: Column | None = None
) -> DataFrame:
    """How much of each text lies within a merged sketch, such as that of a whole corpus.

    Returns ``doc_id``, the ``n_hashes`` that the estimate rests on, and ``containment``, which is 0 without
    any. Rows that repeat both id and text give one row. ``sketch`` must have the settings of ``merged``.
    """
    sketch = fingerprint() if sketch is None else sketch
    hashes = docs.select(
        row_key("text").alias("key"), F.explode_outer(sketch.hashes).alias("hash")
    ).distinct()
    known = merged.select("hash").distinct().withColumn("known", F.lit(True))
    return (
        join_lookup(
            materialize(hashes, "sketch-hashes"), known, "hash", "left", spread_by="key"
        )
        .groupBy("key")
        .agg(
            F.count("hash").alias("n_hashes"),
            (F.count("known") / F.count("*")).alias("containment"),
        )
        .select("key.doc_id", "n_hashes", "containment")
    )


def _overlap_ratio(left: Column, right: Column, total: Column) -> Column:
    shared = F.size(F.array_intersect(left.hashes, right.hashes))
    return F.when(left.digest == right.digest, 1.0).otherwise(
        shared / F.greatest(total, F.lit(1))
    )
