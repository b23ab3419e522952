"""Find and remove duplicates in a large table of mostly unique keys, without shuffling all of its rows.

Only key hashes are shuffled at first. Each duplicated hash sets one bit in a bounded-size Bloom filter, which is
broadcast. A row whose bit is unset has a unique key. All other rows are compared by their actual keys, so false
positives never affect the result. The more saturated the filter, the more rows are shuffled.

The input is read several times and must be deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.sizing import is_small_input
from playledger.operators.windows import first_per_key
from playledger.sources.folders import materialize

# Filter size in 64-bit words. With a million duplicated keys, the false positive rate is under 2%.
BLOOM_FILTER_WORDS = 1 << 20


def _word(key_hash: Column, num_words: int) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )


def _build_duplicate_filter(
    df: DataFrame, keys: Sequence[str], num_words: int
) -> DataFrame:
    duplicates_df = (
        df.groupBy(F.xxhash64(*keys).alias("hash")).count().filter("count > 1")
    )
    key_hash = F.col("hash")
    return duplicates_df.groupBy(_word(key_hash, num_words).alias("_word")).agg(
        F.bit_or(_bit_mask(key_hash)).alias("_bits")
    )


def _may_be_duplicate(keys: Sequence[str], num_words: int) -> Column:
    key_hash = F.xxhash64(*keys)
    return (_word(key_hash, num_words) == F.col("_word")) & (
        F.col("_bits").bitwiseAND(_bit_mask(key_hash)) != 0
    )


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows with a duplicated key, plus a few false positives."""
    return df.join(
        F.broadcast(_build_duplicate_filter(df, keys, num_words)),
        _may_be_duplicate(keys, num_words),
        "left_semi",
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep the first row per key, sorted by ``order``. Returns the same rows as ``first_per_key``."""
    if is_small_input(df):
        return first_per_key(df, keys, order)
    bloom_filter = F.broadcast(
        materialize(_build_duplicate_filter(df, keys, num_words), "repeats")
    )
    unique_df, candidates_df = (
        df.join(bloom_filter, _may_be_duplicate(keys, num_words), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(first_per_key(candidates_df, keys, order))
