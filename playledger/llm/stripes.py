"""Count phrases with the stripes pattern (Lin and Dyer, "Data-Intensive Text Processing with MapReduce", 2010).

A stripe maps each word that follows a given prefix to its count. Every batch of texts emits its own stripes,
each stripe is shuffled as a single row, and stripes with the same prefix are summed element-wise.

There is one pass per prefix length. The first counts all unigrams and bigrams. A phrase cannot be more frequent
than its parts, so later passes prune phrases that the previous pass found to be rare, using a size-bounded Bloom
filter. A saturated filter prunes less, but counts are always keyed by the actual words and remain exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import lengths_to_offsets, runs, strings_to_list
from playledger.llm.tasks import rebatch_by_size
from playledger.llm.words import TokenizedTexts, split_words
from playledger.operators.joins import union_all
from playledger.operators.sizing import get_shuffle_partitions
from playledger.operators.skew import HOT_KEY_SAMPLE_FRACTION
from playledger.shipping import ship_library
from playledger.sources.folders import materialize

# Spaces and tabs separate words. Phrases never span a phrase delimiter.
WORD_SEPARATORS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

BATCH_BYTES = 8 << 20
BLOOM_FILTER_BYTES = 32 << 20

# Sentinel stripe key for the end of a segment, and for any word that cannot extend the prefix to a frequent phrase.
_NO_WORD = ""
_BUCKETS_PER_PARTITION = 8
_PHRASES_PER_CELL = 2
_MATCH_ALL_FILTER = np.array([2**64 - 1], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _FrequentPhraseFilter:
    """Membership and salting information for the frequent phrases of one length, keyed by hash.

    ``cells`` is a Bloom filter of all the phrases, ``hot`` the sorted hot keys, and ``lanes`` their salt bucket counts.
    """

    cells: np.ndarray
    hot: np.ndarray
    lanes: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cell, bits = _bloom_filter_bits(hashes, len(self.cells))
        return self.cells[cell] & bits == bits

    def lanes_of(self, hashes: np.ndarray) -> np.ndarray:
        bucket_counts = np.ones(len(hashes), np.uint64)
        is_hot = np.isin(hashes, self.hot)
        bucket_counts[is_hot] = self.lanes[np.searchsorted(self.hot, hashes[is_hot])]
        return bucket_counts


def merged_stripes(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    batch_bytes: int = BATCH_BYTES,
    filter_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Build the stripes of all frequent prefixes shorter than ``max_words`` from rows of ``lang`` and ``text``.

    Each row has ``lang``, ``prefix``, its ``total`` occurrences, ``extensions`` (each next ``word`` whose
    ``count`` is at least ``min_count``) and ``peak`` (the largest of those counts, or null). A prefix followed
    by much of the vocabulary would produce an unbounded stripe, so stripes are salted by next word into a number
    of buckets proportional to the prefix's frequency. Each bucket is a separate row with a partial total. The
    empty prefix has the word count as its total and no extensions.
    """
    spark = texts.sparkSession
    ship_library(spark)
    total_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    stripe_dfs = []
    phrase_filter = _FrequentPhraseFilter(
        _MATCH_ALL_FILTER, *_find_hot_phrases(_sample_word_counts(texts), total_buckets)
    )
    for prefix_length in range(1, max_words):
        if (
            stripe_dfs
            and (
                phrase_filter := _build_frequent_phrase_filter(
                    explode_stripes(stripe_dfs[-1]), total_buckets, filter_bytes
                )
            )
            is None
        ):
            break
        stripe_dfs.append(
            _count(texts, prefix_length, phrase_filter, min_count, batch_bytes)
        )
    return union_all(stripe_dfs)


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Explode stripes into one row per frequent phrase, with ``lang``, ``phrase`` and ``count``."""
    phrase = F.concat_ws(" ", "prefix", "word")
    return stripes.select("lang", "prefix", F.inline("extensions")).select(
        "lang", phrase.alias("phrase"), "count"
    )


def _count(
    texts: DataFrame,
    prefix_length: int,
    phrase_filter: _FrequentPhraseFilter,
    min_count: int,
    batch_bytes: int,
) -> DataFrame:
    """Run one counting pass and materialize the merged stripes for prefixes of ``prefix_length`` words."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(phrase_filter)

    def emit_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, batch_bytes):
            words = split_words(batch["text"], WORD_SEPARATORS, PHRASE_DELIMITERS)
            languages = batch["lang"].dictionary_encode()
            yield _build_stripes(
                words, languages, prefix_length, broadcast_filter.value
            )
            if prefix_length == 1:
                yield _word_totals(words, languages)

    key_cols = ("lang", "prefix", "lane")
    count = F.col("count")
    is_extension = (count >= min_count) & (F.col("word") != _NO_WORD)
    # Only whole stripes are shuffled. Both aggregations reuse that partitioning and can spill to disk.
    merged_df = (
        texts.mapInArrow(
            emit_stripes,
            "lang string, prefix string, lane int, stripe map<string, int>",
        )
        .repartition(*key_cols)
        .select(*key_cols, F.explode("stripe").alias("word", "count"))
        .groupBy(*key_cols, "word")
        .agg(F.sum(count).alias("count"))
        .groupBy(*key_cols)
        .agg(
            F.sum(count).alias("total"),
            F.max(F.when(is_extension, count)).alias("peak"),
            F.collect_list(F.when(is_extension, F.struct("word", "count"))).alias(
                "extensions"
            ),
        )
    )
    materialized_df = materialize(
        merged_df.filter((F.col("lane") > 0) | (F.col("total") >= min_count)).drop(
            "lane"
        ),
        "stripes",
    )
    broadcast_filter.unpersist()
    return materialized_df


def _word_totals(
    words: TokenizedTexts, languages: pa.DictionaryArray
) -> pa.RecordBatch:
    """Build the stripes for the empty prefix, which hold only the word count per language."""
    n_languages = len(languages.dictionary)
    totals = np.bincount(
        languages.indices.to_numpy()[words.rows], minlength=n_languages
    )
    stripes = np.ones(n_languages, np.int64), pa.repeat(_NO_WORD, n_languages), totals
    return _to_record_batch(
        languages.dictionary,
        pa.repeat("", n_languages),
        np.zeros(n_languages, np.int32),
        *stripes,
    )


def _build_stripes(
    words: TokenizedTexts,
    languages: pa.DictionaryArray,
    prefix_length: int,
    phrase_filter: _FrequentPhraseFilter,
) -> pa.RecordBatch:
    """Build the stripes for one batch of texts. The salt (``lane``) starts at 1, or is 0 for unsalted stripes."""
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([_NO_WORD])])
    word_hashes = _hash_strings(vocabulary)
    language_ids = languages.indices.to_numpy()[words.rows]

    n_positions = max(0, len(words.numbers) - prefix_length + 1)
    hashes = _hash_strings(languages.dictionary)[language_ids[:n_positions]]
    for offset in range(prefix_length):
        hashes = _extend_phrase_hashes(
            hashes, word_hashes[words.numbers[offset : offset + n_positions]]
        )
    starts, next_word_ids = _find_candidate_occurrences(
        words, prefix_length, hashes, phrase_filter
    )

    prefix_ids = language_ids[starts].astype(np.int64)
    for offset in range(prefix_length):
        extended_keys = pa.array(
            prefix_ids * len(vocabulary) + words.numbers[starts + offset]
        )
        prefix_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    prefix_positions = np.zeros(prefix_ids.max(initial=-1) + 1, np.int64)
    prefix_positions[prefix_ids] = starts
    entries, counts = np.unique(
        prefix_ids * len(vocabulary) + next_word_ids, return_counts=True
    )
    entry_prefixes, entry_words = np.divmod(entries, len(vocabulary))

    bucket_counts = phrase_filter.lanes_of(hashes[prefix_positions])[entry_prefixes]
    salts = (word_hashes[entry_words] % bucket_counts + (bucket_counts > 1)).astype(
        np.int32
    )
    stripe_keys = entry_prefixes << 32 | salts
    order = np.argsort(stripe_keys, kind="stable")
    run_starts, sizes = runs(stripe_keys[order])
    positions = prefix_positions[entry_prefixes[order[run_starts]]]
    prefix_strings = pc.binary_join_element_wise(
        *(
            vocabulary.take(words.numbers[positions + offset])
            for offset in range(prefix_length)
        ),
        " ",
    )
    stripes = sizes, vocabulary.take(entry_words[order]), counts[order]
    return _to_record_batch(
        languages.dictionary.take(language_ids[positions]),
        prefix_strings,
        salts[order[run_starts]],
        *stripes,
    )


def _to_record_batch(
    lang: pa.Array,
    prefix: pa.Array,
    salts: np.ndarray,
    sizes: np.ndarray,
    words: pa.Array,
    counts: np.ndarray,
) -> pa.RecordBatch:
    stripe = pa.MapArray.from_arrays(
        lengths_to_offsets(sizes).astype(np.int32), words, counts.astype(np.int32)
    )
    return pa.record_batch(
        {
            "lang": lang.cast(pa.string()),
            "prefix": prefix,
            "lane": salts,
            "stripe": stripe,
        }
    )


def _find_candidate_occurrences(
    words: TokenizedTexts,
    prefix_length: int,
    hashes: np.ndarray,
    phrase_filter: _FrequentPhraseFilter,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and next word ID for each occurrence of a possibly frequent prefix.

    The ID is the sentinel ``len(words.vocabulary)`` unless the phrase starting one word later may also be frequent.
    """
    segment_ids = np.cumsum(words.opens)
    is_candidate = (
        segment_ids[: len(hashes)] == segment_ids[prefix_length - 1 :]
    ) & phrase_filter.may_hold(hashes)
    starts = np.flatnonzero(is_candidate)
    is_extendable = np.append(is_candidate & ~words.opens[: len(hashes)], False)[
        starts + 1
    ]
    return starts, np.where(
        is_extendable,
        words.numbers.take(starts + prefix_length, mode="clip"),
        len(words.vocabulary),
    )


def _build_frequent_phrase_filter(
    phrases: DataFrame, total_buckets: int, filter_bytes: int
) -> _FrequentPhraseFilter | None:
    """Build the next pass's filter from the frequent ``phrases``, or return None if there are none.

    The Bloom filter is built on the executors, and the driver collects at most ``filter_bytes`` worth of cells.
    """
    if not (n_phrases := phrases.count()):
        return None
    n_cells = max(1, min(n_phrases // _PHRASES_PER_CELL, filter_bytes // 8))

    def emit_filter_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, bits = _bloom_filter_bits(
                _hash_phrases(batch["lang"], batch["phrase"]), n_cells
            )
            yield pa.record_batch({"cell": cell, "bits": bits.view(np.int64)})

    cell_bits = (
        phrases.mapInArrow(emit_filter_bits, "cell long, bits long")
        .groupBy("cell")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_bits[0].to_numpy()] = cell_bits[1].to_numpy()
    return _FrequentPhraseFilter(
        cells.view(np.uint64), *_find_hot_phrases(phrases, total_buckets)
    )


def _sample_word_counts(texts: DataFrame) -> DataFrame:
    """Count words in a sample of the texts. The counts are used only to salt the first pass's stripes."""
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.explode(
        F.regexp_extract_all(
            lowercase_text,
            F.lit(f"[^{(WORD_SEPARATORS + PHRASE_DELIMITERS).decode()}]+"),
            0,
        )
    )
    sample_df = texts.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        "lang", words.alias("phrase")
    )
    return materialize(sample_df.groupBy("lang", "phrase").count(), "sampled-words")


def _find_hot_phrases(
    phrases: DataFrame, total_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and bucket counts of the phrases (at most ``total_buckets``) that need salting."""
    bucket_count = F.ceil(
        F.col("count") / phrases.agg(F.sum("count")).scalar() * total_buckets
    )
    hot_phrases = (
        phrases.withColumn("lanes", bucket_count).filter("lanes > 1").toArrow()
    )
    hashes = _hash_phrases(
        hot_phrases["lang"].combine_chunks(), hot_phrases["phrase"].combine_chunks()
    )
    order = np.argsort(hashes)
    return hashes[order], hot_phrases["lanes"].to_numpy()[order]


def _hash_strings(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings_to_list(texts.cast(pa.large_binary()))),
        np.uint64,
        len(texts),
    )


def _extend_phrase_hashes(
    phrase_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each phrase hash by one word. An empty phrase is seeded with the hash of its language."""
    return phrase_hashes * _HASH_MULTIPLIER + word_hashes


def _hash_phrases(languages: pa.Array, phrases: pa.Array) -> np.ndarray:
    words = pc.split_pattern(phrases, " ")
    hashes = _hash_strings(languages)
    for offset in range(len(words[0]) if len(words) else 0):
        hashes = _extend_phrase_hashes(
            hashes, _hash_strings(pc.list_element(words, offset))
        )
    return hashes


def _bloom_filter_bits(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter cell index and a mask of the three bits it sets in that cell."""
    one = np.uint64(1)
    bits = one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    return ((hashes >> 32) * np.uint64(n_cells) >> 32).view(np.int64), bits
