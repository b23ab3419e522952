"""Ranked lexical search with BM25 in integer arithmetic, so rankings never depend on summation order."""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.postings import DOC_LIST_TERM, extract_terms
from playledger.llm.top_scores import Postings, top_k_documents
from playledger.operators.joins import join_lookup, prefilter_lookup
from playledger.shipping import ship_library
from playledger.sources.folders import materialize

_RESULT_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "content": pa.int64(),
        "doc_id": pa.int64(),
        "score": pa.int64(),
    }
)


@dataclass(frozen=True)
class RankingSettings:
    """The number of ``results`` per query, and the BM25 parameters ``k1`` (in tenths) and ``b`` (in percent).

    The other settings only affect performance. Posting lists that cover up to ``short_share`` of a shard's documents
    are scored exhaustively. Queries run against a shard in blocks of about ``block_terms`` distinct (query, term) pairs.
    """

    results: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    short_share: float = 1 / 4
    block_terms: int = 1 << 18

    def __post_init__(self) -> None:
        if self.results < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "results must be positive, k1 must not be negative, and b is from 0 to 100 percent"
            )


def search(
    index: DataFrame, queries: DataFrame, settings: RankingSettings = RankingSettings()
) -> DataFrame:
    """Return the top documents for each query (``item_id``, ``text``) as ``item_id``, ``rank``, ``doc_id``, ``score``.

    For an index of N documents and L total terms, a term with document frequency df has the IDF weight
    ``1000 ln((2N + 2) / (2df + 1))``. A document of n terms has the length norm ``m = 100 - b + b n N / L``.
    Each query term, including repeats, with term frequency tf in the document adds its weight times
    ``10^9 tf / (1000 tf + k1 m)``. All three expressions are rounded down.

    Only positive scores are returned, with ties broken by ascending ``doc_id``, nulls last. A query with no
    indexed terms, such as a null or empty one, therefore returns no rows. Queries are deduplicated on id and
    text, and those with the same id but different texts are ranked separately.
    """
    ship_library(index.sparkSession)
    totals = (
        index.filter(F.col("term") == DOC_LIST_TERM)
        .agg(F.sum("n_documents"), F.sum("n_occurrences"))
        .first()
    )
    n_documents, n_terms = (total or 0 for total in totals)

    def search_shard(posting_lists: pa.Table) -> pa.Table:
        return _search_shard(posting_lists, n_documents, n_terms, settings)

    query_terms_df = _add_term_weights(
        _group_query_terms(queries, settings.block_terms), index, n_documents
    )
    hits_df = (
        join_lookup(
            index.drop("n_documents", "n_occurrences"),
            query_terms_df,
            "term",
            "inner",
            spread_by="shard",
        )
        .groupBy("shard", "block")
        .applyInArrow(
            search_shard, ", ".join(f"{name} long" for name in _RESULT_SCHEMA.names)
        )
    )
    rank_window = Window.partitionBy("item_id", "content").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked_df = hits_df.select(
        "item_id", F.row_number().over(rank_window).alias("rank"), "doc_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= settings.results)


def _group_query_terms(queries: DataFrame, block_terms: int) -> DataFrame:
    """Collect the queries for each ``block`` and ``term`` into ``askers``, and add a ``DOC_LIST_TERM`` row per block."""
    distinct_queries_df = queries.select(
        F.col("item_id").cast("long"), "text"
    ).distinct()
    terms_df = distinct_queries_df.select(
        "item_id",
        F.xxhash64("text").alias("content"),
        F.explode(extract_terms()).alias("term"),
    )
    terms_df = materialize(
        terms_df.groupBy(terms_df.columns).agg(F.count("*").alias("repeats")),
        "query-terms",
    )
    n_blocks = max(1, math.ceil(terms_df.count() / block_terms))
    query_terms_df = terms_df.groupBy(
        F.pmod(F.xxhash64("item_id", "content"), F.lit(n_blocks)).alias("block"), "term"
    ).agg(F.collect_list(F.struct("item_id", "content", "repeats")).alias("askers"))
    doc_list_terms_df = (
        query_terms_df.select("block")
        .distinct()
        .withColumn("term", F.lit(DOC_LIST_TERM))
    )
    return materialize(
        query_terms_df.unionByName(doc_list_terms_df, allowMissingColumns=True),
        "asked-terms",
    )


def _add_term_weights(
    query_terms_df: DataFrame, index: DataFrame, n_documents: int
) -> DataFrame:
    """Add each term's IDF ``weight`` over the whole index, and drop terms that cannot contribute to a score."""
    grouped_by_term = prefilter_lookup(
        index.select("term", "n_documents"), query_terms_df, "term"
    ).groupBy("term")
    idf = F.floor(1000 * F.log((2 * n_documents + 2) / (2 * F.sum("n_documents") + 1)))
    weighted_df = query_terms_df.join(grouped_by_term.agg(idf.alias("weight")), "term")
    return materialize(
        weighted_df.filter((F.col("weight") > 0) | (F.col("term") == DOC_LIST_TERM)),
        "weighted-terms",
    )


def _search_shard(
    posting_lists: pa.Table, n_documents: int, n_terms: int, settings: RankingSettings
) -> pa.Table:
    """Return the top-k documents in one shard for each query in one block."""
    doc_list_row = pc.index(posting_lists["term"], DOC_LIST_TERM).as_py()
    doc_ids, doc_lengths = (
        posting_lists[name][doc_list_row].as_py() for name in ("doc_ids", "counts")
    )
    b = settings.b_percent
    length_norms = np.array(
        [
            100 - b + b * length * n_documents // max(n_terms, 1)
            for length in doc_lengths
        ],
        np.int64,
    )

    terms_by_query = defaultdict(list)
    for doc_indices, term_freqs, weight, term_queries in zip(
        *posting_lists.select(["documents", "counts", "weight", "askers"]).columns
    ):
        if term_queries.is_valid:
            doc_indices = doc_indices.values.to_numpy()
            term_freqs = term_freqs.values.to_numpy().astype(np.int64)
            scores = weight.as_py() * (
                10**9
                * term_freqs
                // (1000 * term_freqs + settings.k1_tenths * length_norms[doc_indices])
            )
            postings = Postings(doc_indices, scores, int(scores.max()))
            for query in term_queries.as_py():
                terms_by_query[query["item_id"], query["content"]].append(
                    (postings, query["repeats"])
                )

    hits = [
        dict(zip(_RESULT_SCHEMA.names, (*query_key, doc_ids[doc_index], score)))
        for query_key, terms in terms_by_query.items()
        for doc_index, score in top_k_documents(
            terms, len(doc_ids), settings.results, settings.short_share
        )
    ]
    return pa.Table.from_pylist(hits, _RESULT_SCHEMA)
