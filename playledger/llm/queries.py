"""The corpus operators applied to the whole tables of a folder, such as ``documents.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.collocations import top_collocations
from playledger.llm.language import fit_language_model, identify_languages
from playledger.llm.memo import resolve_tokenizer_path
from playledger.llm.mixing import MixSettings, plan_mix, round_robin_weights
from playledger.llm.page_archive import archive_inventory, archive_pages
from playledger.llm.pieces import encode_pieces
from playledger.llm.postings import build_index
from playledger.llm.quality_rules import clean_documents, judge_documents
from playledger.llm.search import search
from playledger.llm.secret_scan import BASE_RULES, find_secrets
from playledger.llm.simhash import simhash_groups
from playledger.llm.sketches import estimate_containment, fingerprint, merge_sketches
from playledger.llm.token_files import read_token_files, write_token_files
from playledger.llm.toxicity import fit_toxicity, score_toxicity
from playledger.llm.vector_dedup import link_vectors
from playledger.sources.folders import create_scratch_folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_ID = 2
# A corpus-sized mix with source weights 5, 2 and 1 assigned round-robin. Each source is within 32 words of its target.
DEFAULT_MIX_SETTINGS = MixSettings(
    round_robin_weights((5, 2, 1)), share=1.0, max_passes=3, block_tokens=32
)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, whether they round-trip, and the highest-scoring segmentation."""
    return encode_pieces(
        read_table(spark, data_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
        best_split=True,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its duplicate group, and whether to keep it."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated web archives, then read them back and return their inventory."""
    target = target or create_scratch_folder(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), target)
    return archive_inventory(spark, target)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = read_table(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    target = target or create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir),
        target,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        EOS_ID,
    )
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the containment of each short benchmark item in the merged sketch of the whole corpus."""
    items_df = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id as doc_id", "text"
    )
    corpus_sketch_df = merge_sketches(read_table(spark, data_dir), fingerprint())
    return estimate_containment(items_df, corpus_sketch_df).withColumnRenamed(
        "doc_id", "item_id"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base-rule matches for comparing scans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = simhash_groups(read_table(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the documents are held out of training for evaluation."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    is_held_out = _is_in_fold(0, of=5)
    train_labels_df = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~is_held_out)
    )
    scores_df = score_toxicity(docs, fit_toxicity(docs, train_labels_df))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document to meet the target source weights."""
    return plan_mix(read_table(spark, data_dir), DEFAULT_MIX_SETTINGS).taken()


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association strength."""
    return top_collocations(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, the number of lines removed as too frequent in its source, and whether it passes."""
    return judge_documents(read_table(spark, data_dir)).selectExpr(
        "* except (removed_lines, n_words_left)",
        "bigint(size(removed_lines)) as n_lines_removed",
        "n_words_left",
    )


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, without the lines that are too frequent in their source."""
    return clean_documents(
        read_table(spark, data_dir).select("doc_id", "source", "text")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, as candidates for benchmark contamination."""
    return search(
        build_index(read_table(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
