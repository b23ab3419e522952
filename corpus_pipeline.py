"""Corpus preparation pipeline: language filtering, deduplication, secret redaction, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the
last preserve the input columns. Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``,
and add ``--work-dir`` to make an interrupted run resumable.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.language import fit_language_model, filter_by_language
from playledger.llm.memo import resolve_tokenizer_path
from playledger.llm.mixing import resample
from playledger.llm.model_files import load_language_model
from playledger.llm.pieces import encode_pieces
from playledger.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    DEFAULT_MIX_SETTINGS,
    read_table,
)
from playledger.llm.secret_scan import redact_secrets
from playledger.llm.simhash import drop_near_duplicates
from playledger.llm.stages import run_cached_stage
from playledger.session import build_session
from playledger.sources.folders import IterationCheckpointer

LANGUAGE_MODEL = "spark.playledger.language_model"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be in a known language, including null and empty texts.

    The model is loaded from the path in the ``LANGUAGE_MODEL`` config key or, if unset, fitted on documents with a
    ``lang`` label. With no labels, all documents are kept with a warning. Duplicate rows are kept or dropped together.
    """
    model_path = spark.conf.get(LANGUAGE_MODEL, None)
    return filter_by_language(
        docs,
        (
            load_language_model(spark, model_path)
            if model_path
            else fit_language_model(docs)
        ),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` if present. Keeps all rows, even null texts."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to match each source's target share of words.

    Texts without words are dropped, null counts as its own source, and duplicate rows are sampled independently.
    """
    return resample(docs, DEFAULT_MIX_SETTINGS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids and check the decode round trip. Null text is treated as empty."""
    return encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


STAGES = [
    ("language_id", identify_language),
    ("simhash_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but keep each output in ``work_dir`` and skip stages already completed for the same input."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = run_cached_stage(
            docs, partial(stage, spark, sf_dir=sf_dir), f"{work_dir}/{name}"
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare documents for training.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the encoded mix")
    parser.add_argument(
        "--work-dir",
        help="a folder that keeps each stage's result, for a later run to go on from",
    )
    args = parser.parse_args()
    spark = build_session()
    encoded = (
        run_resumable(spark, args.data_dir, args.work_dir)
        if args.work_dir
        else run(spark, args.data_dir)
    )
    encoded.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
