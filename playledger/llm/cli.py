"""Run a corpus operator. Inputs and outputs are Parquet unless stated otherwise, and are never overwritten."""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playledger.llm import language, simhash, vector_dedup
from playledger.llm.collocations import (
    DEFAULT_TOP_PHRASES,
    CollocationSettings,
    top_collocations,
)
from playledger.llm.mixing import MixSettings, resample
from playledger.llm.model_files import (
    load_language_model,
    load_toxicity_model,
    save_model,
)
from playledger.llm.page_archive import archive_pages
from playledger.llm.pieces import decode_pieces, encode_pieces
from playledger.llm.postings import build_index, append_to_index, read_index
from playledger.llm.quality_rules import (
    QualityThresholds,
    clean_documents,
    extract_host,
    judge_documents,
)
from playledger.llm.search import RankingSettings, search
from playledger.llm.secret_scan import find_secrets, redact_secrets
from playledger.llm.sketches import estimate_containment, fingerprint, merge_sketches
from playledger.llm.token_files import write_token_files
from playledger.llm.toxicity import fit_toxicity, score_toxicity
from playledger.llm.warc import read_warc
from playledger.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(spark or build_session(), args)


def _archive(spark: SparkSession, given: Namespace) -> None:
    """Append pages to a directory of WARC files, storing duplicate payloads as revisit records."""
    archive_pages(spark.read.parquet(given.source), given.target)


def _extract(spark: SparkSession, given: Namespace) -> None:
    """Extract the text of HTTP 200 responses with the given MIME type from WARC files."""
    output_columns = ["record_id", "target_uri", "date", "text"]
    predicate = F.expr("record_type = 'response' and http_status = 200") & (
        F.col("mime_type") == given.type
    )
    records = read_warc(
        spark,
        given.source,
        [*output_columns, "record_type", "http_status", "mime_type"],
        where=predicate,
    )
    records.select(output_columns).write.parquet(given.target)


def _train_language_model(spark: SparkSession, given: Namespace) -> None:
    """Train a language identification model on labelled documents and save it to a file."""
    save_model(
        spark,
        language.fit_language_model(spark.read.parquet(given.source)),
        given.target,
    )


def _filter_languages(spark: SparkSession, given: Namespace) -> None:
    """Filter documents to the requested languages using a saved model."""
    docs = spark.read.parquet(given.source)
    model = load_language_model(spark, given.model)
    language.filter_by_language(docs, model, given.min_score, given.only).write.parquet(
        given.target
    )


def _train_toxicity_model(spark: SparkSession, given: Namespace) -> None:
    """Train a toxicity model on documents and their labels and save it to a file."""
    save_model(
        spark,
        fit_toxicity(
            spark.read.parquet(given.source), spark.read.parquet(given.labels)
        ),
        given.target,
    )


def _score_toxicity(spark: SparkSession, given: Namespace) -> None:
    """Score every document with a saved toxicity model."""
    model = load_toxicity_model(spark, given.model)
    score_toxicity(spark.read.parquet(given.source), model).write.parquet(given.target)


def _deduplicate(spark: SparkSession, given: Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    docs = spark.read.parquet(given.source)
    simhash.drop_near_duplicates(docs, max_distance=given.max_distance).write.parquet(
        given.target
    )


def _deduplicate_embeddings(spark: SparkSession, given: Namespace) -> None:
    """Cluster near-duplicate embeddings and flag the one to keep in each cluster."""
    vector_dedup.link_vectors(
        spark.read.parquet(given.source), given.min_cosine
    ).write.parquet(given.target)


def _estimate_overlap(spark: SparkSession, given: Namespace) -> None:
    """Estimate how much of each document is already contained in another corpus."""
    corpus_sketch = merge_sketches(spark.read.parquet(given.corpus), fingerprint())
    estimate_containment(spark.read.parquet(given.source), corpus_sketch).write.parquet(
        given.target
    )


def _scan_secrets(spark: SparkSession, given: Namespace) -> None:
    """Report the locations of credentials in documents, or redact them."""
    scan = redact_secrets if given.redact else find_secrets
    scan(spark.read.parquet(given.source)).write.parquet(given.target)


def _mix(spark: SparkSession, given: Namespace) -> None:
    """Downsample and upsample documents to match the target source weights."""
    settings = MixSettings(
        given.weights,
        given.share,
        given.max_passes,
        given.block_tokens,
        seed=given.seed,
    )
    resample(spark.read.parquet(given.source), settings).write.parquet(given.target)


def _run_sentencepiece(spark: SparkSession, given: Namespace) -> None:
    """Encode text as SentencePiece IDs, or decode IDs back to text."""
    convert = decode_pieces if given.decode else encode_pieces
    convert(spark.read.parquet(given.source), given.model).write.parquet(given.target)


def _pack_tokens(spark: SparkSession, given: Namespace) -> None:
    """Tokenize documents and write them to a directory of Simple-8b files."""
    write_token_files(
        spark.read.parquet(given.source), given.target, given.tokenizer, given.end_id
    )


def _list_collocations(spark: SparkSession, given: Namespace) -> None:
    """List the highest-scoring collocations for each language."""
    settings = CollocationSettings(given.max_words, given.min_count)
    top_collocations(
        spark.read.parquet(given.source), given.count, settings
    ).write.parquet(given.target)


def _check_quality(spark: SparkSession, given: Namespace) -> None:
    """Evaluate documents against the quality rules, or keep those that pass and strip per-host boilerplate lines."""
    docs = spark.read.parquet(given.source)
    transform = clean_documents if given.clean else judge_documents
    host = extract_host(given.url_column) if given.url_column else "source"
    transform(
        docs, QualityThresholds(max_documents=given.max_documents), host
    ).write.parquet(given.target)


def _index(spark: SparkSession, given: Namespace) -> None:
    """Write a new version of the inverted index to a directory, or append documents as an incremental load."""
    if given.load_id:
        append_to_index(spark.read.parquet(given.source), given.target, given.load_id)
    else:
        build_index(spark.read.parquet(given.source), given.target)


def _search(spark: SparkSession, given: Namespace) -> None:
    """Rank the documents in a saved index for each query row (item_id, text)."""
    results = search(
        read_index(spark, given.index),
        spark.read.parquet(given.source),
        RankingSettings(given.results),
    )
    results.write.parquet(given.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m playledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], None], **options: dict
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source")
        subparser.add_argument("target")
        for option, definition in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **definition)

    def required(help_text: str, parse: Callable = str) -> dict:
        return {"required": True, "type": parse, "help": help_text}

    def with_default(value: object) -> dict:
        return {"default": value, "type": type(value), "help": f"default: {value}"}

    flag = {"action": "store_true"}
    add_command("archive", _archive)
    add_command("extract", _extract, type=with_default("text/html"))
    add_command("learn-languages", _train_language_model)
    add_command(
        "keep-languages",
        _filter_languages,
        model=required("a file from learn-languages"),
        min_score=with_default(language.MIN_SCORE),
        only={
            "nargs": "+",
            "metavar": "LANGUAGE",
            "help": "default: all that the model knows",
        },
    )
    add_command(
        "learn-toxicity",
        _train_toxicity_model,
        labels=required("rows of doc_id and toxic"),
    )
    add_command(
        "score-toxicity", _score_toxicity, model=required("a file from learn-toxicity")
    )
    add_command(
        "deduplicate", _deduplicate, max_distance=with_default(simhash.MAX_DISTANCE)
    )
    add_command(
        "link-vectors",
        _deduplicate_embeddings,
        min_cosine=with_default(vector_dedup.MIN_COSINE),
    )
    add_command(
        "overlap", _estimate_overlap, corpus=required("the documents to look in")
    )
    add_command("secrets", _scan_secrets, redact=flag)
    add_command(
        "mix",
        _mix,
        weights=required('such as {"web": 7, "books": 3}', json.loads),
        share=with_default(MixSettings.share),
        max_passes=with_default(MixSettings.max_passes),
        block_tokens=with_default(MixSettings.block_tokens),
        seed=with_default(MixSettings.seed),
    )
    add_command(
        "pieces",
        _run_sentencepiece,
        model=required("a SentencePiece model"),
        decode=flag,
    )
    add_command(
        "pack-tokens",
        _pack_tokens,
        tokenizer=required("a tokenizer's JSON file"),
        end_id=required("ends a text", int),
    )
    add_command(
        "collocations",
        _list_collocations,
        count=with_default(DEFAULT_TOP_PHRASES),
        max_words=with_default(CollocationSettings.max_words),
        min_count=with_default(CollocationSettings.min_count),
    )
    add_command(
        "quality",
        _check_quality,
        clean=flag,
        max_documents=with_default(QualityThresholds.max_documents),
        url_column={"help": "where hosts come from; default: the source is the host"},
    )
    add_command(
        "index",
        _index,
        load_id={"help": "add to the stored index, unless it has a load of this name"},
    )
    add_command(
        "search",
        _search,
        index=required("a folder from index"),
        results=with_default(RankingSettings.results),
    )
    return parser
