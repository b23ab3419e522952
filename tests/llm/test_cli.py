from pathlib import Path

import pytest

from playledger.llm.cli import main
from playledger.llm.memo import resolve_tokenizer_path
from playledger.llm.queries import BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE
from playledger.llm.token_files import read_token_files
from tests.llm.corpus import documents, generate_text

TEXTS = [
    generate_text(0, 300),
    generate_text(1, 300),
    generate_text(2, 300, ("да", "но", "ми")),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command with source and target under ``tmp_path``, and return the requested output ``columns``."""

    def run_command(command, source, target, *options, columns=()):
        main(
            [command, *map(str, (tmp_path / source, tmp_path / target, *options))],
            spark,
        )
        return columns and sorted(
            spark.read.parquet(str(tmp_path / target)).select(*columns).collect()
        )

    return run_command


def store(df, path: Path):
    df.write.parquet(str(path))


def test_documents_to_tokens_pipeline(spark, tmp_path, run):
    # The password is a dummy value.
    rows = [
        (1, TEXTS[0]),
        (2, TEXTS[0].upper()),
        (3, f"{TEXTS[1]} password=not-a-real-one"),
    ]
    store(
        documents(
            spark, [*((*row, "aa", "web") for row in rows), (4, TEXTS[2], "bb", "ads")]
        ),
        tmp_path / "docs",
    )
    run("deduplicate", "docs", "distinct")
    run("secrets", "distinct", "safe", "--redact")
    run("mix", "safe", "mix", "--weights", '{"web": 1}', "--max-passes", 1)
    run(
        "pieces",
        "mix",
        "ids",
        "--model",
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )
    texts = run(
        "pieces",
        "ids",
        "back",
        "--model",
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        "--decode",
        columns=["doc_id", "text"],
    )
    assert texts == [(1, TEXTS[0]), (3, f"{TEXTS[1]} password=[REDACTED]")]
    containment = run(
        "overlap",
        "safe",
        "within",
        "--corpus",
        tmp_path / "mix",
        columns=["doc_id", "containment"],
    )
    assert containment == [(1, 1), (3, 1), (4, 0)]
    run(
        "pack-tokens",
        "mix",
        "tokens",
        "--tokenizer",
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        "--end-id",
        2,
    )
    assert {
        row.doc_id
        for row in read_token_files(spark, str(tmp_path / "tokens")).collect()
    } == {1, 3}
    with pytest.raises(Exception, match="already exists"):
        run("secrets", "docs", "safe")


def test_trains_and_applies_saved_models(spark, tmp_path, run):
    rows = [
        (
            (n, generate_text(n, 40, ("да", "но", "ми")), "bb")
            if n % 2
            else (n, generate_text(n, 40), "aa")
        )
        for n in range(100)
    ]
    store(documents(spark, rows), tmp_path / "docs")
    store(
        spark.range(100).selectExpr("id as doc_id", "id % 2 as toxic"),
        tmp_path / "labels",
    )
    store(documents(spark, list(enumerate(TEXTS))), tmp_path / "new")
    run("learn-languages", "docs", "lang.npz")
    filtered = run(
        "keep-languages",
        "new",
        "kept",
        "--model",
        tmp_path / "lang.npz",
        "--only",
        "bb",
        columns=["doc_id"],
    )
    assert filtered == [(2,)]
    run("learn-toxicity", "docs", "toxic.npz", "--labels", tmp_path / "labels")
    scores = run(
        "score-toxicity",
        "new",
        "scores",
        "--model",
        tmp_path / "toxic.npz",
        columns=["doc_id", "score"],
    )
    assert [score > 0.5 for _, score in scores] == [False, False, True]


def test_archive_extract_and_link_vectors_commands(spark, tmp_path, run):
    pages = [
        (1, "http://example.com/a", "<p>é</p>"),
        (2, "http://example.com/b", "<p>é</p>"),
    ]
    store(
        spark.createDataFrame(pages, "page_id long, url string, html string"),
        tmp_path / "pages",
    )
    run("archive", "pages", "crawl")
    assert run("extract", "crawl", "texts", columns=["target_uri", "text"]) == [
        pages[1][1:]
    ]
    store(
        spark.range(3).selectExpr("id as vec_id", "array(1, id) as embedding"),
        tmp_path / "vectors",
    )
    components = run(
        "link-vectors",
        "vectors",
        "groups",
        "--min-cosine",
        0.9,
        columns=["vec_id", "component_id"],
    )
    assert components == [(0, 0), (1, 1), (2, 1)]


def test_quality_collocations_index_and_search_commands(spark, tmp_path, run):
    rows = [
        (n, f"{text}\nAll rights reserved", "aa", "web") for n, text in enumerate(TEXTS)
    ]
    store(documents(spark, rows), tmp_path / "docs")
    assert run(
        "quality", "docs", "clean", "--clean", columns=["doc_id", "text"]
    ) == list(enumerate(TEXTS))
    options = "--max-words", 2, "--min-count", 3, "--count", 2
    phrases = run("collocations", "docs", "phrases", *options, columns=["phrase"])
    assert phrases == [("all rights",), ("rights reserved",)]
    store(
        spark.range(1).selectExpr("id as item_id", "'дано' as text"),
        tmp_path / "queries",
    )
    run("index", "clean", "index")
    assert run(
        "search",
        "queries",
        "found",
        "--index",
        tmp_path / "index",
        columns=["rank", "doc_id"],
    ) == [(1, 2)]
    run("index", "clean", "index", "--load-id", "again")
    assert run(
        "search", "queries", "twice", "--index", tmp_path / "index", columns=["doc_id"]
    ) == [(2,), (2,)]
