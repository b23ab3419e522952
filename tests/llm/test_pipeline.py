from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playledger.llm.language import fit_language_model
from playledger.llm.memo import resolve_tokenizer_path
from playledger.llm.model_files import save_model
from playledger.llm.pieces import decode_pieces
from playledger.llm.queries import SENTENCEPIECE_MODEL_FILE, read_table
from playledger.llm.stages import run_cached_stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ARTICLE = generate_text(100, 2000)


def write_documents(directory, rows):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    table = table.append_column(
        "n_chars", pc.utf8_length(table["text"]).cast(pa.int64())
    )
    pq.write_table(table, directory / "documents.parquet")
    return str(directory)


def test_every_stage_applies_its_transformation(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 400), "aa", "c") for doc_id in range(40)
    ]
    clean_rows += [
        (doc_id, generate_text(doc_id, 400, ("да", "но", "ми")), "bb", "b")
        for doc_id in range(40, 60)
    ]
    clean_rows += [(None, generate_text(60, 50), None, "a")]
    duplicate_rows = [
        (70, ARTICLE, "aa", "a"),
        (70, ARTICLE, "aa", "a"),
        (71, f"{ARTICLE} kalo", "aa", None),
    ]
    # The password is fake.
    secret_row = (80, f"{generate_text(80, 50)} password=not-a-real-one", "aa", "a")
    invalid_rows = [
        (90, None, "aa", "a"),
        (91, "", None, None),
        (92, "123 456", "aa", "a"),
    ]
    data_dir = write_documents(
        tmp_path, [*clean_rows, *duplicate_rows, secret_row, *invalid_rows]
    )

    results = [with_conflicting_columns(read_table(spark, data_dir))]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, identified, deduplicated, redacted, mixed = (
        result.collect() for result in results[:-1]
    )
    assert Counter(row[:4] for row in identified) == Counter(
        [*clean_rows, *duplicate_rows, secret_row]
    )
    assert Counter(row[:4] for row in deduplicated) == Counter(
        [*clean_rows, duplicate_rows[0], secret_row]
    )
    redacted_text = f"{generate_text(80, 50)} password=[REDACTED]"
    assert [(row.text, row.n_chars) for row in set(redacted) - set(deduplicated)] == [
        (redacted_text, len(redacted_text))
    ]
    assert Counter(row.doc_id for row in mixed if row.source == "a") == {
        None: 3,
        70: 3,
        80: 3,
    }
    assert (
        sum(row.source == "c" for row in mixed)
        < 25
        < sum(row.source == "b" for row in mixed)
    )
    decoded = decode_pieces(
        results[-1], resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).collect()
    assert Counter(decoded) == Counter(row[:2] for row in mixed)


def test_failed_run_resumes_and_changed_corpus_reruns_all_stages(
    spark, tmp_path, monkeypatch
):
    calls = []

    def drop_null_texts(spark, docs, sf_dir):
        calls.append("keep")
        return docs.filter("text is not null")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail")
        return (
            docs.select("doc_id")
            if calls.count("fail") > 1
            else docs.selectExpr("int(raise_error('stopped')) x")
        )

    def run_pipeline():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_resumable(
                spark, data_dir, str(tmp_path / "work")
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("keep", drop_null_texts), ("fail", fail_once)]
    )
    data_dir = write_documents(tmp_path, [(1, "one"), (2, None)])
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [1] and calls == ["keep", "fail", "fail"]
    write_documents(tmp_path, [(1, None), (2, "two")])
    assert run_pipeline() == [2] and calls[3:] == ["keep", "fail"]
    write_documents(tmp_path, [])
    assert run_pipeline() == []


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_each_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_text(50, 40))] * 2,
    ]
    documents(spark, rows).selectExpr("*", "'mine' as _metadata").write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    stage = dict(corpus_pipeline.STAGES)[name]
    result = run_cached_stage(
        docs, lambda df: stage(spark, df, ""), str(tmp_path / "out")
    )
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    missing = Counter(doc_id for doc_id, _ in rows) - Counter(
        row.doc_id for row in result.collect()
    )
    if name == "source_mix":
        assert missing.keys() >= {0, 1, 2} and missing.total() < len(rows)
    else:
        assert missing == ({1: 1, 2: 1, 50: 1} if name == "simhash_dedup" else {})


def test_unlabelled_corpus_is_filtered_only_with_a_saved_model(spark, tmp_path):
    spark, path = spark.newSession(), str(tmp_path / "languages.npz")
    docs = documents(spark, [(1, generate_text(1, 50)), (2, "123")])
    with pytest.warns(UserWarning, match="knows no language"):
        assert corpus_pipeline.identify_language(spark, docs, "").count() == 2
    save_model(
        spark,
        fit_language_model(
            documents(spark, [(n, generate_text(n, 50), "aa") for n in range(10)])
        ),
        path,
    )
    spark.conf.set(corpus_pipeline.LANGUAGE_MODEL, path)
    assert [
        row.doc_id
        for row in corpus_pipeline.identify_language(spark, docs, "").collect()
    ] == [1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result.collect() == []
    )
