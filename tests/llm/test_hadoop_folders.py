"""Tests for shared directories that are only accessible through the Hadoop FileSystem API."""

from weakref import WeakSet

import pytest
from pyarrow import fs

from playledger import shipping
from playledger.llm.collocations import CollocationSettings, mine_collocations
from playledger.llm.files import contains_files
from playledger.llm.postings import build_index
from playledger.llm.search import search
from playledger.llm.secret_scan import find_secrets
from playledger.sources import direct
from playledger.sources.folders import read_tail
from tests.builders import values
from tests.llm.corpus import documents


def test_operators_run_on_viewfs(spark, tmp_path, monkeypatch):
    spark, py_files = spark.newSession(), []
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.corpus.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        "playledger.sources.folders.shared_folder", lambda _: "viewfs://corpus/shared"
    )
    monkeypatch.setattr(shipping, "_shipped_to", WeakSet())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", py_files.append)
    docs = documents(spark, [(1, "new york, new york"), (2, "old town")])
    assert values(find_secrets(docs), "spans") == [[], []]
    assert values(
        mine_collocations(docs, CollocationSettings(max_words=2, min_count=2)), "phrase"
    ) == ["new york"]
    assert values(
        search(build_index(docs), docs.selectExpr("doc_id as item_id", "text")),
        "doc_id",
    ) == [1, 2]
    assert py_files[0].startswith("viewfs:") and read_tail(
        spark, py_files[0], 22
    ).startswith(b"PK")


def test_uri_scheme_is_translated_or_reported_as_unsupported(monkeypatch):
    with pytest.raises(
        direct.UnsupportedFileSystemError, match="cannot open viewfs://corpus/shared"
    ):
        contains_files("viewfs://corpus/shared")
    monkeypatch.setattr(fs, "FileSystem", type("Recording", (), {"from_uri": str}))
    assert direct.resolve_file_system("s3a://example/a b") == "s3://example/a%20b"
