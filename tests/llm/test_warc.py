import base64
import gzip
import hashlib
import io
import random
import re
from functools import partial

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from playledger.llm.page_archive import archive_inventory, archive_pages
from playledger.llm.queries import archived_pages, read_table
from playledger.llm.warc import WarcReader, read_warc, write_warc
from playledger.llm.warc_records import compress_gzip_member, read_records, record_bytes
from tests.llm.corpus import generate_text, with_conflicting_columns

# Records as a third-party tool might write them. The site and its content are synthetic.
CHUNKED_RESPONSE = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nnot\r\n5;x\r\n here\r\n0\r\n\r\n"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n\tline\r\nNote: again\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://example.com/a\r\n"
    b"Content-Type: application/http; msgtype=response\r\n"
    b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE),
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://example.org/b\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]
COMPRESSION_LAYOUTS = {
    "plain": b"".join,
    "one member": lambda records: gzip.compress(b"".join(records)),
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "members with lengths": lambda records: b"".join(
        compress_gzip_member(record, 1) for record in records
    ),
}


def blocks(archive, indices):
    records = read_records(io.BytesIO(archive), len(archive))
    return [record.block.read() for i, record in enumerate(records) if i in indices]


def reference_inventory(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        is_revisit = (
            len(payload) >= min_revisit_bytes
            and matching_ids
            and page_id != max(matching_ids)
        )
        type_and_ref = (
            ("revisit", max(matching_ids)) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.fixture(scope="module")
def foreign_folder(tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl")
    (crawl_dir / "deeper").mkdir()
    (crawl_dir / "a.warc").write_bytes(
        COMPRESSION_LAYOUTS["plain"](THIRD_PARTY_RECORDS)
    )
    (crawl_dir / "deeper" / "b.warc.gz").write_bytes(
        COMPRESSION_LAYOUTS["members"](THIRD_PARTY_RECORDS)
    )
    (crawl_dir / ".draft.warc.gz").write_bytes(b"unfinished")
    return crawl_dir


@pytest.mark.parametrize("layout", COMPRESSION_LAYOUTS)
def test_any_blocks_can_be_read_or_skipped(layout):
    rng = random.Random(0)
    contents = [
        rng.randbytes(size) for size in (0, 1, 900, 1100, 70_000, 600_000, 5)
    ] + [THIRD_PARTY_RECORDS[0], b"a" * 10**6]
    archive = COMPRESSION_LAYOUTS[layout](
        [record_bytes([("WARC-Type", "resource")], block) for block in contents]
    )
    for count in range(len(contents) + 1):
        indices = sorted(rng.sample(range(len(contents)), count))
        assert blocks(archive, indices) == [contents[i] for i in indices]
    for indices in ([], range(len(contents))):
        with pytest.raises(ValueError, match="cut short"):
            blocks(archive[:-300], indices)


def test_skipped_block_is_not_decompressed():
    large, small = (
        compress_gzip_member(record_bytes([], block), 1)
        for block in (generate_text(0, 50_000).encode(), b"fine")
    )
    # Corrupt the end of the first gzip member so that decompressing it fails.
    archive = large[:-5000] + bytes(5000) + small
    assert blocks(archive, [1]) == [b"fine"]
    with pytest.raises(ValueError):
        blocks(archive, [0, 1])


def test_payload_is_not_decompressed_when_http_headers_fail_predicate(spark, tmp_path):
    def make_response(status, mime_type, body):
        header = f"HTTP/1.1 {status} -\r\nContent-Type: {mime_type}\r\n\r\n"
        return compress_gzip_member(
            record_bytes(
                [("Content-Type", "application/http")], header.encode() + body
            ),
            1,
        )

    # Corrupt the ends of the two excluded payloads so that decompressing them fails.
    excluded = [
        make_response(*header, generate_text(0, 50_000).encode())
        for header in ((404, "text/html"), (200, "image/png"))
    ]
    matching = make_response(200, "Text/HTML; charset=latin-1", b"caf\xe9")
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member[:-5000] + bytes(5000) for member in excluded) + matching
    )
    read_archive = partial(
        read_warc, spark, str(tmp_path), ["http_status", "mime_type", "text"]
    )
    assert read_archive(
        where="http_status = 200 and mime_type = 'text/html'"
    ).collect() == [(200, "text/html", "café")]
    assert read_warc(spark, str(tmp_path), ["http_status"]).collect() == [
        (404,),
        (200,),
        (200,),
    ]
    with pytest.raises(Exception, match="not a sound archive"):
        read_archive().collect()


def test_predicates_on_custom_fields_are_pushed_down(spark, foreign_folder):
    filtered_df = read_warc(
        spark,
        str(foreign_folder),
        ["record_type"],
        {"note": "NOTE"},
        "note like 'folded%'",
    )
    assert not re.search(
        "Filter .*note", filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert filtered_df.collect() == 2 * [("warcinfo", "folded line, again")]
    with pytest.raises(ValueError, match="payload"):
        read_warc(spark, str(foreign_folder), fields={"payload": "Note"})


def test_reads_third_party_archives(spark, foreign_folder):
    rows = sorted(read_warc(spark, str(foreign_folder)).collect())
    expected = [
        (0, "warcinfo", None, b"hi"),
        (1, "response", 404, b"not here"),
        (2, "request", None, b""),
    ]
    assert [
        (row.position, row.record_type, row.http_status, row.payload) for row in rows
    ] == 2 * expected
    assert rows[0].headers["note"] == "folded line, again"


@pytest.mark.parametrize(
    ("condition", "positions"),
    [
        ("record_type in ('response', 'warcinfo') and content_length > 2", [1]),
        ("target_uri not like '%.com/%'", [2]),
        ("not target_uri <=> 'http://example.com/a' and refers_to is null", [0, 2]),
        ("target_uri like 'http%' and http_status = 404", [1]),
        ("not http_status <=> 404 and mime_type is null", [0, 2]),
        ("http_status not in (200, 301)", [1]),
    ],
)
def test_predicate_pushdown(spark, foreign_folder, condition, positions):
    filtered_df = read_warc(spark, str(foreign_folder / "a.warc"), where=condition)
    assert (
        "PushedFilters: []"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [row.position for row in filtered_df.collect()] == positions


def test_predicates_do_not_leak_between_queries(spark, foreign_folder):
    records_df = read_warc(spark, str(foreign_folder), ["record_type"])
    assert records_df.filter("record_type = 'request'").count() == 2
    assert records_df.count() == 6


def test_dataframe_can_be_filtered_twice_in_one_query(spark, foreign_folder):
    records_df = read_warc(
        spark, str(foreign_folder / "a.warc"), ["record_type"], where="position > 0"
    )
    union_df = records_df.filter("record_type = 'request'").union(
        records_df.filter("record_type <> 'request'")
    )
    assert sorted(union_df.collect()) == [("request",), ("response",)]


def test_reader_assigns_each_file_to_one_partition_and_pushes_only_header_filters(
    foreign_folder,
):
    for parallelism, sizes in ((1, [2]), (8, [1, 1])):
        reader = WarcReader(foreign_folder.as_uri(), StructType(), parallelism)
        assert [len(partition.value) for partition in reader.partitions()] == sizes
    header_filters = [
        datasource.EqualTo(("record_type",), "response"),
        datasource.EqualTo(("http_status",), 200),
    ]
    payload_filter = datasource.Not(datasource.EqualTo(("text",), ""))
    assert reader.pushFilters([*header_filters, payload_filter]) == [payload_filter]


def test_output_files_roll_over_and_are_standard_gzip(spark, tmp_path):
    columns = (
        "'resource' record_type",
        "string(id) record_id",
        "'2026-01-01T00:00:00Z' date",
        "binary('x') payload",
    )
    write_warc(
        spark.range(0, 20, numPartitions=1).selectExpr(*columns),
        str(tmp_path),
        file_bytes=1000,
    )
    contents = [gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()]
    assert (
        len(contents) > 2
        and b"".join(contents).count(b"Content-Length: 1\r\n\r\nx\r\n\r\n") == 20
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark_at_scale, tmp_path, min_revisit_bytes):
    pages = [
        (page_id, f"http://example.com/{page_id}", "<p>common é</p>")
        for page_id in range(300)
    ]
    pages += [
        (-1, None, None),
        (-2, "", ""),
        (None, "x", "abc"),
        (400, "x", "abc"),
        (None, "x", "no id at all"),
    ]
    pages += [
        (401, "x", "twice"),
        (401, "x", "twice"),
        (399, "x", "twice"),
        (402, "x", generate_text(0, 200_000)),
    ]
    # Synthetic page that attempts header injection through its URL and record injection through its body.
    pages += [
        (
            403,
            "http://example.com/\r\nWARC-Type: revisit",
            THIRD_PARTY_RECORDS[0].decode(),
        )
    ]
    pages_df = spark_at_scale.createDataFrame(
        pages, "page_id long, url string, html string"
    )
    archive_pages(with_conflicting_columns(pages_df), str(tmp_path), min_revisit_bytes)
    actual = map(tuple, archive_inventory(spark_at_scale, str(tmp_path)).collect())
    assert sorted(actual, key=str) == sorted(
        reference_inventory(pages, min_revisit_bytes), key=str
    )


def test_empty_input_returns_empty_inventory(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], "page_id long, url string, html string"),
        str(tmp_path / "new"),
    )
    assert archive_inventory(spark, str(tmp_path / "new")).collect() == []


def test_archived_pages_match_reference_on_sample_data(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.001", "pages").collect()
    assert sorted(
        map(tuple, archived_pages(spark, f"{data_root}/sf0.001").collect())
    ) == sorted(reference_inventory(pages))
