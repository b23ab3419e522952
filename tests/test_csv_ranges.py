"""Tests that reading a CSV file in byte ranges returns the same rows as reading it whole."""

import csv
import io

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playledger.sources.csv_feeds import read_csv_feed
from playledger.sources.csv_ranges import read_records_in_range
from playledger.sources.feeds import get_declared_types
from tests.builders import values

FEED = "raw_releases"
NOTES = [
    "",
    " padded ",
    'say "hi", twice',
    "one\r\ntwo\nthree\r",
    '"\r\n"',
    "a\\b é",
    "R9,T1\r\n" * 300,
    "#",
    "\x00",
]


def render_csv(records, line_end="\r\n"):
    csv.writer(buffer := io.StringIO(), lineterminator=line_end).writerows(records)
    return buffer.getvalue().encode()


def releases(notes, line_end="\r\n"):
    common_fields = "T1", "1.0", "2026-03-08 02:30:00", "minor"
    rows = [
        [f"R{n}", *common_fields, note, n, "", 0, "True", ""]
        for n, note in enumerate(notes)
    ]
    return render_csv([get_declared_types(FEED), *rows], line_end)


@given(
    st.lists(st.lists(st.text('a,"\r\né', max_size=6), min_size=2, max_size=2)),
    st.integers(1, 30),
    st.booleans(),
)
def test_every_record_is_read_once_for_any_range_size(
    records, range_bytes, omit_final_newline
):
    content = render_csv([["x", "y"], *records]).removesuffix(
        b"\r\n" if omit_final_newline else b""
    )
    actual = [
        record
        for start in range(0, len(content), range_bytes)
        for record in read_records_in_range(
            pa.BufferReader(content),
            start,
            range_bytes,
            content.count(b'"', 0, start) % 2 == 1,
        )
    ]
    assert [record.as_py().encode() for record in actual] == [
        render_csv([record])[:-2] for record in records
    ]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_split_read_matches_whole_file_read(spark, tmp_path, line_end):
    notes = [note for note in NOTES if line_end == "\r\n" or "\r" not in note] * 40
    (tmp_path / f"{FEED}.csv").write_bytes(
        releases(notes, line_end) + line_end.encode()
    )
    split_df = read_csv_feed(spark, str(tmp_path), FEED, line_end, range_bytes=700)
    assert split_df.select(F.spark_partition_id()).distinct().count() > 1
    assert values(split_df) == values(
        read_csv_feed(spark, str(tmp_path), FEED, line_end)
    )
    assert set(values(split_df, "release_notes")) == {note or None for note in notes}


def test_unsplittable_files_fall_back_to_whole_file_read(spark, tmp_path):
    (feed_dir := tmp_path / f"{FEED}.csv").mkdir()
    (feed_dir / "usual.csv").write_bytes(releases(NOTES))
    (feed_dir / "stray.csv").write_bytes(
        releases(["5 inch disk"] * 40).replace(b" inch", b'"')
    )
    (feed_dir / "noncharacter.csv").write_bytes(releases([f"a{chr(0xFFFF)}b"] * 40))
    rows = values(read_csv_feed(spark, str(tmp_path), FEED, range_bytes=100))
    assert len(rows) == 89 and rows == values(read_csv_feed(spark, str(tmp_path), FEED))


@pytest.mark.parametrize(
    ("old", "new"), [(b"title_id", b"game_id"), (b"True", b"Maybe"), (b",minor", b"")]
)
def test_invalid_header_or_record_fails_the_job(spark, tmp_path, old, new):
    (tmp_path / f"{FEED}.csv").write_bytes(releases(NOTES).replace(old, new, 1))
    with pytest.raises(Exception, match="header|MALFORMED"):
        read_csv_feed(spark, str(tmp_path), FEED, range_bytes=100).collect()
