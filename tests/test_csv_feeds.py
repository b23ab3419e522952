"""Byte-level and round-trip tests for the CSV exchange format."""

import csv
import io
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playledger.plans.studio import Studio
from playledger.sources.csv_feeds import (
    resolve_latest_export,
    export_feeds,
    load_feeds,
    measure_export,
    read_csv_feed,
)
from playledger.sources.feeds import FEEDS
from playledger.sources.queries import export_csv_feeds
from tests.builders import values

HEADER = "platform,platform_family,storefront_fee_rate"


def as_exchanged(value):
    """Apply the format's two lossy conversions: drop fractional seconds and convert empty strings to null."""
    if isinstance(value, datetime):
        return value.replace(microsecond=0)
    return None if value == "" else value


def read_expected_records(data_dir, feed):
    return [
        tuple(map(as_exchanged, row.values()))
        for row in pq.read_table(f"{data_dir}/{feed}.parquet").to_pylist()
    ]


def list_part_files(export_dir, feed):
    return sorted(Path(export_dir, f"{feed}.csv").glob("part-*"))


@pytest.fixture(scope="module")
def export(spark, awkward_dir, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("export"))
    return target_dir, values(export_csv_feeds(spark, awkward_dir, target_dir))


def test_exported_bytes_match_stdlib_csv_writer(spark, awkward_dir, export):
    target_dir, export_stats = export
    expected = []
    for feed in sorted(FEEDS):
        header = ",".join(pq.read_schema(f"{awkward_dir}/{feed}.parquet").names)
        buffer = io.StringIO()
        csv.writer(buffer).writerows(rows := read_expected_records(awkward_dir, feed))
        (file,) = list_part_files(resolve_latest_export(spark, target_dir), feed)
        assert file.read_bytes() == f"{header}\r\n{buffer.getvalue()}".encode()
        expected.append((feed, header, len(rows), len(buffer.getvalue().encode())))
    assert export_stats == expected


def test_loading_an_export_round_trips_and_is_idempotent(
    spark, awkward_dir, export, tmp_path
):
    for _ in range(2):
        load_feeds(spark, export[0], str(tmp_path))
    loaded = Studio.from_loaded(spark, str(tmp_path))
    for feed in FEEDS:
        assert Counter(values(loaded.raw(feed))) == Counter(
            read_expected_records(awkward_dir, feed)
        )


def test_every_file_has_a_header_and_a_new_export_replaces_the_old(
    spark, studio, tmp_path
):
    for count in (9, 2, 0):
        df = (
            studio(platforms=[{"storefront_fee_rate": "0.3"}] * count)
            .raw("raw_platforms")
            .repartition(3)
        )
        export_dir = export_feeds(spark, {"raw_platforms": df}, str(tmp_path))
        assert {
            file.read_text().splitlines()[0]
            for file in list_part_files(export_dir, "raw_platforms")
        } == {HEADER}
        assert Studio.from_csv(spark, str(tmp_path)).platforms.count() == count
        sizes = values(
            measure_export(spark, export_dir, ["raw_platforms"]),
            "record_count",
            "record_bytes",
        )
        assert sizes == [(count, count * len("P1,,0.300\r\n"))]


def test_reads_single_file_with_lf_line_endings(spark, tmp_path):
    (tmp_path / "raw_platforms.csv").write_bytes(f'{HEADER}\nNA,"a\r\nb",\n'.encode())
    assert values(
        read_csv_feed(spark, str(tmp_path), "raw_platforms", line_end="\n")
    ) == [("NA", "a\r\nb", None)]


@pytest.mark.parametrize(
    "text",
    [
        # Each file is corrupted on purpose for this test.
        "platform,family,storefront_fee_rate\r\npc,pc,0.3",
        "platform_family,platform,storefront_fee_rate\r\npc,pc,0.3",
        f"{HEADER}\r\npc,pc,thirty",
        f"{HEADER}\r\npc,pc,30.0",
        f"{HEADER}\r\npc,pc",
        f"{HEADER}\r\npc,pc,0.3,extra",
    ],
)
def test_malformed_file_fails_the_load_and_stores_nothing(spark, tmp_path, text):
    (tmp_path / "raw_platforms.csv").write_bytes(f"{text}\r\n".encode())
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_feeds(spark, str(tmp_path), str(tmp_path / "raw"), ["raw_platforms"])
    with pytest.raises(FileNotFoundError):
        Studio.from_loaded(spark, str(tmp_path / "raw")).raw("raw_platforms")
