"""Tests for per-file schema validation of feeds in batch reads, streaming and ingestion."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playledger.plans.studio import Studio
from playledger.sources import footers
from playledger.sources.changelog import ChangeLog
from playledger.sources.feeds import NonconformingFeedError, read_feed
from playledger.sources.ingest import FeedStore, ingest_feeds
from playledger.streaming.revenue import DailyRevenueStream
from tests.builders import at, make_feed_table, on, values

FEED, FEE = "raw_transactions", "platform_fee_usd"


def sale(transaction_id, **overrides):
    """Build a one-transaction table with a fee of 3. Overrides add or replace columns, using inferred types."""
    table = make_feed_table(FEED, [{"transaction_id": transaction_id, FEE: 3}])
    for column, value in overrides.items():
        table = table.drop_columns({column} & {*table.column_names}).append_column(
            column, pa.array([value])
        )
    return table


@pytest.fixture
def landing(tmp_path):
    (feed_dir := tmp_path / "a landing" / f"{FEED}.parquet").mkdir(parents=True)
    return feed_dir


def test_rejects_later_file_with_missing_column(spark, landing):
    pq.write_table(sale("a"), landing / "1.parquet")
    assert read_feed(spark, str(landing.parent), FEED).count() == 1
    pq.write_table(sale("b").rename_columns({FEE: "fee"}), landing / "2.parquet")
    with pytest.raises(
        NonconformingFeedError, match=f"{FEED} lacks the column {FEE} in .*2.parquet"
    ):
        read_feed(spark, str(landing.parent), FEED)


def test_files_with_different_column_types_are_cast_to_the_schema(spark, landing):
    files = {
        "1": sale("a"),
        "[2] %": sale("b", platform_fee_usd="4.0"),
        "3": sale("c", platform_fee_usd=5),
    }
    for name, table in files.items():
        pq.write_table(table, landing / f"{name}.parquet")
    assert values(read_feed(spark, str(landing.parent), FEED), FEE) == [3, 4, 5]


def test_reads_partition_columns_from_directory_names(spark, landing):
    for platform, table in {
        "pc": sale("a"),
        "tv": sale("b", platform_fee_usd="3"),
    }.items():
        (landing / f"platform={platform}").mkdir()
        pq.write_table(
            table.drop_columns("platform"),
            landing / f"platform={platform}" / "0.parquet",
        )
    assert values(read_feed(spark, str(landing.parent), FEED), "platform") == [
        "pc",
        "tv",
    ]


@pytest.mark.parametrize(
    "reachable", [True, False], ids=["on the executors", "through Hadoop"]
)
def test_detects_one_invalid_file_among_many(spark, landing, monkeypatch, reachable):
    for index in range(80):
        pq.write_table(
            sale("a").drop_columns([FEE] if index == 57 else []),
            landing / f"{index}.parquet",
        )
    monkeypatch.setattr(
        footers, *(("read_tail", None) if reachable else ("can_open", lambda _: False))
    )
    with pytest.raises(NonconformingFeedError, match=f"{FEE} in .*/57.parquet"):
        read_feed(spark, str(landing.parent), FEED)


def test_running_stream_fails_before_storing_an_invalid_file(spark, landing, tmp_path):
    pq.write_table(sale("a"), landing / "1.parquet")
    job = DailyRevenueStream(spark, str(landing.parent), str(tmp_path / "job"))
    query = job.start(every="0.2 seconds", partitions=1)
    try:
        query.processAllAvailable()
        initial_rows = values(job.result())
        pq.write_table(sale("b").drop_columns(FEE), tmp_path / "2.parquet")
        (tmp_path / "2.parquet").rename(landing / "2.parquet")
        with pytest.raises(Exception, match=f"{FEED} lacks the column {FEE}"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert len(initial_rows) == 1 and values(job.result()) == initial_rows


def test_ingest_stores_valid_files_once_and_quarantines_invalid_files(
    spark, landing, tmp_path
):
    files = {
        "sound": pa.concat_tables([sale("a")] * 2),
        "zoned": sale("b", _loaded_at="2026-02-01T03:00:00+05:00"),
        "text": sale("c", platform_fee_usd="1.50"),
        "rounded": pa.concat_tables(
            [sale("d", platform_fee_usd="2"), sale("e", platform_fee_usd="1.005")]
        ),
        "renamed": sale("f").rename_columns({FEE: "fee"}),
    }
    for name, table in files.items():
        pq.write_table(table, landing / name)
    # Simulate an interrupted upload with a truncated file.
    (landing / "cut off").write_bytes((landing / "sound").read_bytes()[:-20])
    for _ in range(2):
        (store,) = ingest_feeds(
            spark, str(landing.parent), str(tmp_path / "stored")
        ).values()
    assert values(store.rows(), "transaction_id", FEE) == [
        ("a", 3),
        ("a", 3),
        ("b", 3),
        ("c", 1.5),
    ]
    assert values(store.rows(), "_loaded_at")[0] == at("2026-01-31 22:00")
    quarantine_df = store.quarantine().selectExpr(
        "*", "substring_index(file, '/', -1) as name"
    )
    assert values(
        quarantine_df, "name", "feed", "problem", "column_name", "rows_delivered"
    ) == [
        ("cut%20off", FEED, "unreadable", None, None),
        ("renamed", FEED, "missing", FEE, 1),
        ("rounded", FEED, "unconvertible", FEE, 2),
    ]

    pq.write_table(sale("f"), landing / "renamed")
    pq.write_table(sale("g"), landing / "sound")
    store.ingest(str(landing))
    stored_df = Studio.from_ingested(spark, str(tmp_path / "stored")).raw(FEED)
    assert (
        values(stored_df, "transaction_id") == list("aabcf")
        and store.quarantine().count() == 2
    )


def test_files_with_incompatible_schemas_do_not_block_ingestion(
    spark, landing, tmp_path
):
    files = [
        sale(
            "a",
            note=[1],
            sku_id=None,
            is_first_purchase=1,
            transaction_at=on("2026-01-01"),
        ),
        sale("b", _loaded_at=1_800_000_000),
        sale("c", title_id={"name": "T1"}),
        sale("d", _loaded_at=pa.scalar(1, pa.timestamp("ns"))),
        sale("e", PLATFORM="tv"),
    ]
    for index, table in enumerate(files):
        pq.write_table(table, landing / str(index))
    store = FeedStore(spark, str(tmp_path / "stored"), FEED)
    store.ingest(str(landing))
    assert values(store.rows(), "sku_id", "is_first_purchase", "transaction_at") == [
        (None, True, at("2026-01-01"))
    ]
    assert [
        row[1:] for row in values(store.quarantine(), "file", "problem", "column_name")
    ] == [
        ("unconvertible", "_loaded_at"),
        ("unconvertible", "title_id"),
        ("unreadable", None),
        ("unreadable", None),
    ]


def test_failed_ingest_commits_nothing_and_retry_adds_no_duplicates(
    spark, landing, tmp_path, monkeypatch
):
    pq.write_table(sale("a"), landing / "1.parquet")
    store = FeedStore(spark, str(tmp_path / "stored"), FEED)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ChangeLog, "upsert", lambda *_: 1 / 0)
        store.ingest(str(landing))
    assert store.rows().isEmpty()
    store.ingest(str(landing))
    assert values(store.rows(), "transaction_id") == ["a"]
