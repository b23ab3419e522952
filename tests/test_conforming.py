"""Tests that every source is cast to the declared schema or rejected."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playledger.analyses.queries import finance_revenue_book
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse
from playledger.sources.conversions import lossless_cast_sql
from playledger.sources.deliveries import inspect_deliveries
from playledger.sources.feeds import (
    FeedStream,
    NonconformingFeedError,
    conform,
    read_feed,
)
from tests.builders import at, values


def test_missing_column_error_names_the_column(spark, studio, tmp_path):
    valid_df = studio(transactions=[{}]).raw("raw_transactions")
    path = str(tmp_path / "raw_transactions.parquet")
    valid_df.write.parquet(path)
    finance_revenue_book(spark, str(tmp_path))
    valid_df.withColumnRenamed("platform_fee_usd", "fee").write.parquet(
        path, mode="overwrite"
    )
    with pytest.raises(
        NonconformingFeedError,
        match="raw_transactions lacks the column platform_fee_usd",
    ):
        finance_revenue_book(spark, str(tmp_path))
    with pytest.raises(NonconformingFeedError, match="platform_fee_usd"):
        FeedStream(spark, str(tmp_path), "raw_transactions")


def test_catalog_feeds_with_different_types_build_the_same_table(spark, awkward_dir):
    for feed in ("raw_play_sessions", "raw_players", "raw_releases"):
        df = read_feed(spark, awkward_dir, feed)
        narrow_types = {"levels_completed": "int", "qa_bug_count": "int"}
        columns = (
            F.col(name).cast(narrow_types.get(name, "string")).alias(name.upper())
            for name in reversed(df.columns)
        )
        df.select(*columns, F.lit(1).alias("extra")).createOrReplaceGlobalTempView(feed)
    stored_df = Warehouse(spark).store(
        "session_facts", Studio.from_catalog(spark, "global_temp")
    )
    assert values(stored_df) == values(
        Studio.from_parquet(spark, awkward_dir).session_facts
    )


@pytest.mark.parametrize("value", ["'n/a'", "1.5", "1e30"])
def test_lossy_cast_error_names_the_column(studio, value):
    df = studio(reviews=[{}]).raw("raw_reviews").withColumn("rating", F.expr(value))
    with pytest.raises(Exception, match="raw_reviews has a value in rating"):
        conform(df, "raw_reviews").collect()


CAST_CASES_BY_TYPE = {
    "decimal(12,2)": {
        "1.005": None,
        "1." + "0" * 50 + "1": None,
        "1e-3": None,
        "1e10": None,
        "": None,
        " +1.500 ": "1.50",
        "-.5": "-0.50",
        "1005E-2": "10.05",
        "0E-10": "0.00",
    },
    "bigint": {
        "1.005": None,
        "9223372036854775808": None,
        "1200.0": "1200",
        "12e2": "1200",
        "-7": "-7",
    },
    "decimal(38,0)": {"9" * 38: "9" * 38, "9" * 37 + ".5": None},
    "timestamp_ntz": {
        "2026-01-01T00:30:00+05:00": "2025-12-31 19:30:00",
        "2026-03-08 02:30:00.25Z": "2026-03-08 02:30:00.25",
        "2026-07-01 12:00:00 America/New_York": "2026-07-01 16:00:00",
        "2026-03-08 02:30:00": "2026-03-08 02:30:00",
        "2026-01-01": "2026-01-01 00:00:00",
        "2026-01-01 00:00:00.1234567": None,
        "12:30:00+05:00": None,
    },
    "date": {
        "2026-01-01": "2026-01-01",
        "2026-01-01 00:00:00": "2026-01-01",
        "2026-01-01 12:00": None,
        "2026-01-01 x": None,
    },
}


@pytest.mark.parametrize("wanted", CAST_CASES_BY_TYPE)
def test_strings_are_cast_only_when_lossless(spark, wanted):
    strings_df = spark.range(1).select(
        F.explode(F.lit(list(CAST_CASES_BY_TYPE[wanted]))).alias("text")
    )
    converted_df = strings_df.selectExpr(
        "text", f"string({lossless_cast_sql('text', StringType(), wanted)})"
    )
    assert dict(converted_df.collect()) == CAST_CASES_BY_TYPE[wanted]


def test_timezone_aware_timestamps_are_converted_to_utc(studio):
    df = studio(reviews=[{}]).raw("raw_reviews")
    df = df.withColumn("reviewed_at", F.expr("timestamp '2026-11-01 04:00:00Z'"))
    assert values(conform(df, "raw_reviews"), "reviewed_at") == [at("2026-11-01 04:00")]


def test_inspect_deliveries_reports_problems_without_raising(spark, studio):
    valid_df = studio(platforms=[{"storefront_fee_rate": "0.3"}] * 2).raw(
        "raw_platforms"
    )
    invalid_df = valid_df.drop("platform_family").withColumn(
        "storefront_fee_rate", F.lit("much")
    )
    string_rate_df = valid_df.withColumn("storefront_fee_rate", F.lit("0.30"))
    report = inspect_deliveries(
        spark,
        {
            ("raw_platforms", "faulty"): invalid_df,
            ("raw_platforms", "text"): string_rate_df,
        },
    )
    assert values(report.drop("feed")) == [
        ("faulty", "platform", None, False, None, None, None, None),
        ("faulty", "platform_family", "missing", False, None, None, None, None),
        (
            "faulty",
            "storefront_fee_rate",
            "unconvertible",
            False,
            None,
            None,
            None,
            None,
        ),
        ("text", "platform", None, True, "string", 2, 0, 2),
        ("text", "platform_family", None, True, "string", 2, 2, 0),
        ("text", "storefront_fee_rate", None, True, "decimal(4,3)", 2, 0, 1),
    ]
