"""Entry point for exporting the Parquet feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.csv_feeds import export_feeds, measure_export
from playledger.sources.feeds import FEEDS, read_feed
from playledger.sources.folders import create_scratch_folder


def export_csv_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export every feed as CSV, and return the header, record count and size in bytes of each export."""
    feeds = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    return measure_export(
        spark,
        export_feeds(spark, feeds, target or create_scratch_folder(spark, "export")),
    )
