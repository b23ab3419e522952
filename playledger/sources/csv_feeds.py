"""The CSV exchange format for feeds.

Files are UTF-8 with a header and CRLF line endings. An empty field is null, booleans are ``True`` and
``False``, and timestamps have second precision and no time zone. A field is quoted only when it contains a
comma, a quote or a line break, and embedded quotes are doubled.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.concurrency import run_concurrently
from playledger.functions.numbers import zero_if_null
from playledger.operators.joins import union_all
from playledger.sources.csv_ranges import RANGE_BYTES, split_records
from playledger.sources.direct import can_open
from playledger.sources.feeds import FEEDS, SCHEMAS, get_declared_types
from playledger.sources.folders import Versions, list_files, path_of
from playledger.sources.tables import Contract, Table

LINE_END = "\r\n"

# monotonically_increasing_id() stores the row number within each partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33
_CSV_PARSE_OPTIONS = {
    "mode": "FAILFAST",
    "escape": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_MIN_RANGES_TO_SPLIT = 4


def _format_csv_field(column: str, data_type: str) -> Column:
    text = F.col(column).cast("string")
    if data_type == "string":
        quote = F.lit('"')
        needs_quotes = (
            text.contains(",")
            | text.contains('"')
            | text.contains("\r")
            | text.contains("\n")
        )
        text = F.when(
            needs_quotes, F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
        ).otherwise(text)
    elif data_type == "boolean":
        text = F.when(F.col(column), "True").when(~F.col(column), "False")
    elif data_type == "timestamp_ntz":
        text = F.substring_index(text, ".", 1)
    return F.coalesce(text, F.lit(""))


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to the new folder ``path``, one file per partition and without a shuffle.

    Records are formatted with column expressions and written as text, because Spark's CSV writer rewrites
    line breaks inside quoted fields when the line separator is CRLF.
    """
    header = ",".join(df.columns)
    if df.isEmpty():
        lines_df = df.sparkSession.range(0, 1, 1, 1).select(F.lit(header))
    else:
        is_first_in_partition = (
            F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
        )
        record = F.concat_ws(
            ",", *(_format_csv_field(name, data_type) for name, data_type in df.dtypes)
        )
        lines_df = df.select(
            F.concat_ws(LINE_END, F.when(is_first_in_partition, header), record)
        )
    lines_df.write.option("maxRecordsPerFile", 0).text(path, lineSep=LINE_END)


def read_csv_feed(
    spark: SparkSession,
    folder: str,
    feed: str,
    line_end: str = LINE_END,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the file or folder ``<folder>/<feed>.csv`` with the feed's declared schema.

    A header or type mismatch fails the job. A file several times larger than ``range_bytes`` is split across
    tasks, which yields the same rows, unless it is compressed or Python tasks cannot open it.
    """
    path = f"{folder}/{feed}.csv"
    file_sizes = dict(list_files(spark, path).select("file", "size").collect())
    large_files = {
        file: size
        for file, size in file_sizes.items()
        if size > _MIN_RANGES_TO_SPLIT * range_bytes and file.endswith((".csv", ".txt"))
    }
    if (
        not large_files
        or line_end not in (LINE_END, "\n")
        or not can_open(min(large_files))
    ):
        return _read_whole_files(spark, [path], feed, line_end)
    records_df, unsplittable_files = split_records(
        spark, large_files, list(get_declared_types(feed)), range_bytes
    )
    # Wrap from_csv in a generator so each record is parsed once, rather than again for every filter on its columns.
    parsed_df = records_df.select(
        F.inline(F.array(F.from_csv("record", SCHEMAS[feed], _CSV_PARSE_OPTIONS)))
    )
    unsplit_paths = [
        path_of(file)
        for file in file_sizes
        if file in unsplittable_files or file not in large_files
    ]
    return (
        parsed_df.union(_read_whole_files(spark, unsplit_paths, feed, line_end))
        if unsplit_paths
        else parsed_df
    )


def _read_whole_files(
    spark: SparkSession, paths: list[str], feed: str, line_end: str = LINE_END
) -> DataFrame:
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "lineSep": line_end,
    }
    return spark.read.csv(paths, schema=SCHEMAS[feed], **options, **_CSV_PARSE_OPTIONS)


def export_feeds(
    spark: SparkSession, feeds: Mapping[str, DataFrame], target_path: str
) -> str:
    """Write one CSV folder per feed, and return their parent folder.

    The export is published atomically and supersedes any earlier export in ``target_path``.
    """
    with Versions(spark, target_path).publishing("export") as export:
        run_concurrently(
            spark,
            lambda feed: write_csv_feed(feeds[feed], f"{export.path}/{feed}.csv"),
            feeds,
        )
    return export.path


def resolve_latest_export(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published export in ``folder``, or ``folder`` itself if there is none."""
    latest = Versions(spark, folder).latest()
    return latest.path if latest else folder


def measure_export(
    spark: SparkSession, folder: str, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    """Return each feed's header, record count and size in bytes excluding headers, measured from the files."""
    record_dfs = []
    for feed in feeds:
        df = _read_whole_files(spark, [f"{folder}/{feed}.csv"], feed)
        label_exprs = (f"'{feed}' as feed", f"'{','.join(df.columns)}' as header")
        record_dfs.append(
            df.selectExpr(*label_exprs, "_metadata.file_path", "_metadata.file_size")
        )
        # Add a placeholder row with no file so that empty feeds still appear in the result.
        record_dfs.append(spark.range(0, 1, 1, 1).selectExpr(*label_exprs))
    files_df = (
        union_all(record_dfs)
        .groupBy("feed", "header", "file_path", "file_size")
        .agg(F.count("file_path").alias("n"))
    )
    return files_df.groupBy("feed", "header").agg(
        F.sum("n").alias("record_count"),
        zero_if_null(
            F.sum(F.col("file_size") - F.octet_length("header") - len(LINE_END))
        ).alias("record_bytes"),
    )


def get_raw_table(spark: SparkSession, folder: str, feed: str) -> Table:
    """Return the raw table that the loader maintains for ``feed``."""
    return Table(spark, f"{folder}/{feed}", Contract(SCHEMAS[feed]))


def load_feeds(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    feeds: Iterable[str] = FEEDS,
    line_end: str = LINE_END,
) -> dict[str, DataFrame]:
    """Load each CSV feed into its raw table, overwriting the contents so that reloading is idempotent."""
    folder = resolve_latest_export(spark, source_path)

    def load_feed(feed: str) -> DataFrame:
        return get_raw_table(spark, target_path, feed).replace(
            read_csv_feed(spark, folder, feed, line_end)
        )

    return run_concurrently(spark, load_feed, feeds)
