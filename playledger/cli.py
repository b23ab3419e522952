"""Command-line interface. Run ``python -m playledger <command>``, or pass this file to ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from playledger.catalog import QUERIES, STREAMS
from playledger.functions.dates import GRAINS
from playledger.metrics.bitmaps import DailySummaries
from playledger.metrics.definitions import METRICS
from playledger.metrics.queries import MetricRequest, run_metric_request
from playledger.operators.joins import union_all
from playledger.plans.build import CONTROL_COLUMNS, TABLE_NAMES, build
from playledger.plans.incremental import SessionStore
from playledger.plans.players import PlayerStore
from playledger.plans.refresh import refresh
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse
from playledger.quality.comparison import COMPARED_TABLES, compare_builds
from playledger.quality.suites import RULES, build_feed_report, log_results
from playledger.quality.validation import feed_problems, is_publishable
from playledger.session import build_session
from playledger.settings import CONF_PREFIX, Settings
from playledger.sources.csv_feeds import LINE_END, load_feeds
from playledger.sources.feeds import FEEDS, SCHEMAS, read_files
from playledger.sources.folders import materialize
from playledger.sources.ingest import ingest_feeds

SOURCES = {
    "parquet": Studio.from_parquet,
    "csv": Studio.from_csv,
    "loaded": Studio.from_loaded,
    "ingested": Studio.from_ingested,
    "catalog": Studio.from_catalog,
}


def _create_spark_session(assignments: Sequence[str]) -> SparkSession:
    """Validate the ``NAME=VALUE`` setting overrides and apply them to a new, isolated SparkSession."""
    overrides = {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }
    Settings.parse(overrides)
    spark = (SparkSession.getActiveSession() or build_session()).newSession()
    for name, value in overrides.items():
        spark.conf.set(CONF_PREFIX + name, value)
    return spark


def _load_studio(spark: SparkSession, args: argparse.Namespace) -> Studio:
    return SOURCES[args.format](spark, args.feeds)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the warehouse: dimensions, facts, reports, history tables and quality checks."""
    warehouse = Warehouse(spark, args.target)
    _write_or_show(
        build(
            _load_studio(spark, args), warehouse, args.only, args.run_id, args.run_at
        ),
        args,
    )
    results = warehouse.table("quality_results")
    return (
        not (args.strict and results.exists())
        or results.read().filter("not passed").isEmpty()
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the selected tables in staging, and publish them only if no blocking rule fails."""
    warehouse = Warehouse(spark, args.target)
    audit = refresh(_load_studio(spark, args), warehouse, args.tables, args.blocking)
    _write_or_show(
        warehouse.audits.read().orderBy(
            "run_number", "rule_name", ascending=[False, True]
        ),
        args,
    )
    return audit.published


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which rows and columns differ between two warehouse builds."""
    counts = compare_builds(
        Warehouse(spark, args.old),
        Warehouse(spark, args.new),
        args.differences,
        args.only,
    )
    _write_or_show(
        counts.orderBy(
            "values_changed", "table_name", "column_name", ascending=[False, True, True]
        ),
        args,
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the feed checks and business rules; fail if any of them fails."""
    return log_results(build_feed_report(_load_studio(spark, args)))


def _validate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List raw records with validation issues; fail if the feeds are not publishable."""
    problems = materialize(
        feed_problems(_load_studio(spark, args).raw), "feed-problems"
    )
    _write_or_show(problems, args)
    return is_publishable(problems)


def _metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute named metrics with an optional time grain, grouping columns and filter."""
    studio = _load_studio(spark, args)
    if args.warehouse:
        studio = studio.reading(Warehouse(spark, args.warehouse).stored())
    _write_or_show(
        run_metric_request(
            studio, MetricRequest(args.metrics, args.grain, args.by, args.where)
        ),
        args,
    )


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a load's sessions and transactions to stored daily summaries."""
    DailySummaries(spark, args.target).add_load(_load_studio(spark, args), args.load_id)


def _rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute exact values of named metrics from stored daily summaries."""
    summaries = DailySummaries(spark, args.summaries)
    if args.trailing is None:
        _write_or_show(
            summaries.metrics(args.metrics, args.grain, args.by, args.where), args
        )
    elif args.grain:
        raise ValueError("trailing windows end on every day, and take no --grain")
    else:
        _write_or_show(
            summaries.trailing(args.metrics, args.trailing, args.by, args.where), args
        )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a named query on Parquet feeds. Data quality queries fail if the feeds fail their checks."""
    query, check_results = QUERIES[args.name], []
    query_params = signature(query).parameters
    options = {
        name: value
        for name in ("target", "warehouse")
        if (value := getattr(args, name))
    }
    if unsupported := options.keys() - query_params:
        raise ValueError(f"{args.name} takes no --{unsupported.pop()}")
    if "on_verdict" in query_params:
        options["on_verdict"] = check_results.append
    _write_or_show(query(spark, args.feeds, **options), args)
    return all(check_results)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a built warehouse's tables and the cleaned feeds as persistent catalog views or tables."""
    print(
        *Warehouse(spark, args.warehouse).publish_names(
            args.feeds, args.schema, args.as_tables
        ),
        sep="\n",
    )


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories of superseded table versions, which are safe to expire."""
    print(*Warehouse(spark, args.warehouse).superseded(args.keep), sep="\n")


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the tables of a built warehouse."""
    for name, df in Warehouse(spark, args.warehouse).stored().items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV feeds into raw tables, for use with --format loaded."""
    load_feeds(
        spark, args.source, args.target, args.only, "\n" if args.lf else LINE_END
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest valid landing files, for use with --format ingested; fail while any file is quarantined."""
    if not (stores := ingest_feeds(spark, args.landing, args.target)):
        raise ValueError(f"{args.landing} holds no <feed>.parquet")
    quarantined_files = union_all(store.quarantine() for store in stores.values())
    _write_or_show(quarantined_files, args)
    return quarantined_files.isEmpty()


def _advance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored player dimension from a load with all players and titles but only new activity."""
    studio = _load_studio(spark, args)
    new_activity = studio.raw("raw_play_sessions"), studio.raw("raw_transactions")
    store = PlayerStore(studio, args.target, args.buckets)
    dimension = store.refresh(*new_activity, args.as_of)
    if args.schema:
        store.register(args.schema)
    _write_or_show(dimension, args)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet load of raw sessions into stored facts and their monthly summary."""
    store = SessionStore(_load_studio(spark, args), args.target)
    store.merge(read_files(spark, args.load, "raw_play_sessions"))
    _write_or_show(store.summary(), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from landing files, resuming from its last checkpoint."""
    job = STREAMS[args.name](spark, args.landing, args.target)
    job.start(args.files_per_batch, args.every).awaitTermination()
    _write_or_show(job.result(), args)


def _build_parser() -> argparse.ArgumentParser:
    settings_args = argparse.ArgumentParser(add_help=False)
    settings_args.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a setting",
    )
    feed_args = argparse.ArgumentParser(add_help=False)
    feed_args.add_argument(
        "feeds", help="folder, or catalog database, of the raw feeds"
    )
    feed_args.add_argument("--format", choices=SOURCES, default="parquet")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=30, help="rows to print without --output"
    )
    metric_args = argparse.ArgumentParser(add_help=False)
    metric_args.add_argument(
        "metrics",
        nargs="+",
        choices=METRICS,
        metavar="metric",
        help="any of %(choices)s",
    )
    metric_args.add_argument("--grain", choices=GRAINS)
    metric_args.add_argument("--by", nargs="+", default=(), metavar="COLUMN")
    metric_args.add_argument("--where", help="SQL condition on the fact rows")
    summary_args = argparse.ArgumentParser(add_help=False)
    summary_args.add_argument("summaries", help="the target of summarize")

    parser = argparse.ArgumentParser(prog="playledger")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[settings_args, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command("build", _build, feed_args, output_args)
    command.add_argument("target", help="warehouse folder")
    command.add_argument("--run-id", help="the id of a stopped run, to resume it")
    command.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="the UTC time for history changes, if not now",
    )
    command.add_argument(
        "--only",
        nargs="+",
        default=(),
        choices=TABLE_NAMES,
        metavar="TABLE",
        help="just these",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail at the end if a check failed"
    )

    command = add_command("refresh", _refresh, feed_args, output_args)
    command.add_argument("target", help="warehouse folder")
    command.add_argument("tables", nargs="+", choices=CONTROL_COLUMNS, metavar="table")
    command.add_argument(
        "--blocking",
        nargs="+",
        default=(),
        choices=RULES,
        metavar="RULE",
        help="any of %(choices)s",
    )

    command = add_command("compare", _compare, output_args)
    command.add_argument("old", help="warehouse folder")
    command.add_argument("new", help="warehouse folder")
    command.add_argument(
        "--only",
        nargs="+",
        default=COMPARED_TABLES,
        choices=COMPARED_TABLES,
        metavar="TABLE",
    )
    command.add_argument(
        "--differences", help="folder for the keys of the rows that differ"
    )

    add_command("check", _check, feed_args)
    add_command("validate", _validate, feed_args, output_args)

    command = add_command("summarize", _summarize, feed_args)
    command.add_argument("target", help="folder of the daily summaries")
    command.add_argument(
        "--load-id", required=True, help="a load whose id came before adds nothing"
    )

    command = add_command("roll-up", _rollup, summary_args, metric_args, output_args)
    command.add_argument(
        "--trailing", type=int, metavar="DAYS", help="over so many days up to each day"
    )

    command = add_command("metrics", _metrics, feed_args, metric_args, output_args)
    command.add_argument(
        "--warehouse", help="read the facts stored here instead of computing them"
    )

    command = add_command("query", _run_query, output_args)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:34}{query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    command.add_argument("feeds", help="folder of the raw feeds")
    command.add_argument("--target", help="folder for what the query stores")
    command.add_argument(
        "--warehouse", help="read the tables stored here instead of computing them"
    )

    command = add_command("publish", _publish)
    command.add_argument("feeds", help="folder of the raw feeds")
    command.add_argument("warehouse")
    command.add_argument("--schema", default="playledger")
    command.add_argument(
        "--as-tables",
        action="store_true",
        help="register external tables instead of views",
    )

    command = add_command("superseded", _list_superseded)
    command.add_argument("warehouse")
    command.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many versions of each table to leave out",
    )

    command = add_command("sql", _run_sql, output_args)
    command.add_argument("warehouse")
    command.add_argument("statement")

    command = add_command("load", _load)
    command.add_argument(
        "source", help="folder of <feed>.csv files or folders, or an export's target"
    )
    command.add_argument("target", help="folder for the raw tables")
    command.add_argument(
        "--only", nargs="+", default=FEEDS, choices=SCHEMAS, metavar="FEED"
    )
    command.add_argument(
        "--lf", action="store_true", help="lines end in LF instead of CRLF"
    )

    command = add_command("ingest", _ingest, output_args)
    command.add_argument(
        "landing", help="folder whose <feed>.parquet folders receive new files"
    )
    command.add_argument("target", help="folder for the stored feeds and their ledgers")

    command = add_command("advance", _advance, feed_args, output_args)
    command.add_argument(
        "target", help="folder of the stored dimension and its rollups"
    )
    command.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="the new analysis date"
    )
    command.add_argument(
        "--buckets",
        type=int,
        help="for a new target; by default they suit the player feed",
    )
    command.add_argument(
        "--schema", help="catalog schema in which the bucketed tables get lasting names"
    )

    command = add_command("merge", _merge, feed_args, output_args)
    command.add_argument("load", help="Parquet file or folder of raw sessions")
    command.add_argument("target", help="folder of the stored facts and summary")

    command = add_command("stream", _stream, output_args)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "landing", help="folder whose <feed>.parquet folders receive new files"
    )
    command.add_argument("target", help="folder for the job's checkpoint and tables")
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if data quality checks fail and 2 on a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    try:
        passed = args.run(_create_spark_session(args.set), args)
    except ValueError as error:
        parser.error(str(error))
    return 1 if passed is False else 0


if __name__ == "__main__":
    sys.exit(main())
