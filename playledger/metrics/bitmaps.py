"""Compute exact metrics at any grain from stored daily summaries, without rescanning the fact tables.

Sums are additive across days, but distinct player counts are not. Each player is therefore assigned a stable,
dense integer ID, and each day's players are stored as a bitmap of those IDs. The players of any period or group
are the union of its bitmaps. Bitmaps are split into buckets of 32,768 players, one row each, so that neither
row size nor task size grows with a title's player base.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.concurrency import run_concurrently
from playledger.functions.dates import next_period_start, period_start
from playledger.metrics.definitions import (
    METRICS,
    SESSIONS,
    DATE_COLUMNS,
    TRANSACTIONS,
    DistinctPlayers,
    Sum,
    aggregate,
    final_value,
    get_base_measures,
)
from playledger.operators.joins import join_aggregates, union_all
from playledger.operators.numbering import with_sequential_ids
from playledger.plans.studio import Studio
from playledger.sources.folders import Version, Versions, materialize
from playledger.sources.seen_ids import SeenIdStore

# Columns available for grouping and filtering summaries, in addition to each fact table's date column.
DIMENSIONS = ("title_id", "platform_id")

_ID_COLUMNS = {"raw_play_sessions": "session_id", "raw_transactions": "transaction_id"}
_SUM_METRICS = {
    name: metric for name, metric in METRICS.items() if isinstance(metric, Sum)
}
# Metrics that count the same players share one bitmap column, named after the first such metric.
_BITMAP_COLUMNS = {
    metric: name
    for name, metric in reversed(METRICS.items())
    if isinstance(metric, DistinctPlayers)
}


class DailySummaries:
    """Incrementally loaded sums and player bitmaps for all metrics, by day, title and storefront.

    Each load is published atomically. Summaries are mergeable, so late-arriving rows do not require rewriting
    their day. They do fragment it, so summaries are compacted once a read would span ``fold_every`` directories.
    """

    def __init__(self, spark: SparkSession, folder: str, fold_every: int = 30) -> None:
        self.spark, self.fold_every = spark, fold_every
        self._loads = Versions(spark, folder)
        # Compacted snapshots. Each one's note holds the version number of the last load it includes.
        self._folds = Versions(spark, f"{folder}/folded")

    def add_load(self, load: Studio, load_id: str) -> None:
        """Summarize one load's feeds, deduplicating sessions and transactions against earlier loads."""
        published_loads = self._loads.published()
        if load_id in {version.label for version in published_loads}:
            return

        def deduplicate_feed(feed: str) -> DataFrame:
            if (id_column := _ID_COLUMNS.get(feed)) is None:
                return load.raw(feed)
            seen_ids = SeenIdStore(
                self.spark, f"{self._loads.path}/seen/{feed}", id_column
            )
            return load.raw(feed).join(
                seen_ids.add(len(published_loads), load.raw(feed)),
                id_column,
                "left_semi",
            )

        deduplicated_load = Studio(self.spark, deduplicate_feed, load.settings)
        self.add(
            {
                SESSIONS: deduplicated_load.enriched_sessions,
                TRANSACTIONS: deduplicated_load.transaction_facts,
            },
            load_id,
        )

    def add(self, facts: Mapping[str, DataFrame], load_id: str) -> None:
        """Summarize new session and transaction fact rows. An already published ``load_id`` is a no-op."""
        published_loads = self._loads.published()
        if load_id in {load.label for load in published_loads}:
            return
        player_days = run_concurrently(
            self.spark,
            lambda fact: materialize(_aggregate_player_days(fact, facts[fact]), fact),
            DATE_COLUMNS,
        )
        players_df = (
            union_all(df.select("player_id") for df in player_days.values())
            .dropna()
            .distinct()
        )
        if versions := self._parts():
            players_df = players_df.join(
                self._read("numbers", versions), "player_id", "left_anti"
            )
        players_df = materialize(players_df, "new-players")
        last_id = self._loads.note(published_loads[-1]) if published_loads else 0

        with self._loads.publishing(load_id, note=last_id + players_df.count()) as load:
            with_sequential_ids(players_df, "player_id", after=last_id).write.parquet(
                f"{load.path}/numbers"
            )
            id_mapping_df = self._read("numbers", [*versions, load])

            def write_summaries(fact: str) -> None:
                _build_summaries(
                    fact, player_days[fact].join(id_mapping_df, "player_id", "left")
                ).write.parquet(f"{load.path}/{fact}")

            run_concurrently(self.spark, write_summaries, player_days)
        if len(self._parts()) >= self.fold_every:
            self.fold()

    def fold(self) -> None:
        """Compact all loads into one row per date, dimensions and bucket, sorted by date for data skipping.

        Query results and players' dense IDs do not change. The original loads are retained as the ingestion history.
        """
        if len(versions := self._parts()) < 2:
            return

        def compact(fact: str) -> DataFrame:
            keys = [DATE_COLUMNS[fact], *DIMENSIONS, "bucket"]
            summaries_df = self._read(fact, versions).repartitionByRange(*keys)
            return (
                _merge_summaries(fact, summaries_df, keys)
                .to(summaries_df.schema)
                .sortWithinPartitions(*keys)
            )

        tables = {fact: compact(fact) for fact in DATE_COLUMNS} | {
            "numbers": self._read("numbers", versions)
        }
        with self._folds.publishing("loads", note=versions[-1].number) as snapshot:
            run_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{snapshot.path}/{name}"),
                tables,
            )

    def metrics(
        self,
        metrics: Sequence[str],
        grain: str | None = None,
        by: Sequence[str] = (),
        where: Column | str | None = None,
    ) -> DataFrame:
        """Return the same rows as ``compute_metrics`` on the facts. ``by`` and ``where`` may use the ``DIMENSIONS``."""
        keys = ["period_start", *by] if grain else list(by)

        def aggregate_periods(fact: str) -> DataFrame:
            return _merge_summaries(
                fact, self._cells(fact, grain, by, where), [*keys, "bucket"]
            )

        return _compute_metrics_from_buckets(metrics, keys, aggregate_periods)

    def trailing(
        self,
        metrics: Sequence[str],
        days: int,
        by: Sequence[str] = (),
        where: Column | str | None = None,
    ) -> DataFrame:
        """Compute ``metrics`` over a rolling window of ``days`` days, up to and including each ``window_end``.

        A day is included if its window contains any row. The window is partitioned by group and bucket, so a longer
        window shuffles no extra bitmaps, and each task's sort is bounded by the number of calendar days.
        """
        if days < 1:
            raise ValueError(f"a window must have at least one day, unlike {days}")
        day = F.col("day")
        bucket_window = Window.partitionBy(*by, "bucket").orderBy("day")

        def aggregate_windows(fact: str) -> DataFrame:
            summaries_df = self._cells(fact, None, by, where).withColumn(
                "day", F.unix_date(DATE_COLUMNS[fact])
            )
            merge_exprs = _merges(fact)
            # Windows also end on the inactive days after a summary row, so fill those gaps with null measures.
            return (
                _merge_summaries(
                    fact, summaries_df.dropna(subset="day"), [*by, "bucket", "day"]
                )
                .withColumn(
                    "reach", F.least(F.lead(day).over(bucket_window), day + days) - 1
                )
                .withColumn("end", F.explode(F.sequence(day, "reach")))
                .withColumns(
                    {
                        name: F.when(F.col("end") == day, F.col(name))
                        for name in merge_exprs
                    }
                )
                .withColumns(
                    {"day": F.col("end"), "window_end": F.date_from_unix_date("end")}
                )
                .withColumns(
                    {
                        name: expr.over(bucket_window.rangeBetween(1 - days, 0))
                        for name, expr in merge_exprs.items()
                    }
                )
            )

        return _compute_metrics_from_buckets(
            metrics, ["window_end", *by], aggregate_windows
        )

    def turnover(
        self, grain: str, by: Sequence[str] = (), metric: str = "monthly_active_players"
    ) -> DataFrame:
        """Count each period's ``players``, and those ``retained``, ``gained`` and ``lost`` since the previous period.

        A period is included if it or the previous period has players. ``metric`` defines which players are counted.
        """
        if (measure := METRICS.get(metric)) not in _BITMAP_COLUMNS:
            raise ValueError(f"{metric} is not a count of players")
        keys = ["period_start", *by]
        bitmap = F.col("bitmap")
        periods = self._cells(measure.fact, grain, by, None).groupBy(*keys, "bucket")
        periods = periods.agg(F.bitmap_or_agg(_BITMAP_COLUMNS[measure]).alias("bitmap"))
        current_and_next_period = F.array(
            "period_start", next_period_start("period_start", grain)
        )
        bucket_counts_df = (
            periods.select(
                *by,
                "bucket",
                bitmap,
                F.posexplode(current_and_next_period).alias("lag", "period_start"),
            )
            .groupBy(*keys, "bucket")
            .agg(
                F.sum(F.bitmap_count(bitmap) * (1 - F.col("lag"))).alias("now"),
                F.sum(F.bitmap_count(bitmap) * F.col("lag")).alias("before"),
                F.bitmap_count(F.bitmap_or_agg(bitmap)).alias("either"),
            )
        )
        count_exprs = {
            "players": "now",
            "retained": "now + before - either",
            "gained": "either - before",
        }
        totals = (
            F.expr(f"sum({sql}) as {name}")
            for name, sql in (count_exprs | {"lost": "either - now"}).items()
        )
        return bucket_counts_df.filter("either > 0").groupBy(*keys).agg(*totals)

    def _cells(
        self,
        fact: str,
        grain: str | None,
        by: Sequence[str],
        where: Column | str | None,
    ) -> DataFrame:
        if unsupported_columns := [name for name in by if name not in DIMENSIONS]:
            raise ValueError(
                f"daily summaries cannot be grouped by {', '.join(unsupported_columns)}"
            )
        summaries_df = self._read(fact, self._parts())
        summaries_df = summaries_df if where is None else summaries_df.filter(where)
        return (
            summaries_df.withColumn(
                "period_start", period_start(DATE_COLUMNS[fact], grain)
            )
            if grain
            else summaries_df
        )

    def _parts(self) -> list[Version]:
        """Return the latest compacted snapshot, if any, and all later loads, covering each summary exactly once."""
        if (snapshot := self._folds.latest()) is None:
            return self._loads.published()
        last_compacted_version = self._folds.note(snapshot)
        return [
            snapshot,
            *(
                load
                for load in self._loads.published()
                if load.number > last_compacted_version
            ),
        ]

    def _read(self, name: str, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(
                f"no summaries have been published at {self._loads.path}"
            )
        return self.spark.read.parquet(
            *(f"{version.path}/{name}" for version in versions)
        )


def _aggregate_player_days(fact: str, fact_df: DataFrame) -> DataFrame:
    """Pre-aggregate by player, date and dimensions so that very active accounts do not skew the ID mapping join."""
    return fact_df.groupBy("player_id", DATE_COLUMNS[fact], *DIMENSIONS).agg(
        *(
            aggregate(measure).alias(name)
            for name, measure in _SUM_METRICS.items()
            if measure.fact == fact
        ),
        *(
            F.expr(f"max({measure.condition}) as {name}")
            for measure, name in _BITMAP_COLUMNS.items()
            if measure.fact == fact
        ),
    )


def _build_summaries(fact: str, player_days_df: DataFrame) -> DataFrame:
    keys = [DATE_COLUMNS[fact], *DIMENSIONS, "bucket"]
    bit_position = F.bitmap_bit_position("number")
    bitmap_columns = (
        name for measure, name in _BITMAP_COLUMNS.items() if measure.fact == fact
    )
    # Repartition first: partial aggregation would shuffle a 4 KB bitmap for nearly every row.
    bucketed_df = player_days_df.withColumn(
        "bucket", F.bitmap_bucket_number("number")
    ).repartition(*keys)
    return bucketed_df.groupBy(*keys).agg(
        *(
            _sum_measure(name)
            for name, measure in _SUM_METRICS.items()
            if measure.fact == fact
        ),
        *(
            F.bitmap_construct_agg(F.when(F.col(name), bit_position)).alias(name)
            for name in bitmap_columns
        ),
    )


def _merges(fact: str) -> dict[str, Column]:
    """Map each stored sum and bitmap column to the aggregate that merges its rows within a bucket."""
    sums = {
        name: F.sum(name)
        for name, measure in _SUM_METRICS.items()
        if measure.fact == fact
    }
    return sums | {
        name: F.bitmap_or_agg(name)
        for measure, name in _BITMAP_COLUMNS.items()
        if measure.fact == fact
    }


def _merge_summaries(
    fact: str, summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return summaries_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in _merges(fact).items())
    )


def _compute_metrics_from_buckets(
    metrics: Sequence[str], keys: Sequence[str], get_buckets: Callable[[str], DataFrame]
) -> DataFrame:
    """Roll up each fact's per-key, per-bucket rows into metrics by ``keys``. Buckets are disjoint, so counts are additive."""
    measures = get_base_measures(metrics)
    aggregated_dfs = []
    for fact in dict.fromkeys(measure.fact for measure in measures.values()):
        fact_measures = {
            name: measure for name, measure in measures.items() if measure.fact == fact
        }
        counts = {
            name: F.bitmap_count(_BITMAP_COLUMNS[measure])
            for name, measure in fact_measures.items()
            if measure in _BITMAP_COLUMNS
        }
        aggregated_dfs.append(
            get_buckets(fact)
            .withColumns(counts)
            .groupBy(*keys)
            .agg(*map(_sum_measure, fact_measures))
        )
    combined_df = (
        aggregated_dfs[0]
        if len(aggregated_dfs) == 1
        else join_aggregates(keys, *aggregated_dfs)
    )
    return combined_df.select(*keys, *map(final_value, metrics))


def _sum_measure(name: str) -> Column:
    return (
        F.sum(name)
        .cast(_SUM_METRICS[name].data_type if name in _SUM_METRICS else "bigint")
        .alias(name)
    )
