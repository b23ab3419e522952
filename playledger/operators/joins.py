"""Lookup joins, range joins and helpers for combining aggregates."""

import math
import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import add_days, week_offset
from playledger.operators.sizing import fits_broadcast
from playledger.operators.skew import find_hot_keys, get_salt_count


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_aggregates(keys: Sequence[str], *aggregates: DataFrame) -> DataFrame:
    """Join aggregates that each have one row per key, keeping the keys from all of them.

    This is a null-safe full outer join that takes a single shuffle regardless of the number
    of aggregates.
    """
    combined_df = union_all(aggregates)
    return combined_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in combined_df.columns if name not in keys)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    spread_by: str,
    condition: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join a skewed ``df`` to a ``lookup`` with few rows per key.

    The lookup is broadcast if it is within the broadcast threshold. Otherwise both sides are shuffled:
    rows with a hot key are salted by the hash of ``spread_by``, with a salt count proportional to the
    key's share of rows, and the key's lookup rows are replicated for each salt. ``keys_from`` is an
    optional cheaper DataFrame with the same key distribution as ``df``, used to detect hot keys.
    """
    join_condition = F.col(key) == F.col("_lookup_key")
    if condition is not None:
        join_condition &= condition
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    elif hot_key_shares := find_hot_keys(
        df if keys_from is None else keys_from, key
    ).shares:
        # Both sides must hash the key as the same type to agree on which keys are hot.
        key_hash = F.xxhash64(F.col(key).try_cast(dict(df.dtypes)[key]))
        total_salts = get_salt_count(df.sparkSession)
        salts_per_key = [
            math.ceil(share * total_salts) for share in hot_key_shares.values()
        ]
        salts_by_hash = F.map_from_arrays(
            F.lit(list(hot_key_shares)), F.lit(salts_per_key)
        )
        num_salts = F.when(
            key_hash.isin(*hot_key_shares), salts_by_hash[key_hash]
        ).otherwise(1)
        df = df.withColumn(
            "_lane", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
        )
        lookup = lookup.withColumn(
            "_lookup_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_condition &= F.col("_lane") == F.col("_lookup_lane")
    joined_df = df.join(
        lookup.withColumnRenamed(key, "_lookup_key"), join_condition, how
    )
    return joined_df.drop("_lookup_key", "_lane", "_lookup_lane")


def prefilter_lookup(lookup: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter a large ``lookup`` to the keys of a small ``df`` with a broadcast semi join, avoiding a shuffle.

    A later join of the two then shuffles data in proportion to ``df``, which should be materialized or cached. The
    lookup is returned unfiltered if it is within the broadcast threshold or the keys of ``df`` exceed it.
    """
    if fits_broadcast(lookup):
        return lookup
    if df.is_cached:
        # Populate the cache so that its size statistics are accurate.
        df.count()
    keys_df = df.select(key)
    return (
        lookup.join(F.broadcast(keys_df), key, "left_semi")
        if fits_broadcast(keys_df)
        else lookup
    )


def join_intervals(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    horizon: tuple[date, date],
    how: str = "inner",
) -> DataFrame:
    """Join each event to the intervals with the same key where ``starts_at <= time_col < ends_at``.

    A null bound means unbounded. Intervals are replicated to each week they overlap and the week is added to the join
    key, so each event is compared with only a few intervals and a hot key is spread over time. Week bins wrap around
    modulo the length of ``horizon``, which bounds replication and also spreads events that fall outside it.
    """
    first_day, last_day = horizon
    num_weeks = (last_day - first_day).days // 7 + 1
    first_week, last_week, event_week = (
        week_offset(F.lit(first_day), name)
        for name in ("starts_at", "ends_at", time_col)
    )
    extra_weeks = F.greatest(
        F.least(last_week - first_week, F.lit(num_weeks - 1)), F.lit(0)
    )
    binned_df = intervals.withColumn(
        "_week", F.explode(F.sequence(F.lit(0), extra_weeks))
    )
    binned_df = binned_df.withColumn(
        "_week", F.pmod(F.zeroifnull(first_week) + F.col("_week"), F.lit(num_weeks))
    )
    avg_copies = F.ceil(F.zeroifnull(F.avg(extra_weeks))) + 1
    if not (can_broadcast := fits_broadcast(intervals, copies=num_weeks)):
        # Most intervals span far fewer weeks than the worst case, so check the actual replication factor.
        can_broadcast = fits_broadcast(intervals) and fits_broadcast(
            intervals, intervals.agg(avg_copies).first()[0]
        )
    strategy = "broadcast" if can_broadcast else "merge"
    starts_at = F.col("starts_at")
    ends_at = F.col("ends_at")
    event_time = F.col(time_col)
    join_conditions = [
        F.col(key) == F.col("_interval_key"),
        F.pmod(event_week, F.lit(num_weeks)) == F.col("_week"),
        starts_at.isNull() | (starts_at <= event_time),
        ends_at.isNull() | (event_time < ends_at),
    ]
    joined_df = events.join(
        binned_df.withColumnRenamed(key, "_interval_key").hint(strategy),
        join_conditions,
        how,
    )
    return joined_df.drop("_interval_key", "_week", "starts_at", "ends_at")


def join_asof(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[str],
    horizon: tuple[date, date],
) -> DataFrame:
    """Left-join each event to the latest version of its key that took effect at or before ``time_col``.

    The first column of ``order`` is the version's start time (null means unbounded), and the rest are
    tiebreakers. A version is valid until the next one starts, so every event yields exactly one row.
    """
    start_col = order[0]
    next_start = F.lead(start_col).over(Window.partitionBy(key).orderBy(*order))
    intervals = versions.withColumns(
        {"starts_at": F.col(start_col), "ends_at": next_start}
    )
    return join_intervals(events, intervals, key, time_col, horizon, "left")


def join_band(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    time_col: str,
    anchor_time_col: str,
    days: int,
    horizon: tuple[date, date],
) -> DataFrame:
    """Join each event to the anchors from ``days`` before it (exclusive) to ``days`` after it (inclusive).

    This is an inner join so that the small anchors table can be broadcast. To keep anchors without
    events, aggregate the pairs and left-join the result to the anchors.
    """
    bands = anchors.withColumns(
        {
            "starts_at": add_days(anchor_time_col, -days),
            "ends_at": add_days(anchor_time_col, days),
        }
    )
    return join_intervals(events, bands, key, time_col, horizon)
