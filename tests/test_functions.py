"""Edge-case tests for column expressions and settings."""

import math
from dataclasses import replace
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from playledger.functions import dates
from playledger.functions.numbers import safe_divide, rounded_ratio
from playledger.functions.play import session_minutes
from playledger.settings import DEFAULTS
from tests.builders import at, make_df, on


def evaluate(spark, ddl, rows, expression):
    return [row[0] for row in make_df(spark, ddl, rows).select(expression).collect()]


def round_half_away_from_zero(fraction, scale):
    unscaled = math.floor(abs(fraction) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if fraction >= 0 else -unscaled).scaleb(-scale)


def test_rounded_ratio_rounds_ties_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-300, 300)
        for denominator in (-800, 3, 32, 160, 800, 20_000)
    ]
    actual = evaluate(spark, "a bigint, b bigint", pairs, rounded_ratio("a", "b", 4))
    assert actual == [round_half_away_from_zero(Fraction(*pair), 4) for pair in pairs]


def test_ratios_are_null_for_zero_divisor_or_null_operand(spark):
    rows = [(1, 0), (1, None), (None, 1)]
    assert (
        evaluate(spark, "a bigint, b bigint", rows, rounded_ratio("a", "b", 2))
        == [None] * 3
    )
    assert (
        evaluate(spark, "a bigint, b bigint", rows, safe_divide("a", "b")) == [None] * 3
    )


def test_session_minutes_match_exact_division(spark):
    seconds = [*range(-400, 400), 21_600, 599_999_999_999]
    actual = evaluate(
        spark,
        "duration_seconds bigint",
        [(value,) for value in seconds],
        session_minutes(),
    )
    assert actual == [
        round_half_away_from_zero(Fraction(value, 60), 2) for value in seconds
    ]


def test_session_minutes_are_null_for_out_of_range_or_null_duration(spark):
    rows = [(2**63 - 1,), (10**13,), (None,)]
    assert (
        evaluate(spark, "duration_seconds bigint", rows, session_minutes())
        == [None] * 3
    )


def test_local_to_utc_handles_dst_transitions(spark):
    expected = {
        "2025-11-02 01:30": "2025-11-02 05:30",
        "2026-03-08 02:30": "2026-03-08 07:30",
        "2026-01-31 20:00": "2026-02-01 01:00",
    }
    actual = evaluate(
        spark,
        "t timestamp_ntz",
        [(time,) for time in expected],
        dates.local_to_utc("t", "America/New_York"),
    )
    assert actual == [at(time) for time in expected.values()]


def test_calendar_weeks_and_elapsed_weeks_differ(spark):
    end_times = [
        "2026-01-08 01:00",
        "2026-01-08 23:00",
        "2026-01-01 22:59:59.5",
        "2025-12-31 00:00",
    ]
    ddl = "a timestamp_ntz, b timestamp_ntz"
    rows = [("2026-01-01 23:00", time) for time in end_times]
    assert evaluate(spark, ddl, rows, dates.week_offset("a", "b")) == [1, 1, 0, -1]
    assert evaluate(
        spark, ddl, rows, dates.elapsed_periods("a", "b", dates.SECONDS_PER_WEEK)
    ) == [0, 1, -1, -1]


def test_period_start_of_a_sunday_at_every_grain(spark):
    period_starts = F.array(*(dates.period_start("t", grain) for grain in dates.GRAINS))
    (actual,) = evaluate(
        spark, "t timestamp_ntz", [("2026-05-17 23:59",)], period_starts
    )
    assert actual == [
        on(day)
        for day in (
            "2026-05-17",
            "2026-05-11",
            "2026-05-01",
            "2026-04-01",
            "2026-01-01",
        )
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"pinned_revision": 0},
        {"pinned_revision": 2.5},
        {"pinned_revision": True},
        {"revision_override": 2},
        {"window_end": on("2025-01-01")},
        {"dolphin_floor_usd": Decimal(500)},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        replace(DEFAULTS, **change)
